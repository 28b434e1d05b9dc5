import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyfold.llm.mixing import mix_all_documents, mix_documents, mix_sizes
from tests.llm.rows import documents


def expected_targets(sizes, weights=(1, 2, 3), epochs=3):
    """Source -> target by raising the level one clamp at a time."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > epochs * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        for s in over:
            target[s] = epochs * sizes[s]
            rest -= target[s]
        free -= over
    return target


@pytest.mark.parametrize("table", ["medium", "odd"])
def test_targets_and_volume(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = mix_all_documents(spark, folder).collect()
    texts = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    sizes, taken, most = Counter(), Counter(), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]]["text"] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        most[r["source"]] = max(most[r["source"]], r["size"])
    want = expected_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= most[s] / 2 + 1
    again = mix_all_documents(spark, folder).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in rows) == sorted((r["doc_id"], r["taken"]) for r in again)


def test_small_sources_are_clamped(spark):
    texts = ["a b c d e f g h i j"] * 30 + ["a b", "", None]
    df = documents(spark, texts, ["big"] * 30 + ["small", "void", None])
    rows = {r["source"]: r for r in mix_sizes(df).select("source", "target", "repeats").distinct().collect() if r["source"] != "big"}
    assert rows["small"]["target"] == 6 and rows["small"]["repeats"] == 3
    assert rows["void"]["target"] == 0 and rows[None]["target"] == 0


def test_mixed_rows_repeat_as_planned(spark):
    texts = [f"w{i} " * (i % 7 + 1) for i in range(60)] + [None]
    df = documents(spark, texts, ["a"] * 45 + ["b"] * 10 + [None] * 6).withColumn("draw", F.lit("kept"))
    plan = {r["doc_id"]: r["repeats"] for r in mix_sizes(df).collect()}
    mixed = mix_documents(df)
    assert mixed.columns == df.columns
    got = Counter(r["doc_id"] for r in mixed.collect())
    assert got == Counter({k: v for k, v in plan.items() if v})


def test_empty_tables(spark):
    df = documents(spark, ["x"])
    assert mix_sizes(df.limit(0)).count() == 0
    assert mix_documents(df.limit(0)).count() == 0
    assert mix_documents(documents(spark, ["", None])).count() == 0
