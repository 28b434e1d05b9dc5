import hashlib
from collections import defaultdict

import pytest

from keyfold.llm.line_dedup import dedup_document_lines, dedup_lines
from tests.llm.rows import documents

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(rows, min_length=40, min_documents=5):
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or len(held[key(x)]) < min_documents or i == max(held[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out)


def test_whole_corpus_equals_brute_force(spark, medium):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(tuple(r)[:4] for r in dedup_document_lines(spark, medium).collect())
    assert got == expected(rows)
    assert sum(r[2] for r in got) > 0


def test_odd_lines(spark):
    shared = "É shared line of Exactly enough code points"
    texts = [None, "", "\n\n", f"{shared}\nown", f"  {shared.replace('S', 's')}\t\nx\n", f"{shared}\n{shared}",
             f"a\n{shared}\r", f"\n{shared}", f"{shared}\nend\n{shared}", "É shared"]
    df = documents(spark, texts)
    from keyfold.llm import line_dedup
    from pyspark.sql import functions as F

    out = dedup_lines(df).withColumn("kept", F.when(F.col("runs").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        line_dedup.apply_runs(line_dedup.split_lines(F.col("text")), F.col("runs"))))
    got = sorted((r["doc_id"], r["n_lines"], r["n_dropped"], hashlib.sha256(r["kept"].encode()).hexdigest()) for r in out.collect())
    want = expected(list(enumerate(texts)))
    assert got == want
    assert [r[2] for r in want] == [0, 0, 0, 1, 1, 2, 1, 1, 0, 0]


def test_empty_and_null_ids(spark):
    df = documents(spark, ["x"])
    assert dedup_lines(df.limit(0)).count() == 0
    line = "one line that is long enough to be counted as shared"
    rows = [(None, line), (1, line), (2, line)]
    got = {r["doc_id"]: r["n_dropped"] for r in dedup_lines(documents(spark, rows), min_documents=3).collect()}
    assert got == {None: 1, 1: 1, 2: 0}


@pytest.mark.parametrize("copies", [2])
def test_repeated_rows_share_their_fate(spark, copies):
    line = "one line that is long enough to be counted as shared"
    df = documents(spark, [(1, line + "\na"), (2, line)] + [(1, line + "\na")] * copies)
    got = sorted((r["doc_id"], r["n_dropped"]) for r in dedup_lines(df, min_documents=2).collect())
    assert got == [(1, 1)] * (copies + 1) + [(2, 0)]


def test_a_line_shared_by_most_documents_fills_several_ranges(spark):
    lines = ["a line found in nearly all documents of the corpus", *(f"a line that few documents share, number {i}" for i in range(30))]
    rows = [(i, "\n".join([lines[0]] * (i % 9 > 0) + [lines[1 + i % 30]] + [lines[1 + i * 7 % 30]])) for i in range(300)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((r["doc_id"], r["n_lines"], r["n_dropped"]) for r in dedup_lines(documents(spark, rows)).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == [r[:3] for r in expected(rows)]
