import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyfold.llm import ranked_search
from keyfold.llm.ranked_search import rank_documents, search
from tests.llm.rows import documents

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")]


def expected(rows, items, k=10):
    counts = [(i, Counter(words(text))) for i, text in rows]
    total, n_docs = sum(sum(c.values()) for _, c in counts), sum(bool(c) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * n_docs) // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(words(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, i))
        out.extend((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))
    return sorted(out)


def benchmark(spark, texts):
    rows = [t if isinstance(t, tuple) else (f"q{i}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "item_id string, text string")


def test_whole_corpus_equals_brute_force(spark, medium):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    items = [(str(r[0]), r[1]) for r in spark.read.parquet(f"{medium}/benchmark.parquet").select("item_id", "text").collect()]
    got = sorted(map(tuple, rank_documents(spark, medium).collect()))
    assert got == expected(rows, items)
    assert len(got) > 300


@pytest.mark.parametrize("limits", [(1 << 16, 1 << 22), (7, 1 << 22), (1 << 16, 30)])
def test_blocks_ties_and_long_items(spark, monkeypatch, limits):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(150)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 12))) for _ in range(200)] + ["w1 w2"] * 30
    asked = [" ".join(draw.sample(vocabulary, n)) for n in (1, 5, 63, 64, 65, 140)] + ["w1 W2, w1", "nowhere", "", None]
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", limits[0])
    monkeypatch.setattr(ranked_search, "BLOCK_COUNTS", limits[1])
    items = [(f"q{i}", t) for i, t in enumerate(asked)]
    found = search(documents(spark, texts).repartition(3), benchmark(spark, items), item_bytes=400)
    assert sorted(map(tuple, found.collect())) == expected(list(enumerate(texts)), items)


def test_odd_rows(spark):
    texts = [None, "", "  ", "Émile émile", "ÉMILE", "a-b", "word " * 20_000, "word", "a\x00b"]
    items = [("x", "A b"), ("y", "Émile"), ("z", "word")]
    docs = documents(spark, texts).withColumn("score", F.lit("own")).withColumn("item_id", F.lit("own"))
    got = search(docs, benchmark(spark, items).withColumn("rank", F.lit(0)), k=3)
    assert sorted(map(tuple, got.collect())) == expected(list(enumerate(texts)), items, k=3)


def test_null_and_repeated_ids(spark):
    docs = documents(spark, [(None, "red fox"), (5, "red fox"), (5, "red fox"), (6, "hen"), (7, "hen"), (8, "hen")])
    items = benchmark(spark, [(None, "red"), ("a", "red"), ("a", "fox"), (None, "none")])
    got = sorted(((r["item_id"] or "", r["rank"], r["doc_id"]) for r in search(docs, items).collect()))
    assert got == [("", 1, 5), ("", 2, 5), ("", 3, None), ("a", 1, 5), ("a", 2, 5), ("a", 3, None)]


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b"]), benchmark(spark, ["a"])
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
