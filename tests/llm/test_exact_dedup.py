import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyfold.llm import exact_dedup
from keyfold.llm.exact_dedup import build_directory, dedup_documents, exact_duplicates
from tests.llm.rows import documents


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )


def test_whole_corpus_equals_brute_force(spark, medium):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, dedup_documents(spark, medium).collect()))
    assert got == expected(rows)
    assert any(not r[3] for r in got)


TEXTS = [None, "", " ", "\n\t", "a", "a ", " a", "a b", "a b", "a \r\n b", "A b", "a\x0bb", "é", "é", "x\x1cy", "x y"] * 3


def test_white_space_and_null_texts(spark):
    rows = list(enumerate(TEXTS))
    assert sorted(map(tuple, exact_duplicates(documents(spark, TEXTS)).collect())) == expected(rows)


@pytest.mark.parametrize("key_bits", [1, 4])
def test_texts_that_share_a_hash_stay_apart(spark, key_bits):
    texts = [f"text {i % 40}" for i in range(100)]
    got = exact_duplicates(documents(spark, texts).repartition(5), capacity=3, key_bits=key_bits)
    assert sorted(map(tuple, got.collect())) == expected(list(enumerate(texts)))


def test_a_common_text_is_folded_in_every_task(spark, monkeypatch):
    texts = ["the same words"] * 300 + [f"other {i}" for i in range(30)]
    monkeypatch.setattr(exact_dedup, "HELD_BYTES", 64)
    got = exact_duplicates(documents(spark, texts).repartition(7), capacity=8)
    assert sorted(map(tuple, got.collect())) == expected(list(enumerate(texts)))


def test_only_overfull_buckets_split(spark):
    keys = [1, 2, 3, 4, 5, 6, 7, 200]
    depth, slots = build_directory(spark.createDataFrame([(k,) for k in keys], "key long"), capacity=4, key_bits=8)
    bucket = {r["slot"]: tuple(r["bucket"]) for r in slots.collect()}
    assert depth == 6
    assert {bucket[k >> 2] for k in (1, 2, 3)} == {(6, 0)} and bucket[1] == (6, 1)
    assert {bucket[s] for s in range(32, 64)} == {(1, 1)}


def test_empty_table_and_odd_ids(spark):
    assert exact_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
    rows = [(None, "x"), (3, "x"), (2, "x"), (2, "x"), (2, "y"), (None, "z"), (None, "z")]
    got = exact_duplicates(documents(spark, rows).withColumn("entry", F.lit(1)).withColumn("ids", F.lit("a")))
    found = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got.collect()), key=str)
    assert found == sorted([
        (None, 2, 4, False), (3, 2, 4, False), (2, 2, 4, True), (2, 2, 4, False), (2, 2, 1, True),
        (None, None, 2, True), (None, None, 2, False),
    ], key=str)


def test_odd_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet")
    got = dedup_documents(spark, odd)
    assert got.count() == rows.count()
    assert got.where("kept").count() == got.select("text_sha256").distinct().count()
