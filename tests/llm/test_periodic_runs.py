import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import periodic_runs
from keyfold.llm.periodic_runs import without_repetition
from tests.llm.rows import documents


def all_runs(words):
    """Every run, found by comparing all words at every period."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            block = words[start : start + q]
            smallest = all(any(block[j] != block[j + p] for j in range(q - p)) for p in range(1, q) if q % p == 0)
            if i > start and length >= max(6, 4 * q) and smallest:
                found.append((start, q, length))
            i += i == start
            i = max(i, start + 1)
    return sorted(found)


def expected(text):
    words = (text or "").encode().split()
    runs = all_runs(words)
    gone = {i for start, q, length in runs for i in range(start + q, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def made_up(draw, n):
    """Words in which passages of many periods repeat, some inside others."""
    words = []
    while len(words) < n:
        block = draw.choices("abcde", k=draw.choice([1, 2, 3, 4, 5, 8, 13, 30])) + ["x"] * draw.randint(0, 1)
        words += block * draw.choice([1, 1, 2, 3, 4, 5, 9]) + block[: draw.randint(0, len(block))]
    return words[:n]


def got(df):
    return [([tuple(x) for x in r["runs"]], r["collapsed"]) for r in df.orderBy("doc_id").collect()]


def test_made_up_repetition_equals_brute_force(spark):
    draw = random.Random(3)
    texts = [" ".join(made_up(draw, draw.randint(1, 400))) for _ in range(300)]
    texts += [" ".join(draw.choices("ab", k=n)) for n in range(60)]
    want = [expected(t) for t in texts]
    assert got(without_repetition(documents(spark, texts))) == want
    assert sum(len(runs) for runs, _ in want) > 300


def test_whole_corpus_equals_brute_force(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("n_chars < 6000")
    assert got(without_repetition(docs)) == [expected(r["text"]) for r in docs.orderBy("doc_id").collect()]


@pytest.mark.parametrize("period", [1, 2, 3, 7, 64, 1000])
def test_long_runs_are_stitched(period):
    head, block = list(range(5000, 5011)), list(range(period))
    ids = np.array(head + block * (20_000 // period) + [9999])
    found = {f for f in periodic_runs.fragments(ids) if f[0] == period}
    assert min(f[1] for f in found) == 11 and max(f[2] for f in found) == len(ids) - 1 - period
    assert {f[0] for f in periodic_runs.fragments(ids)} == {period}


def test_odd_rows(spark):
    texts = [None, "", "  \n", "no no no no no", "no no no no no no", "é\té é\né é é end", "a\x1cb " * 9, "w " * 30_000]
    df = documents(spark, texts).withColumn("period", F.lit("own")).withColumn("runs", F.lit("own")).withColumn("of", F.lit(1))
    found = got(without_repetition(df))
    assert found[:7] == [expected(t) for t in texts[:7]]
    assert found[7] == ([(0, 1, 30_000)], "w")


def test_null_and_repeated_ids(spark):
    again = "go on " * 5
    rows = [(None, again), (None, "x"), (1, again), (1, again), (1, "other")]
    found = without_repetition(documents(spark, rows)).collect()
    assert sorted((str(r["doc_id"]), r["collapsed"]) for r in found) == sorted(
        [("None", "go on"), ("None", "x"), ("1", "go on"), ("1", "go on"), ("1", "other")])
    assert without_repetition(documents(spark, ["x"]).limit(0)).count() == 0
