"""Operators ignore columns they do not know, whatever their names."""

import pytest
from pyspark.sql import functions as F

from keyfold.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    mixing,
    periodic_runs,
    ranked_search,
    recurrent_lm,
    secret_scan,
    simhash,
    toxicity,
)
from tests.llm.rows import documents

NAMES = ["toxic", "of", "found", "row", "label", "hash", "n", "word", "first", "key", "at", "line", "size", "draw", "runs", "version"]
LINE = "a line of text that is long enough to count as a shared one"


def scores(spark, df):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    return df.select("doc_id", toxicity.toxicity(F.col("text"), *toxicity.fit_toxicity(df, labels), spark))


def search(spark, df):
    return ranked_search.search(df, spark.createDataFrame([("q", "river boat")], "item_id string, text string"))


def passages(spark, df):
    items = spark.createDataFrame([("q", "the river has boats")], "item_id string, text string")
    return decontamination.with_contamination(df, items).select("doc_id", "found")


OPERATORS = {
    "exact_dedup": lambda s, df: exact_dedup.exact_duplicates(df),
    "simhash": lambda s, df: simhash.near_duplicates(df),
    "line_dedup": lambda s, df: line_dedup.dedup_lines(df),
    "mixing": lambda s, df: mixing.mix_sizes(df),
    "periodic_runs": lambda s, df: periodic_runs.without_repetition(df),
    "recurrent_lm": lambda s, df: recurrent_lm.score_texts(df, F.col("doc_id") > 3).select("doc_id", "n_known", "base_score"),
    "secret_scan": lambda s, df: secret_scan.scan_secrets(df),
    "toxicity": scores,
    "ranked_search": search,
    "decontamination": passages,
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_results_do_not_change(spark, name):
    df = documents(spark, ["the river has boats", LINE, None, "go on " * 6] * 3)
    more = df.select("*", *[F.lit("own").alias(n) for n in NAMES])
    plain, extra = (sorted(map(repr, OPERATORS[name](spark, d).collect())) for d in (df, more))
    assert plain == extra and plain


def test_a_benchmark_of_several_blocks_finds_the_same(spark):
    texts = ["one two three four five", "six seven eight", "one two three six seven eight", None, "nothing"]
    items = spark.createDataFrame([("a", "one two three"), ("b", "six seven eight"), ("c", "five"), ("d", "four five")], "item_id string, text string")
    df = documents(spark, texts * 2)
    whole, blocks = (sorted(map(repr, decontamination.with_contamination(df, items, 3, size).collect())) for size in (1 << 20, 8))
    assert whole == blocks
