"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and pack its documents.

Each stage takes the documents that the one before it kept and is written
before the next reads them, so a failure costs one stage at most.

Documents need the columns doc_id, text and source; any others are carried along
as they are. A null text counts as an empty one and a null source as a source.
Rows that repeat are near duplicates of each other, so one stays; rows without an
id, or that share one, are told apart by their texts. An empty table passes
through all stages and gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import decontamination, mixing, packed_ids, simhash, toxicity
from keyfold.llm.saved import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score 0.7 or more, with a model learned from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = toxicity.toxicity(F.col("text"), *toxicity.fit_toxicity(docs, labels), spark)
    return docs.where(score < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest doc_id, of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.with_contamination(docs, benchmark, found="__found")
    return found.where(F.size("__found.hits") == 0).drop("__found")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources get their target weights."""
    return mixing.mix_documents(docs)


def pack_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as packed token ids and returns where each one is."""
    return packed_ids.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token ids", pack_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the whole corpus."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda docs, stage: saved(stage[1](spark, docs, sf_dir), "corpus-stage"), STAGES, documents)
