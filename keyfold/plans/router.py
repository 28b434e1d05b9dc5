"""The router job: one pass over a mixed log writes both topics and the quarantine.

Every output is one partition of a single write (``sink=ids``,
``sink=transactions``, ``sink=quarantine``), so the log is scanned and decoded
once however many outputs there are, and stage counts are collected by
``observe`` during that same pass instead of by extra jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.routing import DEFAULT_THRESHOLD, route, stage_counts

ROUTED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("branch", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("sink", T.StringType()),
    ]
)
QUARANTINE = "quarantine"
TOPICS = ("ids", "transactions")


@dataclass
class RouterRun:
    out_dir: str
    counts: dict[str, int]


def write_routed(routed: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Writes routed and rejected records, partitioned by sink; dropped records are not written."""
    sink = F.when(F.col("outcome").isin(*TOPICS), F.col("outcome")).when(
        F.col("outcome") == "rejected", F.lit(QUARANTINE)
    )
    out = routed.withColumn("sink", sink).where(F.col("sink").isNotNull())
    out = out.select(*[f.name for f in ROUTED_SCHEMA.fields])
    out.write.mode(mode).partitionBy("sink").parquet(f"{out_dir}/outputs")


def run_router(
    records: DataFrame, registry: DataFrame, out_dir: str, threshold: int = DEFAULT_THRESHOLD,
    mode: str = "errorifexists",
) -> RouterRun:
    """Routes ``records`` (distinct log records) and writes every output under ``out_dir``.

    ``mode="append"`` adds to topics an earlier run wrote. The number of records
    at each stage, counted during the write, is returned and written to
    ``counts`` next to the outputs.
    """
    routed = route(records, registry, threshold)
    obs = Observation("router_stages")
    write_routed(routed.observe(obs, *stage_counts(routed)), out_dir, mode)
    counts = {k: int(v) for k, v in obs.get.items()}
    stages = routed.sparkSession.createDataFrame(list(counts.items()), "stage string, records bigint")
    stages.coalesce(1).write.mode(mode).parquet(f"{out_dir}/counts")
    return RouterRun(out_dir, counts)


def read_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ROUTED_SCHEMA).parquet(f"{out_dir}/outputs")


def read_topics(spark: SparkSession, out_dir: str, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Records written to the given topics from the earliest one, with their topic."""
    df = read_outputs(spark, out_dir).where(F.col("sink").isin(*topics))
    return df.withColumnRenamed("sink", "topic").drop("reason")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_outputs(spark, out_dir).where(F.col("sink") == QUARANTINE).drop("sink")
