"""Every state that each object key has held, as versions with the offsets between which they applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import tables
from keyfold.operators.ordered import DEFAULT_BLOCK, number_runs, offset_block
from keyfold.plans.object_log import changes
from keyfold.session import workspace


def versions(accepted: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per version of each key: its state, when it began and ended, and how many updates confirmed it.

    A version is an unbroken run of updates with the same fields; another state
    or a delete ends it. Runs are found within blocks of offsets and numbered
    across them, so the history of a hot key is spread over many tasks. Copies of
    a record count once. ``accepted`` is read twice, so pass a written table.
    """
    def begins(before: Column, row: Column) -> Column:
        return ~row["is_delete"] & ~before.eqNullSafe(row)

    state = ["is_delete", *tables.OBJECT_FIELDS]
    rows = number_runs(accepted, ["key"], ["offset", "partition"], state, begins, offset_block(F.col("offset"), block_size), "version")
    # What ends a version is the first delete after it or the first row of the next one.
    own = F.struct("version", F.col("is_delete").alias("ends"))
    previous = F.struct((F.col("version") - 1).alias("version"), F.lit(True).alias("ends"))
    parts = rows.withColumn("part", F.explode(F.when(F.col("starts"), F.array(own, previous)).otherwise(F.array(own))))
    holds, position = ~F.col("part.ends"), F.struct("offset", "partition")
    first = F.min(F.when(holds, F.struct("offset", "partition", "timestamp", *tables.OBJECT_FIELDS)))
    found = parts.groupBy("key", F.col("part.version").alias("version")).agg(
        first.alias("first"),
        F.min(F.when(F.col("part.ends"), position)).alias("end"),
        F.count_if(holds).alias("updates"),
    )
    return found.where(F.col("version") > 0).select(
        "key", "version", *[F.col(f"first.{c}") for c in tables.OBJECT_FIELDS], F.col("first.offset").alias("from_offset"),
        F.col("first.timestamp").alias("from_timestamp"), F.col("end.offset").alias("to_offset"), "updates",
    )


def object_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written history table of the object log: every version of every key."""
    out = workspace(spark, "object_history")
    accepted = changes(spark, data_dir, dedupe=False)
    accepted.write.parquet(f"{out}/changes")
    written = spark.read.schema(accepted.schema).parquet(f"{out}/changes")
    versions(written).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")
