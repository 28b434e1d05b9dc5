"""Snapshots of a table that appear to readers at once.

A snapshot is written under a name of its own, together with what it covers: the
log positions or batches whose changes are already in it. One last row, written as
a single file, then makes it the newest. A snapshot that failed half-way is never
read, and one that is being read stays as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED = "number long, name string"


def _finished(spark: SparkSession, folder: str) -> DataFrame:
    spark.createDataFrame([], FINISHED).write.mode("ignore").parquet(f"{folder}/finished")
    return spark.read.schema(FINISHED).parquet(f"{folder}/finished")


def publish_snapshot(rows: DataFrame, covered: DataFrame, folder: str) -> None:
    """Writes ``rows`` and what they cover, and makes them the newest snapshot in ``folder``."""
    spark, name = rows.sparkSession, uuid.uuid4().hex
    rows.write.parquet(f"{folder}/rows/{name}")
    covered.write.parquet(f"{folder}/covered/{name}")
    last = _finished(spark, folder).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    spark.createDataFrame([(last + 1, name)], FINISHED).coalesce(1).write.mode("append").parquet(f"{folder}/finished")


def newest_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame] | None:
    """Rows and coverage of the newest finished snapshot, or None before the first."""
    last = _finished(spark, folder).orderBy(F.desc("number"), "name").first()
    if last is None:
        return None
    return spark.read.parquet(f"{folder}/rows/{last['name']}"), spark.read.parquet(f"{folder}/covered/{last['name']}")
