"""The logs landed as typed tables split by day, for queries that should not have to decode frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.decode import decode_mixed_records, decode_objects
from keyfold.operators.tables import OBJECT_FIELDS
from keyfold.session import workspace
from keyfold.sources.logs import distinct_records, key_text, read_log_table, value_text
from keyfold.sources.side_tables import read_registry

POSITION = ["topic", "partition", "offset", "timestamp", "key"]
# The tables and their own columns beside the log position.
TABLES = {
    "persons": ["person"],
    "transactions": ["transaction"],
    "objects": ["is_delete", *OBJECT_FIELDS],
    "purchases": ["item"],
    "quarantine": ["raw_key", "raw_value", "reason"],
}


def day_of(timestamp: Column) -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record of the three logs with the one table it belongs to and that table's columns."""
    registry = read_registry(spark, data_dir)
    mixed, objects, purchases = (distinct_records(read_log_table(spark, data_dir, t)) for t in ("mixed_input", "object_updates", "purchase_events"))

    mixed = decode_mixed_records(mixed, registry)
    table = F.when(F.col("record_type") == "Person", "persons").when(F.col("record_type") == "Transaction", "transactions")
    reason = F.coalesce("reject_reason", F.when(F.col("value").isNull(), "null_value"), F.lit("wrong_type"))
    mixed = mixed.withColumn("table_name", F.coalesce(table, F.lit("quarantine"))).withColumn("reason", reason)

    objects = decode_objects(objects, registry).withColumn("reason", F.col("reject_reason"))
    objects = objects.withColumn("table_name", F.when(F.col("reason").isNull(), "objects").otherwise("quarantine"))

    purchases = purchases.withColumn("item", value_text("value")).withColumn("table_name", F.lit("purchases"))

    every = mixed.unionByName(objects, allowMissingColumns=True).unionByName(purchases, allowMissingColumns=True)
    aside = F.col("table_name") == "quarantine"
    own = {
        "raw_key": F.when(aside, F.col("key")), "raw_value": F.when(aside, F.col("value")), "reason": F.when(aside, F.col("reason")),
        "key": key_text("key"),
    }
    columns = [own.get(c, F.col(c)).alias(c) for c in dict.fromkeys([*POSITION, *(c for cs in TABLES.values() for c in cs)])]
    return every.select(*columns, "table_name", day_of(F.col("timestamp")).alias("day"))


def land(rows: DataFrame, landing_dir: str) -> None:
    """Writes ``rows`` into their tables; each day among them is replaced in all tables, other days stay.

    A day that has no row for a table gets an empty entry there, which replaces
    what an earlier run may have left. Spark evens out the files: large days are
    spread over several, small ones share a task.
    """
    days = rows.select("day").distinct().select("day", F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"))
    marked = rows.unionByName(days, allowMissingColumns=True)
    marked.hint("rebalance", "table_name", "day").write.partitionBy("table_name", "day").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").parquet(landing_dir)


def read_landed(spark: SparkSession, landing_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """One landed table with its own columns and ``day``; ``schema`` is that of the landed rows."""
    columns = [*POSITION, *TABLES[table], "day"]
    rows = spark.read.schema(T.StructType([schema[c] for c in columns])).parquet(f"{landing_dir}/table_name={table}")
    return rows.where(F.col("offset").isNotNull())


def land_daily_tables(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Lands the three logs as tables persons, transactions, objects and purchases and a quarantine.

    A record goes by the day it was created, so a late one joins its own day.
    Returns what the tables then hold per day. Run again into the same
    ``landing_dir``, it replaces the days that it lands.
    """
    target = landing_dir or f"{workspace(spark, 'land_daily_tables')}/tables"
    rows = landed_rows(spark, data_dir)
    land(rows, target)
    tables = [read_landed(spark, target, t, rows.schema).select(F.lit(t).alias("table_name"), "day", "timestamp") for t in TABLES]
    every = tables[0]
    for table in tables[1:]:
        every = every.union(table)
    return every.groupBy("table_name", "day").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
