"""Repairs of the object table: undoing bad writes, and applying updates that could not be read before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import frames, wire
from keyfold.operators import tables
from keyfold.operators.decode import decode_objects
from keyfold.operators.snapshots import newest_snapshot, publish_snapshot
from keyfold.plans.object_log import OBJECT_SCHEMA_ID, fold_accepted, object_records
from keyfold.plans.object_table import refresh_snapshot
from keyfold.plans.producers import append_to_log, assign_offsets, partition_ends
from keyfold.session import workspace
from keyfold.sources.logs import LOG_SCHEMA, OBJECT_TOPIC, read_log_table
from keyfold.sources.side_tables import REGISTRY_SCHEMA, group_positions, read_positions, read_registry

UNREGISTERED_ID = 999


def undoing_records(spark: SparkSession, log: DataFrame, registry: DataFrame, positions: DataFrame) -> DataFrame:
    """The records that, appended to ``log``, bring its table back to what it was at ``positions``.

    Partitions without a position are not rolled back. Each record goes to the
    partition of its key's latest record, after that partition's end, so that it
    becomes the key's latest.
    """
    kept = log.join(positions, "partition", "left")
    kept = kept.where(F.col("next_offset").isNull() | (F.col("offset") < F.col("next_offset"))).drop("next_offset")
    state = F.struct(*tables.OBJECT_FIELDS)
    target = tables.live(fold_accepted(spark, kept, registry, "undo_target")).select("key", state.alias("target"))
    current = fold_accepted(spark, log, registry, "undo_current").select(
        "key", "partition", F.col("offset").alias("latest"), F.when(~F.col("is_delete"), state).alias("current"))
    differing = current.join(target, "key", "left").where(~F.col("current").eqNullSafe(F.col("target")))
    path = f"{workspace(spark, 'undoing_records')}/differing"
    differing.select("key", "partition", "latest", "target").write.parquet(path)
    placed = assign_offsets(spark.read.parquet(path), partition_ends(log), order="latest")
    body = wire.test_object(*[F.col(f"target.{f}") for f in tables.OBJECT_FIELDS])
    value = wire.null_unless(F.col("target").isNotNull(), frames.frame(OBJECT_SCHEMA_ID, body))
    return placed.select("key", value.alias("value"), "partition", "offset")


def restore_object_table(
    spark: SparkSession, data_dir: str, group_id: str = "object-table", log_dir: str | None = None
) -> DataFrame:
    """Appends the updates and deletes that undo all changes after the group's positions, and returns them.

    They go to the object log at ``log_dir``, by default a folder of their own
    that readers take together with the log.
    """
    out = workspace(spark, "restore_object_table")
    positions = group_positions(read_positions(spark, data_dir), group_id, OBJECT_TOPIC)
    log, registry = read_log_table(spark, data_dir, "object_updates"), read_registry(spark, data_dir)
    undoing_records(spark, log, registry, positions).write.parquet(f"{out}/undoing")
    undoing = spark.read.parquet(f"{out}/undoing")
    append_to_log(undoing.withColumn("key", F.col("key").cast("binary")), OBJECT_TOPIC, log_dir or f"{out}/object_updates")
    return undoing


def retry_rejected(spark: SparkSession, quarantine: DataFrame, registry: DataFrame, table_dir: str) -> DataFrame:
    """Applies the quarantined records that ``registry`` makes readable to the object table at ``table_dir``.

    An update counts by its place in the log, as if it had been readable from the
    start: it neither replaces a newer state nor revives a key deleted since. The
    table keeps deletes for this. Adds to each record new_reason and outcome:
    rejected (still unreadable), null_key, superseded or applied.
    """
    decoded = decode_objects(quarantine, registry).withColumnRenamed("reject_reason", "new_reason")
    path = f"{workspace(spark, 'retry_rejected')}/decoded"
    decoded.write.parquet(path)
    decoded = spark.read.schema(decoded.schema).parquet(path)
    readable = tables.accepted_changes(decoded.withColumnRenamed("new_reason", "reject_reason"))
    rows, covered = newest_snapshot(spark, table_dir)
    if not readable.isEmpty():
        both = rows.select(*tables.CHANGE_COLUMNS).unionByName(readable.select(*tables.CHANGE_COLUMNS))
        publish_snapshot(tables.fold_latest(both).select(*tables.CHANGE_COLUMNS), covered, table_dir)
        rows, _ = newest_snapshot(spark, table_dir)
    holds = rows.select(F.col("key").alias("key_text"), "partition", "offset", F.lit(True).alias("holds"))
    outcome = (
        F.when(F.col("new_reason").isNotNull(), "rejected").when(F.col("key").isNull(), "null_key")
        .when(F.col("holds"), "applied").otherwise("superseded")
    )
    return decoded.join(holds, ["key_text", "partition", "offset"], "left").select(
        *quarantine.columns, "key_text", "new_reason", outcome.alias("outcome"))


def retry_quarantine(spark: SparkSession, data_dir: str, schema_id: int = UNREGISTERED_ID) -> DataFrame:
    """Registers ``schema_id`` as a TestObject and retries the object updates that were rejected without it.

    Brings the persisted table to where it would have been, and writes the
    records that are still rejected as the new quarantine.
    """
    out, table_dir = workspace(spark, "retry_quarantine"), f"{workspace(spark, 'retry_quarantine')}/table"
    registry = read_registry(spark, data_dir)
    refresh_snapshot(spark, read_log_table(spark, data_dir, "object_updates"), registry, table_dir)
    rejected = decode_objects(object_records(spark, data_dir), registry).where(F.col("reject_reason").isNotNull())
    rejected.select(*LOG_SCHEMA.names, F.col("reject_reason").alias("old_reason")).write.parquet(f"{out}/quarantine")

    entry = spark.createDataFrame([(schema_id, "TestObject", "TestObject", 1)], REGISTRY_SCHEMA)
    registry = registry.where(F.col("schema_id") != schema_id).unionByName(entry)
    retry_rejected(spark, spark.read.parquet(f"{out}/quarantine"), registry, table_dir).write.parquet(f"{out}/retried")
    retried = spark.read.parquet(f"{out}/retried")
    still = retried.where(F.col("outcome") == "rejected")
    still.select(*LOG_SCHEMA.names, F.col("new_reason").alias("reason")).write.parquet(f"{out}/still_rejected")
    return retried.select("partition", "offset", F.col("key_text").alias("key"), "old_reason", "new_reason", "outcome")
