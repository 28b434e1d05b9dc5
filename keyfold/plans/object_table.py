"""The persisted object table: a snapshot of the latest change per key, and the log after it.

A snapshot holds one entry per key, deletes included, and the position in each
log partition up to which it was made. Scans and refreshes start from it and read
only the records at or after those positions, so their cost follows what is new
and not the age of the log.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import tables
from keyfold.operators.snapshots import newest_snapshot, publish_snapshot
from keyfold.plans.object_log import changes_before, fold_accepted
from keyfold.plans.positions import commit_positions
from keyfold.session import workspace
from keyfold.sources.logs import OBJECT_TOPIC, read_log_table
from keyfold.sources.side_tables import group_positions, read_positions, read_registry

# Partitions whose positions are put into the scan's own filter; beyond it the positions are joined.
FILTERED_PARTITIONS = 2_000

# Expected-result SQL (DuckDB): the positions of a group that has read the whole object log.
LOG_END_POSITIONS_SQL = """
SELECT 'object-table' AS group_id, 'object-updates' AS topic, "partition", max("offset") + 1 AS next_offset
FROM object_updates GROUP BY "partition"
"""


def records_after(log: DataFrame, positions: DataFrame) -> DataFrame:
    """The records at or after the (partition, next_offset) positions; a partition without one is read in full.

    The positions go into the filter of the scan, so that Parquet row groups
    before them are skipped and not read.
    """
    known = positions.limit(FILTERED_PARTITIONS + 1).collect()
    if len(known) > FILTERED_PARTITIONS:
        after = log.join(positions, "partition", "left")
        return after.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset")
    if not known:
        return log
    partition, offset = F.col("partition"), F.col("offset")
    later = [(partition == r["partition"]) & (offset >= r["next_offset"]) for r in known]
    return log.where(reduce(or_, later, ~partition.isin([r["partition"] for r in known])))


def take_snapshot(spark: SparkSession, log: DataFrame, registry: DataFrame, positions: DataFrame, table_dir: str) -> None:
    """Makes the table of the records below ``positions`` the newest snapshot; other partitions add nothing."""
    folded = fold_accepted(spark, changes_before(log, positions), registry, "take_snapshot")
    publish_snapshot(folded.select(*tables.CHANGE_COLUMNS), positions.select("partition", "next_offset"), table_dir)


def changes_since(spark: SparkSession, log: DataFrame, registry: DataFrame, table_dir: str) -> DataFrame:
    """The latest change per key, deletes included, of the newest snapshot and the log after it.

    ``from_snapshot`` tells where a change was found; without a snapshot all come from the log.
    """
    newest = newest_snapshot(spark, table_dir)
    later = records_after(log, newest[1]) if newest else log
    latest = fold_accepted(spark, later, registry, "changes_since").select(*tables.CHANGE_COLUMNS, F.lit(False).alias("from_snapshot"))
    if newest is None:
        return latest
    both = newest[0].withColumn("from_snapshot", F.lit(True)).unionByName(latest)
    return tables.latest(both, ["key"], ["timestamp", "is_delete", *tables.OBJECT_FIELDS, "from_snapshot"])


def scan_object_table(spark: SparkSession, log: DataFrame, registry: DataFrame, table_dir: str) -> DataFrame:
    """All live rows now: the newest snapshot with the later changes applied."""
    latest = changes_since(spark, log, registry, table_dir)
    return tables.live(latest).select("key", *tables.OBJECT_FIELDS, "partition", "offset", "timestamp", "from_snapshot")


def refresh_snapshot(spark: SparkSession, log: DataFrame, registry: DataFrame, table_dir: str) -> DataFrame:
    """Applies the records after the newest snapshot to it and publishes the result as the next one.

    Stops at the log end found at the start. Returns the new (partition,
    next_offset) positions: just past the last record applied in each partition.
    """
    newest = newest_snapshot(spark, table_dir)
    new = records_after(log, newest[1]) if newest else log
    reached = new.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    if newest:
        reached = reached.unionByName(newest[1]).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
    path = f"{workspace(spark, 'refresh_snapshot')}/reached"
    reached.write.parquet(path)
    reached = spark.read.parquet(path)
    latest = changes_since(spark, changes_before(log, reached), registry, table_dir)
    publish_snapshot(latest.select(*tables.CHANGE_COLUMNS), reached, table_dir)
    return reached


def snapshot_object_table(spark: SparkSession, data_dir: str, group_id: str = "object-table") -> DataFrame:
    """The object table scanned from a snapshot at the group's positions and the later changes only."""
    log, registry = read_log_table(spark, data_dir, "object_updates"), read_registry(spark, data_dir)
    table_dir = workspace(spark, "snapshot_object_table")
    positions = group_positions(read_positions(spark, data_dir), group_id, OBJECT_TOPIC)
    take_snapshot(spark, log, registry, positions, table_dir)
    return scan_object_table(spark, log, registry, table_dir)


def refresh_table(
    spark: SparkSession, data_dir: str, group_id: str = "object-table", table_dir: str | None = None
) -> DataFrame:
    """Applies the records after the group's last run to its persisted table, then commits its new positions.

    ``table_dir`` is the table that the last run left. Without one, the table is
    first made as of the group's stored positions, or of the log end where a
    position lies past it. Returns the group's new positions.
    """
    log, registry = read_log_table(spark, data_dir, "object_updates"), read_registry(spark, data_dir)
    stored = read_positions(spark, data_dir)
    out = workspace(spark, "refresh_table")
    if table_dir is None:
        table_dir = f"{out}/table"
        ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("log_end"))
        ends.join(group_positions(stored, group_id, OBJECT_TOPIC), "partition").select(
            "partition", F.least("next_offset", "log_end").alias("next_offset")).write.parquet(f"{out}/made_at")
        made_at = spark.read.parquet(f"{out}/made_at")
        take_snapshot(spark, log, registry, made_at, table_dir)
    reached = refresh_snapshot(spark, log, registry, table_dir).select(
        F.lit(group_id).alias("group_id"), F.lit(OBJECT_TOPIC).alias("topic"), "partition", "next_offset")
    commit_positions(stored, reached.withColumn("committed_at", F.current_timestamp()), f"{out}/positions")
    return reached
