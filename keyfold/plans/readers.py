"""Reader groups over the logs: lag, incremental reads, replays and catch-up runs.

Each job starts from a positions table, reads what its group has not
consumed, writes its results, and commits new positions as a new version of
the positions table in its work folder; a run started from that version over
unchanged data reads nothing new. Folds by highest offset read the raw log,
since repeated copies cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import tables
from keyfold.plans.mixed_log import mixed_records, routed_rows
from keyfold.plans.object_log import latest_table
from keyfold.plans.positions import commit_positions, earliest_positions, positions_after, unread
from keyfold.plans.router import ROUTED_SCHEMA, read_outputs, read_topics, run_router
from keyfold.session import workspace
from keyfold.sources.logs import MIXED_TOPIC, OBJECT_TOPIC, distinct_records, key_text, read_log_table, read_logs
from keyfold.sources.side_tables import broadcast_if_small, group_positions, read_positions, read_registry

LOGS = ["object_updates", "mixed_input", "purchase_events"]

# Expected-result SQL (DuckDB) over the tables registered as views under their names.
CONSUMER_LAG_SQL = """
WITH e AS (SELECT topic, "partition", max("offset") + 1 AS log_end
           FROM (SELECT * FROM object_updates UNION ALL SELECT * FROM mixed_input
                 UNION ALL SELECT * FROM purchase_events) GROUP BY topic, "partition")
SELECT p.group_id, p.topic, p."partition", p.next_offset, e.log_end, e.log_end - p.next_offset AS lag
FROM consumer_offsets p LEFT JOIN e ON p.topic = e.topic AND p."partition" = e."partition"
"""

UNREAD_OBJECTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM object_updates),
p AS (SELECT "partition", max(next_offset) AS next_offset FROM consumer_offsets
      WHERE group_id = 'object-table' AND topic = 'object-updates' GROUP BY "partition")
SELECT r."partition", r."offset", decode(r.key) AS key
FROM r LEFT JOIN p ON r."partition" = p."partition"
WHERE p.next_offset IS NULL OR r."offset" >= p.next_offset
"""

EARLIEST_POSITIONS_SQL = """
SELECT 'object-catchup' AS group_id, 'object-updates' AS topic, "partition", min("offset") AS next_offset
FROM object_updates GROUP BY "partition"
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored position with its partition's log end and the offset distance between them."""
    ends = read_logs(spark, data_dir, LOGS).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end")
    )
    pos = read_positions(spark, data_dir)
    j = pos.join(broadcast_if_small(ends), on=["topic", "partition"], how="left")
    return j.select(
        "group_id", "topic", "partition", "next_offset", "log_end",
        (F.col("log_end") - F.col("next_offset")).alias("lag"),
    )


def unread_objects(spark: SparkSession, data_dir: str, stored: DataFrame, group_id: str) -> DataFrame:
    """Positions and keys of the object records past the group's positions; only these are searched for copies."""
    log = read_log_table(spark, data_dir, "object_updates").select("partition", "offset", "key")
    return distinct_records(unread(log, group_positions(stored, group_id, OBJECT_TOPIC)))


def incremental_read(
    spark: SparkSession, data_dir: str, stored: DataFrame, group_id: str = "object-table"
) -> tuple[DataFrame, DataFrame]:
    """(records read, committed positions) of one incremental run of ``group_id`` from ``stored``."""
    new = unread_objects(spark, data_dir, stored, group_id)
    out = workspace(spark, "read_incremental")
    new.select("partition", "offset", key_text("key").alias("key")).write.parquet(f"{out}/records")
    read = spark.read.parquet(f"{out}/records")
    committed = commit_positions(stored, positions_after(read, group_id, OBJECT_TOPIC), f"{out}/positions")
    return read, committed


def read_incremental(
    spark: SparkSession, data_dir: str, group_id: str = "object-table", positions: DataFrame | None = None
) -> DataFrame:
    """Object records the group has not consumed yet; its positions then move past them.

    ``positions`` defaults to the stored positions table; pass the table a
    previous run committed to continue from there.
    """
    stored = read_positions(spark, data_dir) if positions is None else positions
    return incremental_read(spark, data_dir, stored, group_id)[0]


def replay_log(spark: SparkSession, data_dir: str, group_id: str = "object-catchup") -> DataFrame:
    """Resets the group to the earliest record of every partition and rebuilds its table anew.

    Returns the group's reset positions; other groups' positions are untouched.
    """
    stored = read_positions(spark, data_dir)
    out = workspace(spark, "replay_log")
    log = read_log_table(spark, data_dir, "object_updates")
    earliest_positions(log, group_id, OBJECT_TOPIC).write.parquet(f"{out}/reset")
    reset = spark.read.parquet(f"{out}/reset")
    commit_positions(stored, reset, f"{out}/positions")
    latest_table(spark, log, read_registry(spark, data_dir), "replay_log").write.parquet(f"{out}/table")
    return reset.select("group_id", "topic", "partition", "next_offset")


def catch_up_object_table(spark: SparkSession, data_dir: str, group_id: str = "object-catchup") -> DataFrame:
    """Rewinds the group to the start, folds the whole log into the table, commits the log end."""
    stored = read_positions(spark, data_dir)
    records = read_log_table(spark, data_dir, "object_updates")
    out = workspace(spark, "catch_up")
    rewound = commit_positions(stored, earliest_positions(records, group_id, OBJECT_TOPIC), f"{out}/rewound")
    start = group_positions(rewound, group_id, OBJECT_TOPIC)
    latest_table(spark, unread(records, start), read_registry(spark, data_dir), "catch_up").write.parquet(
        f"{out}/table"
    )
    commit_positions(rewound, positions_after(records, group_id, OBJECT_TOPIC), f"{out}/positions")
    return spark.read.parquet(f"{out}/table").select("key", *tables.OBJECT_FIELDS)


def incremental_route(
    spark: SparkSession, data_dir: str, stored: DataFrame, group_id: str = "mixed-router",
    topics_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(rows routed by this run, committed positions) of one incremental router run from ``stored``.

    With ``topics_dir`` the routed records and rejects are appended to the
    topics and quarantine an earlier run wrote there. What a run that failed
    before its commit already wrote is not written again.
    """
    log = mixed_records(spark, data_dir, dedupe=False)
    start = group_positions(stored, group_id, MIXED_TOPIC)
    new = distinct_records(unread(log, start))
    out = workspace(spark, "route_new_records")
    new.write.parquet(f"{out}/new_records")
    new = spark.read.parquet(f"{out}/new_records")
    target = topics_dir or out
    spark.createDataFrame([], ROUTED_SCHEMA).write.mode("ignore").partitionBy("sink").parquet(f"{target}/outputs")
    written = unread(read_outputs(spark, target).select("partition", "offset"), start)
    missing = new.join(written, on=["partition", "offset"], how="left_anti")
    run_router(missing, read_registry(spark, data_dir), target, mode="append")
    committed = commit_positions(stored, positions_after(new, group_id, MIXED_TOPIC), f"{out}/positions")
    added = new.select("partition", "offset")
    rows = routed_rows(read_topics(spark, target)).join(added, on=["partition", "offset"], how="left_semi")
    return rows, committed


def route_new_records(
    spark: SparkSession, data_dir: str, group_id: str = "mixed-router", positions: DataFrame | None = None,
    topics_dir: str | None = None,
) -> DataFrame:
    """Routes only the mixed-log records after the router group's positions, then commits."""
    stored = read_positions(spark, data_dir) if positions is None else positions
    return incremental_route(spark, data_dir, stored, group_id, topics_dir)[0]
