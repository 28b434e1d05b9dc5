"""Health reports over the raw logs: copies, offset gaps, late records, skew,
hot keys, and frame validity, run before jobs rely on offset order or payloads.

All reports are aggregates whose partial step runs map-side, so a hot key or a
busy partition costs one row per task in the shuffle, never its full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.decode import MIXED_TYPES, OBJECT_TYPES, validation_status
from keyfold.operators.ordered import DEFAULT_BLOCK, offset_block, running_max_before
from keyfold.session import workspace
from keyfold.sources.logs import RECORD_ID, distinct_records, key_text, read_log_table, read_logs
from keyfold.sources.side_tables import read_registry, registry_lookup
from keyfold.functions import frames

LOGS = ["object_updates", "mixed_input", "purchase_events"]
FRAMED = {"object_updates": OBJECT_TYPES, "mixed_input": MIXED_TYPES}

# Expected-result SQL (DuckDB) over the three logs registered as views under their names.
ALL_LOGS_SQL = "(SELECT * FROM object_updates UNION ALL SELECT * FROM mixed_input UNION ALL SELECT * FROM purchase_events)"

OFFSET_INTEGRITY_SQL = f"""
SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS first_offset,
       max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated_rows
FROM {ALL_LOGS_SQL} GROUP BY topic, "partition"
"""

LOG_COPIES_SQL = f"""
SELECT topic, "partition", "offset", count(*) AS copies
FROM {ALL_LOGS_SQL} GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

PARTITION_SKEW_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM {ALL_LOGS_SQL}),
k AS (SELECT topic, "partition", key, count(*) AS n FROM r GROUP BY topic, "partition", key)
SELECT topic, "partition", sum(n)::BIGINT AS records,
       coalesce(sum(n) FILTER (WHERE key IS NULL), 0)::BIGINT AS null_key_records,
       count(*) FILTER (WHERE key IS NOT NULL) AS distinct_keys,
       coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0)::BIGINT AS top_key_records
FROM k GROUP BY topic, "partition"
"""

TOP_KEYS_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM {ALL_LOGS_SQL} WHERE key IS NOT NULL),
k AS (SELECT topic, key, count(*) AS n FROM r GROUP BY topic, key),
ranked AS (SELECT topic, key, n, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key ASC) AS rnk FROM k)
SELECT topic, rnk::INTEGER AS "rank", decode(key) AS key, n AS records FROM ranked WHERE rnk <= 10
"""

HOURLY_VOLUME_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM {ALL_LOGS_SQL})
SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       count(DISTINCT key) AS distinct_keys, min("offset") AS first_offset, max("offset") AS last_offset
FROM r GROUP BY topic, "partition", date_trunc('hour', "timestamp")
"""

ROUTER_BACKLOG_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM mixed_input),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM r)
SELECT "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(high) - epoch_us("timestamp") > 60000000) AS late_records,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM h GROUP BY "partition", date_trunc('hour', "timestamp")
"""

KEY_COLLISIONS_SQL = """
WITH r AS (SELECT DISTINCT key, "partition", "offset", "timestamp",
                  CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
                       THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS u
           FROM mixed_input WHERE key IS NOT NULL),
t AS (SELECT r.*, reg.record_type FROM r LEFT JOIN schema_registry reg
      ON reg.schema_id = CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END)
SELECT key, count(*) AS records, count(DISTINCT "partition")::INTEGER AS partitions,
       list_sort(list_distinct(list(record_type))) AS record_types,
       count(*) FILTER (WHERE record_type IS NULL) AS untyped_records,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM t GROUP BY key HAVING count(*) > 1
"""

SCHEMA_USAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM (SELECT * FROM object_updates UNION ALL SELECT * FROM mixed_input)
           WHERE value IS NOT NULL),
s AS (SELECT topic, "timestamp",
             CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
                  THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS u
      FROM r),
g AS (SELECT topic, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END::INTEGER AS schema_id,
             count(*) AS records, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
      FROM s GROUP BY ALL)
SELECT g.topic, g.schema_id, reg.record_type, g.records, g.first_timestamp, g.last_timestamp
FROM g LEFT JOIN schema_registry reg ON g.schema_id = reg.schema_id
"""


def all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_logs(spark, data_dir, LOGS)


def with_copies(log: DataFrame) -> DataFrame:
    """One row per record with ``copies``: the number of identical rows exported for it."""
    return log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_log_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records exported more than once, with their number of copies.

    The same pass writes every log with exactly one row per record,
    partitioned by topic, so readers of the cleaned logs never see a copy.
    """
    out = workspace(spark, "dedupe_log_copies")
    records = with_copies(all_logs(spark, data_dir))
    records.write.partitionBy("topic").parquet(f"{out}/logs")
    counted = spark.read.schema(records.schema).parquet(f"{out}/logs")
    return counted.where(F.col("copies") > 1).select(*RECORD_ID, "copies")


def offset_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: offset range, offsets missing inside it, and repeated rows."""
    log = all_logs(spark, data_dir)
    agg = log.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "topic", "partition", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("repeated_rows"),
    )


def late_records(spark: SparkSession, data_dir: str, min_lateness_us: int = 60_000_000,
                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Records created more than ``min_lateness_us`` before the newest timestamp at lower offsets.

    The running maximum per partition is computed in blocks of offsets, so a
    partition is not funnelled through one task. Copies of a record share its
    offset and never count as earlier than each other, so the log is not
    deduplicated first; only the few late rows are.
    """
    recs = all_logs(spark, data_dir).select("topic", "partition", "offset", "key", "timestamp")
    high = running_max_before(recs, ["topic", "partition"], ["offset"], "timestamp",
                              offset_block(F.col("offset"), block_size), "_high")
    lateness = F.unix_micros(F.col("_high")) - F.unix_micros(F.col("timestamp"))
    late = high.withColumn("lateness_us", lateness).where(F.col("lateness_us") > min_lateness_us)
    return late.select(
        "topic", "partition", "offset", key_text("key").alias("key"), "timestamp", "lateness_us"
    ).distinct()


def key_counts(spark: SparkSession, data_dir: str, group: list[str]) -> DataFrame:
    """Distinct records counted per ``group`` and key bytes (null keys form one group)."""
    recs = distinct_records(all_logs(spark, data_dir).select("topic", "partition", "offset", "key"))
    return recs.groupBy(*group, "key").agg(F.count(F.lit(1)).alias("n"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: records, null-key records, distinct keys, busiest key's records."""
    kc = key_counts(spark, data_dir, ["topic", "partition"])
    has_key = F.col("key").isNotNull()
    return kc.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(~has_key, F.col("n"))), F.lit(0)).alias("null_key_records"),
        F.count_if(has_key).alias("distinct_keys"),
        F.coalesce(F.max(F.when(has_key, F.col("n"))), F.lit(0)).alias("top_key_records"),
    )


def hot_keys_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most records per topic, exactly; ties by key bytes.

    ``row_number() <= k`` lets Spark keep only the top rows of each task before
    the shuffle by topic.
    """
    kc = key_counts(spark, data_dir, ["topic"]).where(F.col("key").isNotNull())
    w = Window.partitionBy("topic").orderBy(F.col("n").desc(), F.col("key").asc())
    top = kc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("topic", F.col("rank").cast("int"), key_text("key").alias("key"), F.col("n").alias("records"))


def approx_distinct_keys(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null keys per topic and partition.

    Copies do not change a distinct count, so no dedupe pass is needed.
    """
    log = all_logs(spark, data_dir)
    return log.groupBy("topic", "partition").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str, share: float = 0.01, track: int = 65536) -> DataFrame:
    """Keys holding at least ``share`` of a topic's records, counted by a frequent-items sketch.

    Keys are listed when their estimate reaches three quarters of ``share``:
    with the sketch's small error that keeps every key at ``share`` or more
    and leaves out every key under half of it. The sketch tracks ``track`` items per aggregation buffer and merges across
    tasks, so memory stays fixed however many keys there are; its count error
    is a small fraction of the topic's size. Keys are counted by their bytes.
    """
    recs = distinct_records(all_logs(spark, data_dir).select("topic", "partition", "offset", "key")).where(
        F.col("key").isNotNull()
    )
    limit = int(2 / share)
    items = recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(hex(key), {limit}, {track})").alias("top"),
    )
    hot = items.select("topic", "total", F.explode("top").alias("t"))
    hot = hot.where(F.col("t.count") >= F.lit(0.75 * share) * F.col("total"))
    return hot.select(
        "topic", key_text(F.unhex("t.item")).alias("key"), F.col("t.count").cast("double").alias("records")
    )


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, partition and hour of create time: records, distinct keys and the offset range.

    Hours are UTC hours, computed from epoch seconds so that the session time
    zone does not move their boundaries.

    Shows how much each partition received per hour and how far apart the
    offsets of one hour lie, to size backlogs and spot late arrivals (an hour
    whose offsets reach far past its neighbours' was written late).
    """
    recs = distinct_records(all_logs(spark, data_dir).select("topic", "partition", "offset", "key", "timestamp"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600).alias("hour")
    return recs.groupBy("topic", "partition", hour).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def router_backlog_by_hour(spark: SparkSession, data_dir: str, min_lateness_us: int = 60_000_000,
                           block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per partition of the mixed log and UTC hour of create time: records, late ones, offset range.

    The router reads the mixed log in offset order, so each hour's records
    and how many of them arrived late (created more than ``min_lateness_us``
    before the newest timestamp already seen at lower offsets of the
    partition) size the work of catching up after an outage. The running
    maximum is computed in blocks of offsets, as in ``late_records``, so a
    busy partition is not funnelled through one task. Copies of a record are
    counted once by marking the first of them in the window's sort, which
    spares a dedupe shuffle; the hourly totals are partial-aggregated map-side.
    """
    recs = read_log_table(spark, data_dir, "mixed_input").select("partition", "offset", "timestamp")
    high = running_max_before(recs, ["partition"], ["offset"], "timestamp",
                              offset_block(F.col("offset"), block_size), "_high", first_copy="_first")
    first = F.col("_first")
    late = first & (F.unix_micros(F.col("_high")) - F.unix_micros(F.col("timestamp")) > min_lateness_us)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600).alias("hour")
    return high.groupBy("partition", hour).agg(
        F.count_if(first).alias("records"),
        F.count_if(late).alias("late_records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-log keys carried by more than one record, with the record types they carried.

    Producers number their keys with one counter for both prefixes that
    restarts with the process, so a key can name several unrelated records;
    the router therefore never deduplicates by key. This report shows which
    keys repeat, across how many partitions, with which registered record
    types, how many of their records have no registered type (null, badly
    framed or unregistered values), and when they were written. Copies of one
    record count once. Keys are reported as the log holds them, raw bytes, so
    keys that differ only in bytes that are not valid UTF-8 stay apart.

    The dedupe hashes whole narrow rows, so a hot key spreads over all tasks;
    the per-key aggregate runs partially map-side, and its sets are bounded by
    the topic's partition count and the registry size.
    """
    log = read_log_table(spark, data_dir, "mixed_input").where(F.col("key").isNotNull())
    recs = distinct_records(log.select(
        "key", "partition", "offset", "timestamp", frames.schema_id("value").alias("schema_id"),
    ))
    typed = recs.join(registry_lookup(read_registry(spark, data_dir)), on="schema_id", how="left")
    agg = typed.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.size(F.collect_set("partition")).alias("partitions"),
        F.array_sort(F.collect_set("record_type")).alias("record_types"),
        F.count_if(F.col("record_type").isNull()).alias("untyped_records"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return agg.where(F.col("records") > 1)


def framed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of both framed logs, copies included, with its validation status."""
    registry = read_registry(spark, data_dir)
    objects, mixed = (
        validation_status(read_log_table(spark, data_dir, name), registry, expected) for name, expected in FRAMED.items()
    )
    return objects.unionByName(mixed)


def validate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic and validation status, with rows repeated beyond the first copy.

    Rows get their status where they are read, so only positions and statuses are shuffled.
    """
    records = framed_status(spark, data_dir).groupBy(*RECORD_ID, "status").agg(F.count(F.lit(1)).alias("copies"))
    return records.groupBy("topic", "status").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("copies") - 1).alias("repeated_rows")
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable or foreign-typed records with raw bytes and reason, written to a quarantine table.

    Copies are dropped among the bad rows only, so good records are not shuffled.
    """
    bad = distinct_records(framed_status(spark, data_dir).where(~F.col("status").isin("ok", "null_value")).select(
        "topic", "partition", "offset", "key", "value", F.col("status").alias("reason"), "timestamp"
    ))
    path = f"{workspace(spark, 'quarantine')}/quarantine"
    bad.write.partitionBy("topic").parquet(path)
    back = spark.read.schema(bad.schema).parquet(path)
    return back.select("topic", "partition", "offset", "key", "value", "reason", "timestamp")


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and schema id: registered record type, records and time range."""
    registry = read_registry(spark, data_dir)
    parts = []
    for name in FRAMED:
        log = read_log_table(spark, data_dir, name).where(F.col("value").isNotNull())
        narrow = log.select(*RECORD_ID, "timestamp", frames.schema_id("value").alias("schema_id"))
        parts.append(distinct_records(narrow))
    recs = parts[0].unionByName(parts[1])
    agg = recs.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return agg.join(registry_lookup(registry), on="schema_id", how="left").select(
        "topic", "schema_id", "record_type", "records", "first_timestamp", "last_timestamp"
    )
