"""Jobs over the object-update log: decoding, the latest-value table, the derived
enabled table, their change streams and stores, and per-key history reports.

Acceptance is the same everywhere: records with a null key are skipped, a null
value deletes its key, and a non-null value counts only when it is a valid
TestObject frame (two registered schemas carry it); anything else is
quarantined and changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyfold.functions import frames, wire
from keyfold.functions.protobuf import decode_test_object
from keyfold.functions.text import object_fields, store_entry
from keyfold.operators import tables
from keyfold.operators.decode import OBJECT_TYPES, decode_objects, with_frame
from keyfold.operators.ordered import count_switches, offset_block
from keyfold.session import workspace
from keyfold.sources.logs import OBJECT_TOPIC, distinct_records, key_text, read_log_table
from keyfold.sources.side_tables import broadcast_if_small, group_positions, read_positions, read_registry

OBJECT_SCHEMA_ID = 201
ENABLED_SCHEMA_ID = 203
TABLE_STORE = "Ktable-store"
ENABLED_STORE = "enabled-store"

# Expected-result SQL (DuckDB): the compacted object log, last record per key bytes.
COMPACTED_LOG_SQL = """
SELECT key, value, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM object_updates WHERE key IS NOT NULL) WHERE rn = 1
"""


def object_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_log_table(spark, data_dir, "object_updates"))


def decoded_objects(spark: SparkSession, data_dir: str, dedupe: bool = True, keyed: bool = False) -> DataFrame:
    """The object log decoded; ``dedupe`` drops repeated copies, ``keyed`` drops null keys before decoding."""
    log = read_log_table(spark, data_dir, "object_updates")
    if keyed:
        log = log.where(F.col("key").isNotNull())
    records = distinct_records(log) if dedupe else log
    return decode_objects(records, read_registry(spark, data_dir))


def changes(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Accepted records: what the latest-value table applies.

    With ``dedupe`` there is one row per record. Folds by highest offset pass
    ``dedupe=False``: identical copies cannot change a maximum, so they skip
    the shuffle that dedupe costs.
    """
    return tables.accepted_changes(decoded_objects(spark, data_dir, dedupe=dedupe, keyed=True))


def fold_accepted(spark: SparkSession, log: DataFrame, registry: DataFrame, job: str, depth: int = 3) -> DataFrame:
    """Latest accepted change per key text (deletes included), decoding only a few rows per key.

    The fold runs in the JVM over every record whose frame could be accepted
    (a delete, or a well-formed frame of a TestObject schema) and keeps the
    ``depth`` newest per key; Spark limits each task to those rows before the
    shuffle. Only they go through the Python codec, and the newest one that
    parses wins. A key whose ``depth`` newest frames all fail to parse has
    every candidate decoded and folded again, so the result stays exact; that
    second pass runs only when such a key exists. The kept rows are written to
    the work folder once, so the check and the result read the same rows.
    """
    framed = with_frame(log.where(F.col("key").isNotNull()), registry)
    could = F.col("value").isNull() | (F.col("frame_ok") & F.col("record_type").isin(*OBJECT_TYPES))
    candidates = framed.where(could).select(
        key_text("key").alias("key"), "partition", "offset", "timestamp", "value"
    )
    newest = Window.partitionBy("key").orderBy(F.col("offset").desc(), F.col("partition").desc())
    top = candidates.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= depth)
    dec = top.withColumn("_obj", decode_test_object(F.when(F.col("value").isNotNull(), frames.body("value"))))
    is_delete = F.col("value").isNull()
    decoded = dec.select(
        "key", "partition", "offset", "timestamp", is_delete.alias("is_delete"),
        *[F.when(~is_delete, F.col(f"_obj.{f}")).alias(f) for f in tables.OBJECT_FIELDS],
        (is_delete | F.coalesce(F.col("_obj.ok"), F.lit(False))).alias("_ok"),
    )
    path = f"{workspace(spark, job)}/newest"
    decoded.write.parquet(path)
    written = spark.read.parquet(path)
    best = tables.fold_latest(written.where(F.col("_ok")).drop("_ok"))
    exhausted = written.groupBy("key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_ok")).alias("_good")
    ).where((F.col("_good") == 0) & (F.col("_n") == depth)).select("key")
    if exhausted.limit(1).count() == 0:
        return best
    redo = framed.withColumn("_k", key_text("key")).join(
        broadcast_if_small(exhausted.withColumnRenamed("key", "_k")), on="_k", how="left_semi"
    ).drop("_k", "frame_ok", "schema_id", "record_type")
    redone = tables.fold_latest(tables.accepted_changes(decode_objects(redo, registry)))
    return best.unionByName(redone.select(*best.columns))


def decode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record typed as a TestObject, or marked with why it is rejected."""
    return decoded_objects(spark, data_dir).select(
        "partition", "offset", "timestamp", F.col("key_text").alias("key"), "is_delete",
        *tables.OBJECT_FIELDS, "reject_reason",
    )


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live key with its highest-offset accepted value and position."""
    return latest_table(spark, read_log_table(spark, data_dir, "object_updates"), read_registry(spark, data_dir))


def latest_table(spark: SparkSession, log: DataFrame, registry: DataFrame, job: str = "latest_by_key") -> DataFrame:
    """The latest-value table of a raw object log: live keys with their latest fields and position."""
    folded = fold_accepted(spark, log, registry, job)
    return tables.live(folded).select("key", *tables.OBJECT_FIELDS, "partition", "offset", "timestamp")


def table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's change stream: every accepted record, deletes with null fields."""
    return changes(spark, data_dir).select("partition", "offset", "key", "is_delete", *tables.OBJECT_FIELDS)


def coalesce_changes(spark: SparkSession, data_dir: str, interval: int = 10_000) -> DataFrame:
    """Last change per key within each flush interval of ``interval`` offsets of a partition."""
    out = tables.coalesce_changes(changes(spark, data_dir, dedupe=False), interval)
    return out.select("key", "partition", "block", "offset", "is_delete", *tables.OBJECT_FIELDS)


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change with its value replaced by (name = key, enabled)."""
    return tables.map_to_enabled(changes(spark, data_dir)).select(
        "partition", "offset", "key", "is_delete", "name", "enabled"
    )


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def derive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapped change stream folded into the named enabled table, persisted and read back.

    Mapping keeps the key, so folding the mapped stream picks the same record
    per key as folding the table's own changes; the fold runs first and only
    its winners are mapped.
    """
    folded = fold_accepted(spark, read_log_table(spark, data_dir, "object_updates"), read_registry(spark, data_dir),
                           "derive_table")
    mapped = tables.map_to_enabled(folded)
    derived = tables.live(mapped).select("key", "name", "enabled", "offset")
    return _persist(derived, f"{workspace(spark, 'derive_table')}/{ENABLED_STORE}")


def run_enabled_status(spark: SparkSession, data_dir: str) -> str:
    """The enabled-status job in batch; returns the folder holding its outputs.

    One pass over the log writes the quarantine and the published change log
    (topic Output: EnabledObject frames, deletes as null values). The
    latest-value store is folded from the written change log in one shuffle by
    key, and the enabled store is a projection of it: both keep the key and
    agree on the latest record, so no second fold is needed.

    Copies are dropped after decoding, on the narrow columns that are written,
    so each accepted change is published once and each reject is set aside once.
    The records passing each stage are counted during that write.
    """
    out = workspace(spark, "enabled_status")
    dec = decoded_objects(spark, data_dir, dedupe=False)
    accepted = F.col("key").isNotNull() & (F.col("is_delete") | F.col("reject_reason").isNull())
    sink = F.when(F.col("reject_reason").isNotNull(), F.lit("quarantine")).when(accepted, F.lit("Output"))
    dec = dec.withColumn("sink", sink)
    publish = (F.col("sink") == "Output") & ~F.col("is_delete")
    published = wire.null_unless(
        publish, frames.frame(ENABLED_SCHEMA_ID, wire.enabled_object(F.col("key_text"), F.col("enabled")))
    )
    value = F.coalesce(published, wire.null_unless(F.col("sink") == "quarantine", F.col("value")))
    rows = dec.select(
        "sink", "key", value.alias("value"),
        "partition", "offset", "timestamp", F.col("key_text"), "is_delete", *tables.OBJECT_FIELDS, "reject_reason",
    ).distinct()
    taps, no_key, is_change = Observation("enabled_status_stages"), F.col("key").isNull(), F.col("sink") == "Output"
    rows.observe(
        taps,
        F.count("*").alias("input"),
        F.count_if(no_key).alias("null_key"),
        F.count_if(~no_key & F.col("reject_reason").isNotNull()).alias("quarantined"),
        F.count_if(is_change).alias("table_record"),
        # An update that leaves the derived table as it is gets published too.
        F.count_if(is_change).alias("enabled_record"),
        F.count_if(is_change & F.col("is_delete")).alias("deletes"),
    ).where(F.col("sink").isNotNull()).write.partitionBy("sink").parquet(f"{out}/log")
    spark.createDataFrame(list(taps.get.items()), "stage string, records long").coalesce(1).write.parquet(f"{out}/counts")
    log = spark.read.schema(rows.schema).parquet(f"{out}/log").where(F.col("sink") == "Output")
    change_rows = log.select("partition", "offset", "timestamp", F.col("key_text").alias("key"), "is_delete",
                             *tables.OBJECT_FIELDS)
    tables.latest_by_key(change_rows).write.parquet(f"{out}/{TABLE_STORE}")
    store = spark.read.parquet(f"{out}/{TABLE_STORE}")
    store.select("key", F.col("key").alias("name"), "enabled", "partition", "offset").write.parquet(
        f"{out}/{ENABLED_STORE}"
    )
    return out


def read_store(spark: SparkSession, out: str, store: str) -> DataFrame:
    """A store as persisted by a finished job (Spark writes it only on job commit)."""
    return spark.read.parquet(f"{out}/{store}")


def enabled_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The derived enabled table: one row per live key with name = key and its enabled flag."""
    out = run_enabled_status(spark, data_dir)
    return read_store(spark, out, ENABLED_STORE).select("key", "name", "enabled")


def enabled_status_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records counted at each stage of the enabled-status job while it writes its outputs."""
    return spark.read.parquet(f"{run_enabled_status(spark, data_dir)}/counts")


def scan_stores(spark: SparkSession, out: str) -> DataFrame:
    t = read_store(spark, out, TABLE_STORE).select(
        F.lit(TABLE_STORE).alias("store"), "key", "name", "val1", "val2", "enabled"
    )
    e = read_store(spark, out, ENABLED_STORE).select(
        F.lit(ENABLED_STORE).alias("store"), "key", "name",
        F.lit(None).cast("int").alias("val1"), F.lit(None).cast("int").alias("val2"), "enabled",
    )
    return t.unionByName(e)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current rows of both stores after the enabled-status job has run."""
    return scan_stores(spark, run_enabled_status(spark, data_dir))


def print_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store entry rendered as 'key => fields'."""
    rows = scan_table(spark, data_dir)
    fields = F.when(
        F.col("store") == TABLE_STORE, object_fields(F.col("name"), F.col("val1"), F.col("val2"), F.col("enabled"))
    ).otherwise(F.concat_ws("|", F.col("key"), F.col("enabled").cast("string")))
    return rows.select("store", "key", store_entry(F.col("key"), fields).alias("line"))


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-delete table change as 'Entry: key => name|val1|val2|enabled'."""
    c = changes(spark, data_dir).where(~F.col("is_delete"))
    line = F.concat(
        F.lit("Entry: "),
        store_entry(F.col("key"), object_fields(F.col("name"), F.col("val1"), F.col("val2"), F.col("enabled"))),
    )
    return c.select("partition", "offset", line.alias("line"))


def valid_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded values that are neither deletes nor rejects; null keys included."""
    return decoded_objects(spark, data_dir).where(~F.col("is_delete") & F.col("reject_reason").isNull())


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid update re-keyed by the object name its payload carries."""
    return valid_updates(spark, data_dir).select(
        "partition", "offset", F.col("key_text").alias("old_key"), F.col("name").alias("new_key")
    )


def filter_enabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid update whose value says enabled, also written to topic EnabledOnly.

    A stream filter: a later disable or delete retracts nothing.
    """
    kept = valid_updates(spark, data_dir).where(F.col("enabled"))
    path = f"{workspace(spark, 'filter_enabled')}/EnabledOnly"
    kept.select("key", "value", "partition", "offset", "timestamp", "key_text", "name", "val1", "val2").write.parquet(
        path
    )
    back = spark.read.parquet(path)
    return back.select("partition", "offset", F.col("key_text").alias("key"), "name", "val1", "val2")


def key_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: accepted changes, deletes, first and last write time, and whether it lives."""
    c = changes(spark, data_dir)
    last = F.max(F.struct("offset", "partition", "is_delete"))
    return c.groupBy("key").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("is_delete")).alias("deletes"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        (~last.getField("is_delete")).alias("live"),
    )


def enabled_flips(spark: SparkSession, data_dir: str, block_size: int = 1 << 20) -> DataFrame:
    """Per key: valid updates, how often enabled switched between consecutive ones, and the last value.

    Ordered by (offset, partition) within blocks of offsets, so a hot key's
    history is spread over many tasks; copies of a record are skipped in the
    same pass instead of by a dedupe shuffle.
    """
    dec = decoded_objects(spark, data_dir, dedupe=False, keyed=True)
    v = dec.where(~F.col("is_delete") & F.col("reject_reason").isNull()).select(
        F.col("key_text").alias("key"), "offset", "partition", "enabled"
    )
    out = count_switches(v, ["key"], ["offset", "partition"], "enabled", offset_block(F.col("offset"), block_size))
    return out.select(
        "key", F.col("rows").cast("bigint").alias("updates"), F.col("switches").alias("flips"),
        F.col("last_value").alias("last_enabled"),
    )


def enabled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live, enabled, disabled and deleted key counts of the derived table."""
    folded = fold_accepted(spark, read_log_table(spark, data_dir, "object_updates"), read_registry(spark, data_dir),
                           "enabled_summary")
    is_live = ~F.col("is_delete")
    return folded.agg(
        F.count_if(is_live).alias("live_keys"),
        F.count_if(is_live & F.col("enabled")).alias("enabled_keys"),
        F.count_if(is_live & ~F.col("enabled")).alias("disabled_keys"),
        F.count_if(F.col("is_delete")).alias("deleted_keys"),
    )


def changes_before(c: DataFrame, positions: DataFrame) -> DataFrame:
    """Records below a reader group's stored position; partitions without one contribute nothing.

    The positions go to the records: joined by a shuffle, all records of a log
    partition would meet in one task.
    """
    return c.join(broadcast_if_small(positions), on="partition").where(F.col("offset") < F.col("next_offset")).drop("next_offset")


def table_as_of(spark: SparkSession, data_dir: str, group_id: str = "object-catchup") -> DataFrame:
    """The latest-value table as ``group_id`` last saw it, from records below its positions."""
    pos = group_positions(read_positions(spark, data_dir), group_id, OBJECT_TOPIC)
    log = changes_before(read_log_table(spark, data_dir, "object_updates"), pos)
    return latest_table(spark, log, read_registry(spark, data_dir), "table_as_of")


def key_history_as_of(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The latest-value table made of the records created before ``as_of``.

    Answers "what did the table hold at time T" by create time rather than by
    a reader group's offsets: every record with a timestamp below the cut is
    folded in log order, late records included, and later ones are ignored.
    ``as_of`` is a timestamp text read in the session time zone (UTC in
    sessions made by ``build_session``); without it the cut is the whole
    second halfway between the log's earliest and latest create time, taken
    as a scalar subquery, so the cut never passes through the Spark driver as data.
    """
    log = read_log_table(spark, data_dir, "object_updates")
    if as_of is None:
        seconds = (F.unix_seconds(F.min("timestamp")) + F.unix_seconds(F.max("timestamp"))) / 2
        cut = log.select(F.timestamp_seconds(F.floor(seconds))).scalar()
    else:
        cut = F.lit(as_of).cast("timestamp")
    return latest_table(spark, log.where(F.col("timestamp") < cut), read_registry(spark, data_dir),
                        "key_history_as_of")


def table_diff(spark: SparkSession, data_dir: str, group_id: str = "object-catchup") -> DataFrame:
    """Keys a lagging reader group would see inserted, updated or deleted on catching up."""
    log = read_log_table(spark, data_dir, "object_updates")
    registry = read_registry(spark, data_dir)
    pos = group_positions(read_positions(spark, data_dir), group_id, OBJECT_TOPIC)
    old = latest_table(spark, changes_before(log, pos), registry, "table_diff_old")
    new = latest_table(spark, log, registry, "table_diff_new")
    return tables.diff_tables(old, new)


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as a compacted topic holds it: last record per key bytes, raw and undecoded.

    Copies of a record cannot change a maximum, so no dedupe pass is needed.
    """
    log = read_log_table(spark, data_dir, "object_updates").where(F.col("key").isNotNull())
    compacted = tables.latest(log, ["key"], ["value", "timestamp"])
    return _persist(
        compacted.select("key", "value", "partition", "offset", "timestamp"),
        f"{workspace(spark, 'compact_log')}/object-updates",
    )


APPLIED = "batch_id long, attempt string"


def _applied(spark: SparkSession, table_dir: str) -> DataFrame:
    """The finished batches, each with the attempt that wrote it."""
    return spark.read.schema(APPLIED).parquet(f"{table_dir}/applied")


def apply_batches(batch_changes: DataFrame, table_dir: str) -> None:
    """Adds the winning changes of all batches that the table does not hold yet.

    Every attempt writes to a folder of its own, then lists its batches in a
    single file, which makes them visible at once. A retry therefore never
    touches what readers see, and an attempt that failed is never read.
    """
    spark, attempt = batch_changes.sparkSession, uuid.uuid4().hex
    spark.createDataFrame([], APPLIED).write.mode("ignore").parquet(f"{table_dir}/applied")
    path = f"{table_dir}/changes/attempt={attempt}"
    batch_changes.join(_applied(spark, table_dir), "batch_id", "left_anti").write.parquet(path)
    batches = spark.read.schema(batch_changes.schema).parquet(path).select("batch_id").distinct()
    listed = batches.select(F.col("batch_id").cast("long"), F.lit(attempt).alias("attempt"))
    listed.repartition(1).write.mode("append").parquet(f"{table_dir}/applied")


def read_upserted(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The table after all applied batches: per key the last change of the last batch, deletes removed."""
    written = spark.read.schema(StructType([*schema.fields, StructField("attempt", StringType())])).parquet(f"{table_dir}/changes")
    applied = written.join(_applied(spark, table_dir), ["batch_id", "attempt"], "left_semi")
    folded = tables.latest(applied, ["key"], ["timestamp", "is_delete", *tables.OBJECT_FIELDS],
                           order=("batch_id", "offset", "partition"))
    return tables.live(folded).select("key", *tables.OBJECT_FIELDS, "partition", "offset", "timestamp")


def upsert_exactly_once(spark: SparkSession, data_dir: str, interval: int = 10_000) -> DataFrame:
    """Applies the change log in batches of ``interval`` offsets; a retried batch has no extra effect.

    All batches are applied, then the first one is applied again as a retry
    would, and the table is read back.
    """
    c = changes(spark, data_dir, dedupe=False).withColumn("batch_id", tables.flush_block(F.col("offset"), interval))
    batched = tables.latest(
        c, ["batch_id", "key"], ["timestamp", "is_delete", *tables.OBJECT_FIELDS]
    )
    table_dir = f"{workspace(spark, 'upsert_exactly_once')}/table"
    apply_batches(batched, table_dir)
    first = batched.agg(F.min("batch_id")).first()[0]
    if first is not None:
        apply_batches(batched.where(F.col("batch_id") == first), table_dir)
    return read_upserted(spark, table_dir, batched.schema)


def encode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and deleted records framed back into TestObject values with schema id 201."""
    dec = decoded_objects(spark, data_dir).where(F.col("is_delete") | F.col("reject_reason").isNull())
    body = wire.test_object(F.col("name"), F.col("val1"), F.col("val2"), F.col("enabled"))
    value = wire.null_unless(~F.col("is_delete"), frames.frame(OBJECT_SCHEMA_ID, body))
    return dec.select("partition", "offset", F.col("key_text").alias("key"), value.alias("value"))
