"""Structured Streaming versions of the router and the table jobs.

A source is a log folder, read with a declared schema, or any stream with a
log's columns, such as a topic. Progress lives in a checkpoint, so a stopped job
restarts where it left off. ``foreachBatch`` writes each batch under
``batch_id=N`` and then a marker under ``_committed``. Readers see only marked
batches. After a crash an unmarked batch is written anew over its leftovers, and
a marked one is left as it is, so readers never see a batch change. An output
folder belongs to one checkpoint: start a new one whenever the checkpoint starts
anew.

The table job is two queries. The first drops copies, decodes each record once
and writes changes and rejects to a typed log. The second keeps the tables by a
streaming ``max`` over (offset, partition, value) grouped by key, in update mode:
Spark keeps one row per key in the state store (RocksDB when configured) and
emits only keys that changed in a batch, so each batch publishes at most one
change per key. No watermark is used, since "latest" is offset order and a late
timestamp must never drop a record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions import frames, wire
from keyfold.operators import tables
from keyfold.operators.decode import decode_objects
from keyfold.plans.router import ROUTED_SCHEMA, QUARANTINE, TOPICS
from keyfold.operators.routing import DEFAULT_THRESHOLD, route
from keyfold.sources.logs import LOG_SCHEMA
from keyfold.sources.side_tables import registry_lookup
from keyfold.streaming.dedupe import first_copies

ENABLED_SCHEMA_ID = 203
TABLE_STORE = "Ktable-store"
ENABLED_STORE = "enabled-store"
OUTPUT_TOPIC = "Output"
FLUSH_INTERVAL = "30 seconds"
DECODED = "decoded"
DECODED_SCHEMA = (
    "partition int, offset long, timestamp timestamp, key string, is_delete boolean, name string, val1 int, val2 int, "
    "enabled boolean, reject_reason string, raw_key binary, raw_value binary, rejected boolean"
)

BatchHook = Callable[[int], None]


def read_log_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log folder (or glob) as an unbounded stream with the raw log schema; a stream is taken as it is."""
    if isinstance(source, DataFrame):
        return source.select(*LOG_SCHEMA.names)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")


def _mark_committed(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(
        f"{out_dir}/_committed/batch_id={batch_id}"
    )


def last_committed(spark: SparkSession, out_dir: str) -> int:
    """Id of the newest batch whose outputs are all written, -1 before the first; batches finish in order."""
    return spark.read.parquet(f"{out_dir}/_committed").agg(F.max("batch_id")).first()[0]


def _once_per_batch(
    spark: SparkSession, out_dir: str, write: Callable[[DataFrame, int], None], after_write: BatchHook | None,
    after_marker: BatchHook | None = None,
) -> Callable[[DataFrame, int], None]:
    """``write`` followed by the batch's marker, skipped for batches that have one.

    The hooks run when a batch's outputs are written but not yet visible, and
    when they are visible but the query has not recorded its progress.
    """
    spark.range(1).select(F.lit(-1).alias("batch")).write.mode("ignore").parquet(f"{out_dir}/_committed/batch_id=-1")

    def once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_committed(batch.sparkSession, out_dir):
            # Its rows are still computed, since that is what brings the query's state up to date.
            batch.write.format("noop").mode("overwrite").save()
            return
        write(batch, batch_id)
        if after_write is not None:
            after_write(batch_id)
        _mark_committed(batch.sparkSession, out_dir, batch_id)
        if after_marker is not None:
            after_marker(batch_id)

    return once


def read_committed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All finished batches of one output, with their batch_id."""
    return spark.read.parquet(f"{out_dir}/{name}").where(F.col("batch_id") <= last_committed(spark, out_dir))


def _run(query_builder, checkpoint: str, available_now: bool, processing_time: str | None):
    w = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def run_router_stream(
    spark: SparkSession,
    source: str | DataFrame,
    registry: DataFrame,
    out_dir: str,
    checkpoint: str,
    threshold: int = DEFAULT_THRESHOLD,
    max_files_per_trigger: int | None = None,
    after_write: BatchHook | None = None,
    available_now: bool = True,
    dedupe: bool = True,
):
    """Routes a log stream into topics ids and transactions and a quarantine under ``out_dir``.

    A record is written once even when its copies arrive in different batches;
    a source without copies passes ``dedupe=False`` and keeps no state. With ``available_now`` the call
    returns once everything present at start has been processed.
    """
    lookup = registry_lookup(registry)
    stream = read_log_stream(spark, source, max_files_per_trigger)
    if dedupe:
        stream = first_copies(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = route(batch, lookup, threshold)
        sink = F.when(F.col("outcome").isin(*TOPICS), F.col("outcome")).when(
            F.col("outcome") == "rejected", F.lit(QUARANTINE)
        )
        rows = routed.withColumn("sink", sink).where(F.col("sink").isNotNull())
        _write_batch(rows.select(*[f.name for f in ROUTED_SCHEMA.fields]), f"{out_dir}/outputs", batch_id, ["sink"])

    process = _once_per_batch(spark, out_dir, write, after_write)

    return _run(stream.writeStream.foreachBatch(process), checkpoint, available_now, None)


def read_stream_topics(spark: SparkSession, out_dir: str, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Records the router stream wrote to ``topics``, from finished batches only."""
    df = read_committed(spark, out_dir, "outputs").where(F.col("sink").isin(*topics))
    return df.withColumnRenamed("sink", "topic")


def decoded_records(stream: DataFrame, registry: DataFrame) -> DataFrame:
    """Each record once: a change of the table, or a reject with its raw bytes and reason.

    Records with a null key change nothing and are left out unless their value is rejected.
    """
    dec = decode_objects(first_copies(stream), registry_lookup(registry))
    rejected = F.col("reject_reason").isNotNull()
    return dec.where(F.col("key").isNotNull() | rejected).select(
        "partition", "offset", "timestamp", F.col("key_text").alias("key"), "is_delete", *tables.OBJECT_FIELDS,
        "reject_reason", F.when(rejected, F.col("key")).alias("raw_key"), F.when(rejected, F.col("value")).alias("raw_value"),
        rejected.alias("rejected"),
    )


def table_updates(changes: DataFrame) -> DataFrame:
    """The latest-value table of a stream of changes, as an update-mode aggregate with one state row per key."""
    packed = F.max(F.struct("offset", "partition", "timestamp", "is_delete", *tables.OBJECT_FIELDS))
    return changes.groupBy("key").agg(packed.alias("latest")).select("key", "latest.*")


def run_table_stream(
    spark: SparkSession,
    source: str | DataFrame,
    registry: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    after_write: BatchHook | None = None,
    available_now: bool = True,
    processing_time: str = FLUSH_INTERVAL,
    publish: bool = True,
    after_marker: BatchHook | None = None,
) -> list[StreamingQuery]:
    """Maintains both stores, the published change log and the quarantine of the enabled-status job.

    Per batch: the changed keys of the latest-value table are written to the
    table store, their (name = key, enabled) projection to the enabled store,
    and EnabledObject frames (null for deletes) to topic Output. With
    ``available_now`` the call returns once everything present at start has been
    processed. Otherwise both queries keep running until they are stopped, and
    ``processing_time`` is the flush interval: the time between two batches of
    the tables, and so between two published changes of a key.
    """
    decoded = f"{out_dir}/{DECODED}"
    stream = read_log_stream(spark, source, max_files_per_trigger)
    rows = decoded_records(stream, registry)
    # An empty folder, so that the tables can start before the first record is decoded.
    spark.createDataFrame([], DECODED_SCHEMA).write.mode("ignore").partitionBy("rejected").parquet(decoded)
    sink = rows.writeStream.partitionBy("rejected").format("parquet").option("path", decoded)
    decoding = _run(sink, f"{checkpoint}/decoding", available_now, None)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _write_batch(batch, f"{out_dir}/{TABLE_STORE}", batch_id)
        changed = session.read.schema(batch.schema).parquet(f"{out_dir}/{TABLE_STORE}/batch_id={batch_id}")
        _write_batch(
            changed.select("key", F.col("key").alias("name"), "enabled", "offset", "partition", "is_delete"),
            f"{out_dir}/{ENABLED_STORE}", batch_id,
        )
        if publish:
            value = wire.null_unless(
                ~F.col("is_delete"),
                frames.frame(ENABLED_SCHEMA_ID, wire.enabled_object(F.col("key"), F.col("enabled"))),
            )
            _write_batch(
                changed.select(F.col("key").cast("binary").alias("key"), value.alias("value"), "partition", "offset"),
                f"{out_dir}/{OUTPUT_TOPIC}", batch_id,
            )

    changes = spark.readStream.schema(DECODED_SCHEMA).parquet(decoded).where(~F.col("rejected"))
    process = _once_per_batch(spark, out_dir, write, after_write, after_marker)
    updates = table_updates(changes).writeStream.outputMode("update").foreachBatch(process)
    return [decoding, _run(updates, f"{checkpoint}/tables", available_now, processing_time)]


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records that the table job set aside, with their raw bytes and the reason."""
    rejects = spark.read.schema(DECODED_SCHEMA).parquet(f"{out_dir}/{DECODED}").where("rejected")
    return rejects.select(
        F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "partition", "offset", "timestamp", "reject_reason"
    )


def scan_running_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rows of a table as its running job holds them, read from the job's state store.

    Includes every batch that the job has finished, and may be called while the
    job goes on.
    """
    state = spark.read.format("statestore").load(f"{checkpoint}/tables")
    return tables.live(state.select("key.key", "value.max.*")).select("key", *tables.OBJECT_FIELDS, "partition", "offset", "timestamp")


def read_table_store(spark: SparkSession, out_dir: str, store: str = TABLE_STORE) -> DataFrame:
    """A store as of its last finished batch: per key the latest change, deletes removed."""
    changes = read_committed(spark, out_dir, store).drop("batch_id")
    cols = [c for c in changes.columns if c not in ("key", "offset", "partition")]
    return tables.live(tables.latest(changes, ["key"], cols))


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published change log (topic Output) of finished batches."""
    return read_committed(spark, out_dir, OUTPUT_TOPIC)


def run_decode_stream(
    spark: SparkSession, source: str | DataFrame, registry: DataFrame, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decodes a log stream into typed rows written by the exactly-once file sink, each record once."""
    stream = first_copies(read_log_stream(spark, source, max_files_per_trigger))
    dec = decode_objects(stream, registry_lookup(registry)).select(
        "partition", "offset", "timestamp", F.col("key_text").alias("key"), "is_delete",
        *tables.OBJECT_FIELDS, "reject_reason",
    )
    return _run(dec.writeStream.format("parquet").option("path", out_dir), checkpoint, True, None)
