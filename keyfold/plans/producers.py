"""Producing records into logs: seeded synthetic data, appends and repartitioning.

New records land in a partition chosen by their key and get consecutive
offsets after that partition's current end. Offsets are numbered per
partition in blocks (see ``keyfold.operators.ordered``), never with a global
window, so a large append is numbered by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import frames
from keyfold.functions.draws import made_up_word, pick, uniform
from keyfold.functions import wire
from keyfold.operators.ordered import DEFAULT_BLOCK, number_within, offset_block
from keyfold.session import workspace
from keyfold.sources.logs import LOG_SCHEMA, distinct_records, key_text, read_log_table, value_text
from keyfold.sources.side_tables import broadcast_if_small

PERSON_SCHEMA_ID, TRANSACTION_SCHEMA_ID, OBJECT_SCHEMA_ID = 103, 104, 201
ROWS_PER_PARTITION = 1_000_000

# Expected-result SQL (DuckDB): purchases from the cut-off on, appended after each partition's end.
APPENDED_PURCHASES_SQL = """
WITH r AS (SELECT DISTINCT * FROM purchase_events),
e AS (SELECT "partition", max("offset") AS m FROM r
      WHERE "timestamp" < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY "partition"),
b AS (SELECT * FROM r WHERE "timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00')
SELECT decode(b.key) AS key, b."partition", b."offset" AS source_offset,
       coalesce(e.m, -1) + row_number() OVER (PARTITION BY b."partition" ORDER BY b."offset") AS "offset"
FROM b LEFT JOIN e ON b."partition" = e."partition"
"""


def utc_instant(text: str) -> dt.datetime:
    """An ISO date-time read as UTC unless it names its own offset, whatever the session time zone."""
    t = dt.datetime.fromisoformat(text)
    return t if t.tzinfo is not None else t.replace(tzinfo=dt.timezone.utc)


def _range(spark: SparkSession, n: int) -> DataFrame:
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    return spark.range(0, n, numPartitions=parts).withColumnRenamed("id", "seq")


def _scalars(df: DataFrame, *exprs) -> tuple:
    """A few aggregate numbers (counts, bounds) brought to the driver as parameters."""
    return tuple(df.agg(*exprs).first())


def records_and_partitions(log: DataFrame) -> tuple[int, list[int]]:
    """How many distinct records a log holds, and its partitions."""
    counts = log.groupBy("partition").agg(F.count_distinct("offset").alias("n")).collect()
    return sum(r["n"] for r in counts), sorted(r["partition"] for r in counts)


def partition_ends(log: DataFrame) -> DataFrame:
    """(partition, end): the largest offset present per partition."""
    return broadcast_if_small(log.groupBy("partition").agg(F.max("offset").alias("end")))


def key_partition(key_bytes, partitions: list[int]):
    """A partition fixed by the key bytes, among the log's existing partitions."""
    arr = F.array(*[F.lit(p) for p in sorted(partitions)])
    return F.element_at(arr, (F.pmod(F.xxhash64(key_bytes), F.lit(len(partitions))) + 1).cast("int"))


def assign_offsets(new: DataFrame, ends: DataFrame, order: str = "seq", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Offsets end + 1, end + 2, ... per partition in ``order``; an empty partition starts at 0."""
    numbered = number_within(new, ["partition"], [order], offset_block(F.col(order), block), out="_n")
    j = numbered.join(ends, on="partition", how="left")
    return j.withColumn("offset", F.coalesce(F.col("end"), F.lit(-1)) + 1 + F.col("_n")).drop("_n", "end")


def append_to_log(rows: DataFrame, topic: str, log_dir: str) -> None:
    """Appends raw log rows (key, value bytes, partition, offset) to the log at ``log_dir``.

    Rows keep their create time; those without a ``timestamp`` are created now.
    """
    created = F.col("timestamp") if "timestamp" in rows.columns else F.current_timestamp().alias("timestamp")
    out = rows.select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset", created,
    )
    out.select(*[f.name for f in LOG_SCHEMA.fields]).write.mode("append").parquet(log_dir)


def object_updates(spark: SparkSession, seed: int, n: int, k: int) -> DataFrame:
    """n seeded updates over k objects: key = name = 'obj-' + ten digits."""
    base = _range(spark, n)
    j = uniform(seed, "key", F.col("seq"), k)
    key = F.format_string("obj-%010d", j)
    return base.select(
        "seq", key.alias("key"), key.alias("name"),
        (uniform(seed, "val1", F.col("seq"), 100) + 100).cast("int").alias("val1"),
        (uniform(seed, "val2", F.col("seq"), 200) + 300).cast("int").alias("val2"),
        (uniform(seed, "enabled", F.col("seq"), 2) == 1).alias("enabled"),
    )


def synthesize_log(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded object-update log sized like the object log: as many records and keys."""
    log = read_log_table(spark, data_dir, "object_updates")
    n, k = _scalars(log, F.count_distinct("partition", "offset"), F.count_distinct("key"))
    return object_updates(spark, seed, int(n), max(int(k), 1))


def produce_object_updates(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded TestObject updates appended to the object log, keys colliding over k objects."""
    log = read_log_table(spark, data_dir, "object_updates")
    n, parts = records_and_partitions(log)
    (k,) = _scalars(log, F.count_distinct("key"))
    upd = object_updates(spark, seed, n, max(int(k), 1))
    upd = upd.withColumn("partition", key_partition(F.col("key").cast("binary"), parts))
    placed = assign_offsets(upd, partition_ends(log))
    body = wire.test_object(F.col("name"), F.col("val1"), F.col("val2"), F.col("enabled"))
    placed = placed.withColumn("value", frames.frame(OBJECT_SCHEMA_ID, body))
    out = workspace(spark, "produce_object_updates")
    placed.write.parquet(f"{out}/produced")
    back = spark.read.parquet(f"{out}/produced")
    append_to_log(back.withColumn("key", F.col("key").cast("binary")), "object-updates", f"{out}/object_updates")
    return back.select("seq", "key", "name", "val1", "val2", "enabled", "value", "partition", "offset")


def numbered_texts(texts: DataFrame, col: str, buckets: int = 1024) -> DataFrame:
    """Distinct texts numbered 0..m-1 in a layout-independent order (hash bucket, then text)."""
    d = texts.select(col).distinct().withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    return number_within(d.withColumn("_all", F.lit(0)), ["_all"], ["_b", col], F.col("_b"), out="ordinal").drop(
        "_all", "_b"
    )


def produce_purchases(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded purchases (a user and an item each) drawn from the log's own users and items.

    Purchases are placed in the log by the numbers of their user and item, and
    get the texts last. Those of one item are written next to each other, so
    that a long text drawn many times takes up little more than one copy.
    """
    log = read_log_table(spark, data_dir, "purchase_events")
    users = numbered_texts(log.where(F.col("key").isNotNull()).select(key_text("key").alias("user")), "user")
    items = numbered_texts(log.where(F.col("value").isNotNull()).select(value_text("value").alias("item")), "item")
    n, parts = records_and_partitions(log)
    out = workspace(spark, "produce_purchases")
    users.select(F.col("ordinal").alias("u"), F.col("user").alias("key"),
                 key_partition(F.col("user").cast("binary"), parts).alias("partition")).write.parquet(f"{out}/users")
    items.select(F.col("ordinal").alias("i"), F.col("item").alias("value")).write.parquet(f"{out}/items")
    users, items = spark.read.parquet(f"{out}/users"), spark.read.parquet(f"{out}/items")
    n_users = users.count()
    n_items = items.count()
    base = _range(spark, n).select(
        "seq",
        uniform(seed, "user", F.col("seq"), n_users).alias("u"),
        uniform(seed, "item", F.col("seq"), n_items).alias("i"),
    )
    placed = assign_offsets(base.join(users.select("u", "partition"), "u"), partition_ends(log))
    # A merge join leaves the rows in the order of their items.
    rows = placed.join(users.select("u", "key"), "u").join(items.hint("merge"), "i")
    rows.select("seq", "key", "value", "partition", "offset").write.parquet(f"{out}/produced")
    back = spark.read.parquet(f"{out}/produced")
    append_to_log(
        back.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                    "partition", "offset"),
        "purchase-events", f"{out}/purchase_events",
    )
    return back.select("seq", "key", "value", "partition", "offset")


def mixed_keys(spark: SparkSession, seed: int, n: int) -> DataFrame:
    """The keys of n seeded records: 'ID_' for a Person or 'Tr_' for a Transaction + a zero-padded counter."""
    s = F.col("seq")
    is_person = uniform(seed, "type", s, 2) == 0
    return _range(spark, n).select(
        "seq", F.concat(F.when(is_person, F.lit("ID_")).otherwise(F.lit("Tr_")), F.format_string("%05d", s)).alias("key"))


def with_mixed_record(keys: DataFrame, seed: int) -> DataFrame:
    """Adds the seeded Person or Transaction of each key as a struct; ``with_mixed_value`` frames it.

    Records depend only on their number, so they are drawn once the keys have
    their place in the log and are never shuffled.
    """
    s = F.col("seq")
    is_person = F.col("key").startswith("ID_")

    def name(field: str, syllables: int = 2) -> Column:
        return F.initcap(made_up_word(seed, field, s, syllables))

    middle = F.when(uniform(seed, "has_middle", s, 3) == 0, name("middle")).otherwise(F.lit(""))
    home = F.struct(name("city", 3).alias("City"), F.upper(made_up_word(seed, "state", s, 1)).alias("State"))
    person = F.struct(
        name("first").alias("first_name"), middle.alias("middle_name"), name("last", 3).alias("last_name"), home.alias("home")
    )
    transaction = F.struct(
        F.lit(0).alias("id"),
        name("from").alias("from"),
        name("to").alias("to"),
        F.struct(
            uniform(seed, "dollars", s, 500).cast("int").alias("dollars"),
            uniform(seed, "cents", s, 100).cast("int").alias("cents"),
        ).alias("amount"),
        made_up_word(seed, "description", s, 4).alias("description"),
    )
    return keys.select(
        "*", is_person.alias("is_person"),
        F.when(is_person, person).alias("person"),
        F.when(~is_person, transaction).alias("transaction"),
    )


def with_mixed_value(records: DataFrame) -> DataFrame:
    """Adds the framed value of each generated record: a Person frame (103) or a Transaction frame (104).

    Nested bodies are computed as their own columns first, so the encoder
    refers to them instead of repeating them.
    """
    df = records.withColumn("_home", wire.location(F.col("person.home"))).withColumn(
        "_amount", wire.decimal(F.col("transaction.amount"))
    )
    person = wire.null_unless(
        F.col("is_person"), frames.frame(PERSON_SCHEMA_ID, wire.person(F.col("person"), F.col("_home")))
    )
    transaction = wire.null_unless(
        ~F.col("is_person"),
        frames.frame(TRANSACTION_SCHEMA_ID, wire.transaction(F.col("transaction"), F.col("_amount"))),
    )
    return df.withColumn("value", F.coalesce(person, transaction)).drop("_home", "_amount")


def produce_mixed_records(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded Person and Transaction frames appended to the mixed log after each partition's end."""
    log = read_log_table(spark, data_dir, "mixed_input")
    n, parts = records_and_partitions(log)
    keys = mixed_keys(spark, seed, n).withColumn("partition", key_partition(F.col("key").cast("binary"), parts))
    placed = with_mixed_value(with_mixed_record(assign_offsets(keys, partition_ends(log)), seed))
    out = workspace(spark, "produce_mixed_records")
    placed.select("seq", "key", "value", "partition", "offset").write.parquet(f"{out}/produced")
    back = spark.read.parquet(f"{out}/produced")
    append_to_log(back.withColumn("key", F.col("key").cast("binary")), "mixed-input", f"{out}/mixed_input")
    return back.select("seq", "key", "value", "partition", "offset")


def append_log(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-09 00:00:00") -> DataFrame:
    """Appends the purchases from ``cutoff`` (UTC) on to the log of those before it.

    Each appended record keeps its partition and gets the next offsets there,
    in the order of its original offset.
    """
    recs = distinct_records(read_log_table(spark, data_dir, "purchase_events"))
    before = F.col("timestamp") < F.lit(utc_instant(cutoff))
    existing, batch = recs.where(before), recs.where(~before)
    batch = batch.withColumnRenamed("offset", "source_offset")
    placed = assign_offsets(batch, partition_ends(existing), order="source_offset")
    out = workspace(spark, "append_log")
    existing.write.parquet(f"{out}/purchase_events")
    placed.write.parquet(f"{out}/appended")
    back = spark.read.parquet(f"{out}/appended")
    append_to_log(back, "purchase-events", f"{out}/purchase_events")
    return back.select(key_text("key").alias("key"), "partition", "source_offset", "offset")


def repartition_log(spark: SparkSession, data_dir: str, partitions: int = 16, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The mixed log rewritten over ``partitions`` partitions by key hash, offsets renumbered from 0.

    Equal keys share a partition and keep their relative order, since offsets
    follow the old (offset, partition) order within each new partition.
    """
    recs = distinct_records(read_log_table(spark, data_dir, "mixed_input"))
    recs = recs.select(
        "key", "value", "topic", "timestamp",
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
    )
    numbered = number_within(recs, ["partition"], ["old_offset", "old_partition"],
                             offset_block(F.col("old_offset"), block), out="offset")
    out = workspace(spark, "repartition_log")
    numbered.write.partitionBy("partition").parquet(f"{out}/mixed_input")
    back = spark.read.schema(numbered.schema).parquet(f"{out}/mixed_input")
    return back.select(
        "old_partition", "old_offset", key_text("key").alias("key"), F.col("partition").cast("int"), "offset"
    )
