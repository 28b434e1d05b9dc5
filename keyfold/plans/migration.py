"""Moving readers of the mixed log over to a copy of it with another number of partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.ordered import number_within, offset_block
from keyfold.session import workspace
from keyfold.sources.logs import LOG_SCHEMA, MIXED_TOPIC, distinct_records, read_log_table
from keyfold.sources.side_tables import broadcast_if_small, read_positions


def crc_partition(key: Column, partitions: int) -> Column:
    """The partition of a key: its CRC-32 modulo ``partitions``; 0 without a key."""
    return F.coalesce(F.crc32(key) % partitions, F.lit(0)).cast("int")


def rewrite_log(log: DataFrame, partitions: int, out: str) -> DataFrame:
    """Writes ``log`` over ``partitions`` partitions to ``out``/log, offsets counted from 0 in the old order.

    Returns where each record went: old_partition, old_offset, partition, offset.
    """
    spark = log.sparkSession
    dealt = distinct_records(log).select(
        "key", "value", "topic", "timestamp", F.col("partition").alias("old_partition"),
        F.col("offset").alias("old_offset"), crc_partition(F.col("key"), partitions).alias("partition"))
    dealt.write.parquet(f"{out}/dealt")
    dealt = spark.read.schema(dealt.schema).parquet(f"{out}/dealt")
    numbered = number_within(dealt, ["partition"], ["old_offset", "old_partition"], offset_block(F.col("old_offset")), "offset")
    numbered.select(*LOG_SCHEMA.names, "old_partition", "old_offset").write.parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log").select("old_partition", "old_offset", "partition", "offset")


def moved_positions(moved: DataFrame, positions: DataFrame, partitions: int) -> DataFrame:
    """For each group and new partition the first record that the group has not read, and what that costs.

    ``positions`` are the groups' old ones (group_id, partition, next_offset);
    without one, a group has read nothing of a partition. The log is summed up
    once for all groups: between two neighbouring positions of an old partition
    all its records have been read by the same groups.
    """
    cuts = positions.groupBy(F.col("partition").alias("old_partition")).agg(F.collect_set("next_offset").alias("cuts"))
    passed = F.filter("cuts", lambda cut: cut <= F.col("old_offset"))
    spans = moved.join(broadcast_if_small(cuts), "old_partition", "left").groupBy(
        "partition", "old_partition", F.array_max(passed).alias("since")).agg(
        F.count("*").alias("n"), F.min("offset").alias("first"))
    groups = positions.agg(F.collect_set("group_id")).first()[0]
    every = F.explode(F.array(*map(F.lit, groups)).cast("array<string>"))
    stored = positions.select("group_id", F.col("partition").alias("old_partition"), "next_offset")
    read = F.col("next_offset").isNotNull() & (F.col("since").isNull() | (F.col("since") < F.col("next_offset")))
    found = spans.withColumn("group_id", every).join(broadcast_if_small(stored), ["group_id", "old_partition"], "left").groupBy(
        "group_id", "partition").agg(
        F.sum("n").alias("records"), F.sum(F.when(~read, F.col("n"))).alias("unread"), F.min(F.when(~read, F.col("first"))).alias("first"))
    targets = positions.select("group_id").distinct().withColumn("partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    records, unread = F.coalesce("records", F.lit(0)), F.coalesce("unread", F.lit(0))
    first = F.coalesce("first", records)
    return targets.join(found, ["group_id", "partition"], "left").select(
        "group_id", "partition", first.alias("next_offset"), unread.alias("unread"), (records - first - unread).alias("reread"))


def migrate_reader_groups(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """Rewrites the mixed log over ``partitions`` partitions and carries every group's positions over.

    No group misses a record. ``reread`` says how many a group will see twice,
    since old partitions that it had read to different points now share one.
    The positions of other topics stay as they are.
    """
    out = workspace(spark, "migrate_reader_groups")
    stored = read_positions(spark, data_dir)
    ours = F.col("topic") == MIXED_TOPIC
    positions = stored.where(ours).groupBy("group_id", "partition").agg(F.max("next_offset").alias("next_offset"))
    moved = rewrite_log(read_log_table(spark, data_dir, "mixed_input"), partitions, out)
    moved_positions(moved, positions, partitions).write.parquet(f"{out}/moved")
    result = spark.read.parquet(f"{out}/moved")
    new = result.select("group_id", F.lit(MIXED_TOPIC).alias("topic"), "partition", "next_offset",
                        F.current_timestamp().alias("committed_at"))
    stored.where(~ours).unionByName(new).write.parquet(f"{out}/positions")
    return result
