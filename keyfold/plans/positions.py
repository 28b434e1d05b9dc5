"""Reader-group positions: which records a group has consumed, and committing new ones.

A position is (group_id, topic, partition, next_offset): the next offset the
group would read. Positions are a small table (one row per group and
partition), so they are joined by broadcast after a size check. Committing
writes a new version of the whole positions table in which only the
committing group's rows for that topic change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.sources.side_tables import broadcast_if_small

POSITION_KEY = ["group_id", "topic", "partition"]
MIN_OFFSET = -(2**63)


def unread(records: DataFrame, group_positions: DataFrame) -> DataFrame:
    """Records at or after the group's position; partitions without one are read from the start.

    ``group_positions`` holds (partition, next_offset) of one group and topic.
    """
    j = records.join(group_positions, on="partition", how="left")
    return j.where(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(MIN_OFFSET))).drop("next_offset")


def positions_after(records: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Positions just past the last record read in each partition."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset",
        F.current_timestamp().alias("committed_at"),
    )


def earliest_positions(records: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Positions at the first record present in each partition, for a replay from the start."""
    return records.groupBy("partition").agg(F.min("offset").alias("next_offset")).select(
        F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset",
        F.current_timestamp().alias("committed_at"),
    )


def commit_positions(stored: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Writes ``stored`` with ``updates`` applied to ``path`` and returns the written table.

    Rows of other groups, topics and partitions are kept as they were.
    """
    keep = stored.join(broadcast_if_small(updates.select(*POSITION_KEY)), on=POSITION_KEY, how="left_anti")
    merged = keep.select(*POSITION_KEY, "next_offset", "committed_at").unionByName(
        updates.select(*POSITION_KEY, "next_offset", "committed_at")
    )
    merged.write.parquet(path)
    return stored.sparkSession.read.parquet(path)
