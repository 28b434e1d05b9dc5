"""Drop copies of log records across micro-batches with state that stays small.

A log export may deliver a record again in any later file. Instead of one state
row per record, the state keeps the ranges of offsets already seen, per log
partition and block of offsets. Neighbouring ranges merge, so a block that has
arrived in full costs one range, and state grows with the gaps in the offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyfold.operators.ordered import offset_block
from keyfold.sources.logs import RECORD_ID

# Offsets that share one state row; their records go to one task per micro-batch.
BLOCK_OFFSETS = 1 << 16


def covered(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the ranges, rows of (first, end) in order."""
    if not len(ranges):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(ranges[:, 0], offsets, "right") - 1
    return (at >= 0) & (offsets < ranges[at, 1])


def with_offsets(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ranges with further offsets added, neighbours merged."""
    added = np.column_stack([offsets, offsets + 1])
    both = np.concatenate([ranges, added])
    both = both[np.argsort(both[:, 0], kind="stable")]
    starts = np.concatenate([[True], both[1:, 0] > np.maximum.accumulate(both[:, 1])[:-1]])
    ends = np.maximum.reduceat(both[:, 1], np.flatnonzero(starts))
    return np.column_stack([both[starts, 0], ends])


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for rows in batches:
        fresh = rows[~covered(ranges, rows["offset"].to_numpy())].drop_duplicates("offset")
        if len(fresh):
            ranges = with_offsets(ranges, fresh["offset"].to_numpy())
            yield fresh.drop(columns="block")
    state.update((ranges.tobytes(),))


def first_copies(stream: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """A log stream with one row per (topic, partition, offset), the first to arrive.

    No watermark is used: a copy is recognised however late it comes.
    """
    blocks = stream.withColumn("block", offset_block(F.col("offset"), block))
    return blocks.groupBy(*RECORD_ID[:2], "block").applyInPandasWithState(
        _unseen, stream.schema, "ranges binary", "append", GroupStateTimeout.NoTimeout
    )


def seen_ranges(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a query with ``first_copies`` remembers: the number of ``ranges`` per topic, partition and block."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", (F.octet_length("value.groupState.ranges") / 16).cast("long").alias("ranges"))
