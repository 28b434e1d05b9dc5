"""Order-dependent results per group without sending a whole group to one task.

A window partitioned by a log partition or by a hot key would put that whole
group, possibly a third of the log, into a single task. These helpers cut each
group into blocks of its order column (for logs: blocks of offsets), work
inside each (group, block) with ordinary windows, and stitch the blocks
together from one small summary row per block. The summary has one row per
block, not per record, so the second step is tiny at any scale.

``block`` must never decrease along the order, e.g. ``floor(offset / size)``
when ordering by offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A task sorts whole blocks: small ones keep its memory low and spread evenly over the tasks.
DEFAULT_BLOCK = 1 << 16


def offset_block(offset: Column, size: int = DEFAULT_BLOCK) -> Column:
    return F.floor(offset / F.lit(size)).cast("bigint")


def number_within(df: DataFrame, group: list[str], order: list[str], block: Column, out: str = "ordinal") -> DataFrame:
    """Adds ``out``: 0, 1, 2, ... per group in ``order``, with no gaps."""
    df = df.withColumn("_blk", block)
    counts = df.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    joined = df.join(starts, on=[*group, "_blk"])
    inside = Window.partitionBy(*group, "_blk").orderBy(*order)
    return joined.withColumn(out, (F.col("_start") + F.row_number().over(inside) - 1).cast("bigint")).drop(
        "_blk", "_start"
    )


def running_max_before(df: DataFrame, group: list[str], order: list[str], value: str, block: Column, out: str,
                       first_copy: str | None = None) -> DataFrame:
    """Adds ``out``: the largest ``value`` among earlier rows of the group (null for the first).

    With a single numeric ``order`` column, "earlier" means a strictly
    smaller order value, so identical copies of a row never count as earlier
    than each other and need not be removed first.

    With ``first_copy``, also adds that boolean column: true on one row of
    each set of rows equal in ``order`` and ``value``. Such copies sit next to
    each other in the window's sort, so counting the marked rows counts
    distinct records without a dedupe shuffle.
    """
    df = df.withColumn("_blk", block)
    blocks = df.groupBy(*group, "_blk").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*group, "_blk", F.max("_bmax").over(before).alias("_carry"))
    joined = df.join(carry, on=[*group, "_blk"])
    inside = Window.partitionBy(*group, "_blk").orderBy(*order)
    if len(order) == 1:
        inside = inside.rangeBetween(Window.unboundedPreceding, -1)
    else:
        inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = F.max(value).over(inside)
    high = F.when(F.col("_carry").isNull(), local).when(local.isNull(), F.col("_carry")).otherwise(
        F.greatest(local, F.col("_carry"))
    )
    joined = joined.withColumn(out, high)
    if first_copy is not None:
        runs = Window.partitionBy(*group, "_blk").orderBy(*order, value)
        same = [F.lag(c).over(runs).eqNullSafe(F.col(c)) for c in (*order, value)]
        repeat = same[0]
        for s in same[1:]:
            repeat = repeat & s
        joined = joined.withColumn(first_copy, (F.row_number().over(runs) == 1) | ~repeat)
    return joined.drop("_blk", "_carry")


def count_switches(df: DataFrame, group: list[str], order: list[str], value: str, block: Column) -> DataFrame:
    """Per group: rows, switches (consecutive rows whose ``value`` differs) and the last value.

    Rows equal to the previous one in every ``order`` column are copies of it:
    they sit next to it in the order, are not counted, and cannot switch, so
    the input needs no dedupe pass.
    """
    df = df.withColumn("_blk", block)
    inside = Window.partitionBy(*group, "_blk").orderBy(*order)
    prev = F.lag(value).over(inside)
    copy = None
    for c in order:
        same = F.coalesce(F.lag(c).over(inside) == F.col(c), F.lit(False))
        copy = same if copy is None else copy & same
    df = df.withColumn("_copy", copy)
    df = df.withColumn("_sw", F.when(prev.isNotNull() & (prev != F.col(value)), 1).otherwise(0))
    pos = F.struct(*[F.col(c) for c in order])
    blocks = df.groupBy(*group, "_blk").agg(
        F.count_if(~F.col("_copy")).alias("_n"),
        F.sum("_sw").alias("_sw"),
        F.min_by(value, pos).alias("_first"),
        F.max_by(value, pos).alias("_last"),
    )
    seq = Window.partitionBy(*group).orderBy("_blk")
    prev_last = F.lag("_last").over(seq)
    blocks = blocks.withColumn("_edge", F.when(prev_last.isNotNull() & (prev_last != F.col("_first")), 1).otherwise(0))
    return blocks.groupBy(*group).agg(
        F.sum("_n").alias("rows"),
        (F.sum("_sw") + F.sum("_edge")).cast("bigint").alias("switches"),
        F.max_by("_last", "_blk").alias("last_value"),
    )


def number_runs(df: DataFrame, group: list[str], order: list[str], values: list[str],
                starts: Callable[[Column, Column], Column], block: Column, out: str = "run") -> DataFrame:
    """Adds ``out``, the number of the run a row belongs to, and ``starts``, whether the row starts it.

    ``starts(before, row)`` says whether a row starts a run, given the ``values``
    of the row before it in the group and its own as structs; ``before`` is null
    for the group's first row. Rows that start none before the first run get 0.
    Rows equal in ``order`` are copies, of which one is kept. ``df`` is read
    twice, so pass a written table.
    """
    df = df.withColumn("_blk", block).withColumn("_values", F.struct(*values))
    inside = Window.partitionBy(*group, "_blk").orderBy(*order)
    position = F.struct(*order)
    rows = df.withColumn("_copy", F.coalesce(F.lag(position).over(inside) == position, F.lit(False))).where(~F.col("_copy"))
    first = F.row_number().over(inside) == 1
    rows = rows.withColumn("_first", first).withColumn(
        "_starts", ~F.col("_first") & starts(F.lag("_values").over(inside), F.col("_values")))
    rows = rows.withColumn("_local", F.sum(F.col("_starts").cast("long")).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = rows.groupBy(*group, "_blk").agg(
        F.min_by("_values", position).alias("_head"), F.max_by("_values", position).alias("_tail"), F.max("_local").alias("_n"))
    seq = Window.partitionBy(*group).orderBy("_blk")
    edges = blocks.withColumn("_edge", starts(F.lag("_tail").over(seq), F.col("_head")))
    started = F.col("_edge").cast("long")
    before = F.coalesce(F.sum(started + F.col("_n")).over(seq.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = edges.select(*group, "_blk", "_edge", (before + started).alias("_base"))
    joined = rows.join(carried, on=[*group, "_blk"])
    return joined.withColumn(out, F.col("_base") + F.col("_local")).withColumn(
        "starts", F.when(F.col("_first"), F.col("_edge")).otherwise(F.col("_starts"))
    ).drop("_blk", "_values", "_copy", "_first", "_starts", "_local", "_edge", "_base")


def with_previous(df: DataFrame, group: list[str], order: list[str], values: list[str], block: Column, out: str = "before") -> DataFrame:
    """Adds ``out``, a struct of the ``values`` of the row before in the group; null for the first.

    Rows equal in ``order`` are copies, of which one is kept. ``df`` is read
    twice, so pass a written table.
    """
    df = df.withColumn("_blk", block).withColumn("_values", F.struct(*values))
    inside, position = Window.partitionBy(*group, "_blk").orderBy(*order), F.struct(*order)
    tails = df.groupBy(*group, "_blk").agg(F.max_by("_values", position).alias("_tail"))
    seq = Window.partitionBy(*group).orderBy("_blk")
    carried = tails.select(*group, "_blk", F.lag("_tail").over(seq).alias("_carried"))
    rows = df.withColumn("_copy", F.coalesce(F.lag(position).over(inside) == position, F.lit(False))).where(~F.col("_copy"))
    joined = rows.withColumn("_lag", F.lag("_values").over(inside)).join(carried, on=[*group, "_blk"])
    return joined.withColumn(out, F.coalesce("_lag", "_carried")).drop("_blk", "_values", "_copy", "_lag", "_carried")


def with_latest_as_of(queries: DataFrame, events: DataFrame, on: str, time: str, ties: list[str], value: str, block: Column) -> DataFrame:
    """Adds ``value`` of the latest event of the same ``on`` that is no later than the query; null where there is none.

    Both have the columns ``on`` and ``time``; among events of one time the
    greatest by ``ties`` counts. ``block`` is a function of ``time`` that never
    decreases with it. Events meet queries within one block; what was latest
    before it is carried in, so a value of ``on`` that most rows share is spread
    over its blocks. Both inputs are read twice, so pass written tables.
    """
    latest = F.struct(time, *ties, value)
    rows = events.select(on, time, latest.alias("_event")).unionByName(
        queries.withColumn("_query", F.lit(True)), allowMissingColumns=True).withColumn("_blk", block)
    blocks = rows.groupBy(on, "_blk").agg(F.max("_event").alias("_top"))
    before = Window.partitionBy(on).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(on, "_blk", F.max("_top").over(before).alias("_carried"))
    until = Window.partitionBy(on, "_blk").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_found", F.max("_event").over(until)).where("_query").join(carried, [on, "_blk"])
    return found.select(*queries.columns, F.coalesce("_found", "_carried")[value].alias(value))


def trailing_sums(df: DataFrame, group: list[str], time: str, length: int, sums: dict[str, Column], blocks: int = 60) -> DataFrame:
    """Adds sums over the rows of the group in the ``length`` time units up to each row, its own time included.

    ``time`` is a whole number and ``length`` a multiple of ``blocks``. A span
    covers ``blocks`` - 1 whole blocks, taken from their totals, and parts of
    its first and last one, whose rows are brought together. A group that holds
    most of the rows is thus spread over its blocks. ``df`` is read twice, so
    pass a written table.
    """
    size = length // blocks
    rows = df.select("*", F.floor(F.col(time) / F.lit(size)).cast("long").alias("_blk"), *[c.alias(f"_{n}") for n, c in sums.items()])
    totals = rows.groupBy(*group, "_blk").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in sums])
    whole = Window.partitionBy(*group).orderBy("_blk").rangeBetween(1 - blocks, -1)
    between = totals.select(*group, "_blk", *[F.coalesce(F.sum(f"_{n}").over(whole), F.lit(0)).alias(f"_whole_{n}") for n in sums])
    ends = F.array(F.struct(F.lit(True).alias("own"), F.col("_blk").alias("blk")),
                   F.struct(F.lit(False).alias("own"), (F.col("_blk") + blocks).alias("blk")))
    met = rows.withColumn("_end", F.explode(ends)).drop("_blk").withColumn("_blk", F.col("_end.blk"))
    span = Window.partitionBy(*group, "_blk").orderBy(time).rangeBetween(1 - length, 0)
    met = met.select("*", *[F.sum(f"_{n}").over(span).alias(f"_part_{n}") for n in sums]).where("_end.own")
    return met.join(between, [*group, "_blk"]).select(
        *df.columns, *[(F.col(f"_part_{n}") + F.col(f"_whole_{n}")).alias(n) for n in sums])
