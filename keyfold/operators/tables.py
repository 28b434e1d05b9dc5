"""Latest-value tables folded from keyed logs.

A table keeps, per key, the record with the highest offset (ties: higher
partition); "latest" is log order, never timestamp order. A null value is a
delete: the key's latest record is kept with ``is_delete`` set, so a later
write revives the key and derived tables see the delete, and only readers of
the table drop deleted keys.

In batch the fold is ``row_number() = 1`` per key ordered by (offset,
partition) descending; Spark plans it with a partial group limit before the
shuffle, so a key holding a third of the log sends one row per task, not its
whole history. Streams use a grouped ``max`` over a struct led by (offset,
partition), which Spark also combines map-side. Identical copies of a record
cannot change the winner, so folds need no dedupe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("offset", "partition")
OBJECT_FIELDS = ("name", "val1", "val2", "enabled")
CHANGE_COLUMNS = ("partition", "offset", "timestamp", "key", "is_delete", *OBJECT_FIELDS)


def latest(df: DataFrame, keys: list[str], cols: list[str], order: tuple[str, ...] = ORDER) -> DataFrame:
    """Per ``keys``, the columns of the row that is greatest by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    out = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return out.select(*keys, *order, *[c for c in cols if c not in order])


def accepted_changes(decoded: DataFrame) -> DataFrame:
    """Records a table applies: non-null key, and a valid value or a delete.

    Undecodable or foreign values change nothing. ``key`` becomes the key
    text (exact; case and spaces matter).
    """
    ok = F.col("key").isNotNull() & (F.col("is_delete") | F.col("reject_reason").isNull())
    return decoded.where(ok).select(
        "partition", "offset", "timestamp", F.col("key_text").alias("key"), "is_delete", *OBJECT_FIELDS
    )


def fold_latest(changes: DataFrame) -> DataFrame:
    """Latest change per key, deletes included (``is_delete`` true)."""
    return latest(changes, ["key"], ["timestamp", "is_delete", *OBJECT_FIELDS])


def live(table: DataFrame) -> DataFrame:
    """Keys whose latest record is not a delete."""
    return table.where(~F.col("is_delete"))


def latest_by_key(changes: DataFrame) -> DataFrame:
    """The latest-value table: one row per live key with its latest fields and position."""
    return live(fold_latest(changes)).select("key", *OBJECT_FIELDS, "partition", "offset", "timestamp")


def map_to_enabled(changes: DataFrame) -> DataFrame:
    """Each change's value replaced by (name = the key, enabled); deletes keep null fields."""
    keep = ~F.col("is_delete")
    return changes.select(
        "partition", "offset", "timestamp", "key", "is_delete",
        F.when(keep, F.col("key")).alias("name"),
        F.when(keep, F.col("enabled")).alias("enabled"),
    )


def flush_block(offset: Column, interval: int) -> Column:
    """The flush interval of an offset: a block of ``interval`` offsets."""
    return F.floor(offset / F.lit(interval)).cast("bigint")


def coalesce_changes(changes: DataFrame, interval: int = 10_000) -> DataFrame:
    """Last change per key, partition and flush block; earlier changes in the block are superseded."""
    df = changes.withColumn("block", flush_block(F.col("offset"), interval))
    return latest(df, ["key", "partition", "block"], ["is_delete", *OBJECT_FIELDS], order=("offset",))


def diff_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys inserted, deleted or updated (any of name, val1, val2, enabled differs) from old to new."""
    o = old.select("key", *[F.col(c).alias(f"old_{c}") for c in OBJECT_FIELDS])
    n = new.select("key", *[F.col(c).alias(f"new_{c}") for c in OBJECT_FIELDS])
    j = o.join(n, on="key", how="full_outer")
    in_old, in_new = F.col("old_name").isNotNull(), F.col("new_name").isNotNull()
    differs = None
    for c in OBJECT_FIELDS:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(in_new & ~in_old, F.lit("inserted"))
        .when(in_old & ~in_new, F.lit("deleted"))
        .when(differs, F.lit("updated"))
    )
    return j.select("key", change.alias("change"), F.col("old_enabled"), F.col("new_enabled")).where(
        F.col("change").isNotNull()
    )
