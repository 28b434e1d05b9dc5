"""Small side tables: the schema registry and stored reader positions.

Both are bounded by configuration rather than by data volume (one row per
schema id; one row per reader group and partition), so they are joined by
broadcast, but only after their size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.sources.logs import table_path

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("version", T.IntegerType()),
    ]
)

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Largest side table that is shipped to every executor instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(table_path(data_dir, "schema_registry"))


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(POSITIONS_SCHEMA).parquet(table_path(data_dir, "consumer_offsets"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count runs on the side table alone. Above the bound the join falls
    back to a shuffle join, which is slower but cannot exhaust executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def registry_lookup(registry: DataFrame) -> DataFrame:
    """schema_id -> record_type, checked for size and marked for broadcast."""
    return broadcast_if_small(registry.select("schema_id", "record_type"))


def group_positions(positions: DataFrame, group_id: str, topic: str) -> DataFrame:
    """(partition, next_offset) stored for one reader group on one topic."""
    sel = positions.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    sel = sel.groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
    return broadcast_if_small(sel)
