"""Keyed logs as DataFrames.

A raw log has the columns of Spark's Kafka source (key, value, topic,
partition, offset, timestamp), so a Parquet export of a topic and a live topic
are interchangeable inputs. Exports are at-least-once: one record may appear in
several identical rows, identified by (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]

# Topic names of the three logs and the outputs the jobs write.
OBJECT_TOPIC = "object-updates"
MIXED_TOPIC = "mixed-input"
PURCHASE_TOPIC = "purchase-events"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A raw log read with its schema declared, never inferred."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, name))


def read_logs(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Several logs as one DataFrame; ``topic`` tells them apart."""
    frames = [read_log_table(spark, data_dir, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topics: str, stream: bool = False,
    starting_offsets: str = "earliest", options: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka topic (or comma-separated topics) with the same columns as a Parquet log.

    Needs the spark-sql-kafka connector on the classpath. ``stream=True``
    gives an unbounded source for the streaming jobs.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    reader = reader.option("subscribe", topics).option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in LOG_SCHEMA.fields])


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: copies of a (topic, partition, offset) are identical rows.

    Grouping on every column keeps this a hash aggregate with a map-side
    partial step, so repeated copies collapse before the shuffle. Rows are
    hashed on all their columns, position included, which spreads them evenly
    however skewed their keys are.
    """
    return log.distinct()


def key_text(key: Column | str = "key") -> Column:
    """Key bytes as text: UTF-8 with invalid bytes replaced by U+FFFD, untrimmed."""
    c = F.col(key) if isinstance(key, str) else key
    return F.make_valid_utf8(c.cast("string"))


def value_text(value: Column | str = "value") -> Column:
    return key_text(value)
