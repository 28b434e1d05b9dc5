"""The three logs merged into one timeline, to feed a test system the whole traffic in its original order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.ordered import DEFAULT_BLOCK, offset_block, running_max_before
from keyfold.session import workspace
from keyfold.sources.logs import read_logs
from keyfold.sources.side_tables import broadcast_if_small

ORDER = ["release_time", "topic", "partition", "offset"]

# Expected-result SQL (DuckDB) over the tables registered as views under their names.
TIMELINE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp"
           FROM (SELECT * FROM object_updates UNION ALL SELECT * FROM mixed_input UNION ALL SELECT * FROM purchase_events)),
t AS (SELECT topic, "partition", "offset",
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS release_time FROM r)
SELECT row_number() OVER (ORDER BY release_time, topic, "partition", "offset") - 1 AS seq,
       topic, "partition", "offset", release_time
FROM t
"""


def write_timeline(log: DataFrame, out: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Writes the distinct records of ``log`` in the order in which they arrived, numbered from 0.

    A record is released at the latest create time that its partition had shown
    by then, so a late record comes with those it arrived among. The records
    are sorted in ranges, each range a folder ``part`` under ``out``/timeline;
    only the ranges' sizes are needed to number them all, so no task sees the
    whole timeline.
    """
    released = running_max_before(log, ["topic", "partition"], ["offset"], "timestamp",
                                  offset_block(F.col("offset"), block_size), "before", first_copy="first_copy")
    released = released.where("first_copy").withColumn("release_time", F.greatest("before", "timestamp"))
    ranges = released.drop("before", "first_copy").repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    # The id holds the number of the range and, in its lower 33 bits, the place within it.
    placed = ranges.withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(f"{out}/ranges")
    spark = log.sparkSession
    placed = spark.read.schema(placed.schema).parquet(f"{out}/ranges").withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    seq = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    numbered = placed.join(broadcast_if_small(starts), "part").withColumn("seq", seq).drop("place", "start")
    numbered.sortWithinPartitions("part", "seq").write.partitionBy("part").parquet(f"{out}/timeline")
    return spark.read.schema(numbered.schema).parquet(f"{out}/timeline")


def replay_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the three logs with its number in their common timeline."""
    logs = read_logs(spark, data_dir, ["object_updates", "mixed_input", "purchase_events"])
    return write_timeline(logs, workspace(spark, "replay_timeline")).select("seq", "topic", "partition", "offset", "release_time")
