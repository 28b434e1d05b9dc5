"""Telling apart what a producer wrote before and after a restart of its key counter.

Producers number their keys and start again at 0 when they restart, so one key
may name unrelated records. Both reports walk the log in offset order, in blocks
of offsets that are put together at their edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.ordered import number_runs, offset_block, with_previous
from keyfold.operators.routing import IDS, branch_of
from keyfold.plans.mixed_log import decoded_type
from keyfold.session import workspace
from keyfold.sources.logs import key_text, read_log_table

COUNTER_KEY = r"\A(ID|Tr)_[0-9]{5,18}\z"

# Expected-result SQL (DuckDB): producer runs per partition of the mixed log.
PRODUCER_RUNS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", CAST(substr(CAST(key AS VARCHAR), 4) AS BIGINT) AS counter
           FROM mixed_input WHERE regexp_full_match(CAST(key AS VARCHAR), '(ID|Tr)_[0-9]{5,18}')),
s AS (SELECT *, lag(counter) OVER w AS before FROM r WINDOW w AS (PARTITION BY "partition" ORDER BY "offset")),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR counter <= before THEN 1 ELSE 0 END)
             OVER (PARTITION BY "partition" ORDER BY "offset") AS run FROM s)
SELECT "partition", run, min("offset"), max("offset"), min(counter), max(counter), count(*)
FROM n GROUP BY "partition", run
"""


def producer_runs(spark: SparkSession, data_dir: str, block_size: int = 1 << 20) -> DataFrame:
    """Per partition of the mixed log, the stretches in which the key counter rises.

    A run starts where the counter does not exceed that of the record before. A
    restart that resumes above it cannot be seen.
    """
    log = read_log_table(spark, data_dir, "mixed_input").withColumn("key", key_text("key"))
    path = f"{workspace(spark, 'producer_runs')}/counters"
    log.where(F.col("key").rlike(COUNTER_KEY)).select(
        "partition", "offset", F.substring("key", 4, 18).cast("long").alias("counter")).write.parquet(path)

    def restarts(before, row):
        return before.isNull() | (row["counter"] <= before["counter"])

    numbered = number_runs(spark.read.parquet(path), ["partition"], ["offset"], ["counter"], restarts,
                           offset_block(F.col("offset"), block_size))
    return numbered.groupBy("partition", "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("counter").alias("first_counter"), F.max("counter").alias("last_counter"), F.count("*").alias("records"))


def person_field_changes(spark: SparkSession, data_dir: str, block_size: int = 1 << 20) -> DataFrame:
    """Per ID key, how many of its Person records differ from the one before in name or home.

    A key that changes its person's name at nearly every record is reused by a
    restarted producer; one that changes the home alone is an update.
    """
    persons = decoded_type(spark, data_dir, "Person").where(F.col("key").isNotNull() & (branch_of(F.col("key_text")) == IDS))
    path = f"{workspace(spark, 'person_field_changes')}/persons"
    empty = F.lit("")
    persons.select(
        F.col("key_text").alias("key"), "offset", "partition",
        F.struct("person.first_name", "person.middle_name", "person.last_name").alias("name"),
        F.struct(F.coalesce("person.home.City", empty).alias("City"), F.coalesce("person.home.State", empty).alias("State")).alias("home"),
    ).write.parquet(path)
    rows = with_previous(spark.read.parquet(path), ["key"], ["offset", "partition"], ["name", "home"],
                         offset_block(F.col("offset"), block_size))
    name, home = [F.col("before").isNotNull() & (F.col(f"before.{c}") != F.col(c)) for c in ("name", "home")]
    return rows.groupBy("key").agg(
        F.count("*").alias("persons"), F.count_if(name | home).alias("changes"),
        F.count_if(name).alias("name_changes"), F.count_if(home).alias("home_changes"))
