"""Jobs over the string-valued purchases log: reading it, printing it, counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import consumed_line
from keyfold.plans.positions import commit_positions, positions_after
from keyfold.session import workspace
from keyfold.sources.logs import PURCHASE_TOPIC, distinct_records, key_text, read_log_table, value_text
from keyfold.sources.side_tables import broadcast_if_small, read_positions

READER_GROUP = "purchase-reader"
# Items of one user from which on the pairs are dealt out to several tasks.
HEAVY_BASKET = 1_000

# Expected-result SQL (DuckDB) over purchase_events registered as a view.
PURCHASES_PER_USER_ITEM_SQL = """
SELECT decode(key) AS "user", decode(value) AS item, count(*) AS purchases
FROM (SELECT DISTINCT * FROM purchase_events)
WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value
"""

# Expected-result SQL (DuckDB): pairs of items that at least 1 % of the users have both bought.
ITEM_PAIRS_SQL = """
WITH bought AS (SELECT DISTINCT decode(key) AS "user", decode(value) AS item FROM purchase_events
                WHERE key IS NOT NULL AND value IS NOT NULL),
n AS (SELECT count(DISTINCT "user") AS total FROM bought),
buyers AS (SELECT item, count(*) AS users FROM bought GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS users
          FROM bought a JOIN bought b ON a."user" = b."user" AND a.item < b.item GROUP BY a.item, b.item)
SELECT item_a, item_b, p.users, a.users AS users_a, b.users AS users_b,
       CAST(p.users * total AS DOUBLE) / (a.users * b.users) AS lift
FROM pairs p CROSS JOIN n JOIN buyers a ON a.item = item_a JOIN buyers b ON b.item = item_b
WHERE 100 * p.users >= total
"""


def purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_log_table(spark, data_dir, "purchase_events"))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases log from its earliest record as key and value text with positions."""
    return purchase_records(spark, data_dir).select(
        key_text("key").alias("key"), value_text("value").alias("value"), "topic", "partition", "offset", "timestamp"
    )


def consume_purchases(spark: SparkSession, data_dir: str, group_id: str = READER_GROUP) -> DataFrame:
    """Each purchase rendered as a consumed-event line; the reader group's position is then committed."""
    recs = purchase_records(spark, data_dir)
    out = workspace(spark, "consume_purchases")
    lines = recs.select(
        "partition", "offset",
        consumed_line(F.col("topic"), key_text("key"), value_text("value")).alias("line"),
    )
    lines.write.parquet(f"{out}/lines")
    commit_positions(read_positions(spark, data_dir), positions_after(recs, group_id, PURCHASE_TOPIC),
                     f"{out}/positions")
    return spark.read.parquet(f"{out}/lines")


def purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per user and item, texts exactly as written."""
    recs = purchase_records(spark, data_dir).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return recs.groupBy(key_text("key").alias("user"), value_text("value").alias("item")).agg(
        F.count(F.lit(1)).alias("purchases")
    )


def items_bought_together(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Pairs of items that at least ``percent`` % of the users have both bought, with their lift.

    An item that fewer users have can be in no such pair and is dropped before
    any pair is made. That leaves at most 100 / ``percent`` times as many items as
    a user has on average, so the pairs to count are few. The pairs of a user with
    very many items are made by several tasks.
    """
    log = read_log_table(spark, data_dir, "purchase_events").where(F.col("key").isNotNull() & F.col("value").isNotNull())
    out = workspace(spark, "items_bought_together")
    log.select(key_text("key").alias("user"), value_text("value").alias("item")).distinct().write.parquet(f"{out}/bought")
    bought = spark.read.parquet(f"{out}/bought")
    total = bought.select("user").distinct().count()
    enough = F.col("users") * 100 >= F.lit(total * percent)
    bought.groupBy("item").agg(F.count("*").alias("users")).where(enough).write.parquet(f"{out}/buyers")
    buyers = spark.read.parquet(f"{out}/buyers")
    baskets = bought.join(broadcast_if_small(buyers.select("item")), "item").groupBy("user").agg(
        F.array_sort(F.collect_list("item")).alias("items"))
    first = F.explode(F.sequence(F.lit(1), F.size("items") - 1)).alias("at")
    starts = [baskets.where(F.size("items").between(2, HEAVY_BASKET)).select("items", first),
              baskets.where(F.size("items") > HEAVY_BASKET).select("items", first).repartition(F.rand(1))]
    pairs = starts[0].union(starts[1]).select(
        F.element_at("items", F.col("at")).alias("item_a"), F.explode(F.expr("slice(items, at + 1, size(items))")).alias("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("users")).where(enough)
    a = buyers.select(F.col("item").alias("item_a"), F.col("users").alias("users_a"))
    b = buyers.select(F.col("item").alias("item_b"), F.col("users").alias("users_b"))
    lift = (F.col("users") * total).cast("double") / (F.col("users_a") * F.col("users_b"))
    return counted.join(a, "item_a").join(b, "item_b").select("item_a", "item_b", "users", "users_a", "users_b", lift.alias("lift"))
