"""Reports over the transactions of the mixed log, taken as payments between named parties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.ordered import trailing_sums
from keyfold.operators.routing import DEFAULT_THRESHOLD, cents, dollars
from keyfold.plans.mixed_log import decoded_type, routed_transactions
from keyfold.session import workspace

HOUR = 3_600_000_000


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party what it sent, received and nets, in transactions and cents.

    Every transaction counts, whatever its key or amount; one without an amount
    moves 0. A party is the name exactly as written, '' where it is unset.
    """
    paid = dollars().cast("long") * 100 + cents()
    payments = decoded_type(spark, data_dir, "Transaction").select("transaction.from", "transaction.to", paid.alias("cents"))
    sides = payments.select(F.explode(F.array(
        F.struct(F.col("from").alias("party"), F.lit(True).alias("sends"), "cents"),
        F.struct(F.col("to").alias("party"), F.lit(False).alias("sends"), "cents"))).alias("side")).select("side.*")
    sends, none = F.col("sends"), F.lit(0)
    sums = sides.groupBy("party").agg(
        F.count_if(sends).alias("sent"), F.count_if(~sends).alias("received"),
        F.sum(F.when(sends, F.col("cents")).otherwise(none)).alias("sent_cents"),
        F.sum(F.when(~sends, F.col("cents")).otherwise(none)).alias("received_cents"))
    return sums.withColumn("net_cents", F.col("received_cents") - F.col("sent_cents"))


def split_payments(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Payments too small for the router that exceed its limit together with others of the hour before.

    Looks at what the router drops. Payments between the same two people belong
    together if less than an hour lies between their create times; the order in
    which they reached the log plays no part.
    """
    path = f"{workspace(spark, 'split_payments')}/small"
    amount = dollars().cast("long") * 100 + cents()
    routed_transactions(spark, data_dir, threshold).where(F.col("outcome") == "dropped").select(
        "partition", "offset", F.col("transaction.from").alias("sender"), F.col("transaction.to").alias("receiver"),
        amount.alias("amount_cents"), F.unix_micros("timestamp").alias("created"),
    ).write.parquet(path)
    sums = {"window_payments": F.lit(1).cast("long"), "window_cents": F.col("amount_cents")}
    totals = trailing_sums(spark.read.parquet(path), ["sender", "receiver"], "created", HOUR, sums)
    return totals.where(F.col("window_cents") >= (threshold + 1) * 100).drop("created")
