"""Jobs over the mixed Person/Transaction log: routing, reading the routed topics, rendering.

Each function takes the session and the folder holding the log tables and
returns a DataFrame. Jobs that the router feeds run the router itself into a
fresh work folder and read its outputs back, as a downstream reader would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import frames
from keyfold.functions.text import person_line, transaction_line
from keyfold.operators.decode import decode_mixed_records
from keyfold.operators.routing import (
    DEFAULT_THRESHOLD,
    IDS,
    TRANSACTIONS,
    UNKNOWN,
    branch_of,
    cents,
    dollars,
    expected_type,
    keep_large,
    route,
)
from keyfold.operators.tables import latest
from keyfold.plans.router import read_quarantine, read_topics, run_router
from keyfold.session import workspace
from keyfold.sources.logs import distinct_records, key_text, read_log_table
from keyfold.sources.side_tables import read_registry, registry_lookup

ROUTED_COLUMNS = ["topic", "branch", "key", "partition", "offset"]


def mixed_records(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Records of the mixed log; with ``dedupe``, repeated copies of a record count once."""
    log = read_log_table(spark, data_dir, "mixed_input")
    return distinct_records(log) if dedupe else log


def decoded_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_mixed_records(mixed_records(spark, data_dir), read_registry(spark, data_dir))


def decoded_type(spark: SparkSession, data_dir: str, record_type: str) -> DataFrame:
    """Valid records of one type; only frames that name it are deduplicated and decoded."""
    registry = read_registry(spark, data_dir)
    ids = registry_lookup(registry.where(F.col("record_type") == record_type)).select(F.col("schema_id").alias("_id"))
    log = mixed_records(spark, data_dir, dedupe=False)
    framed = log.join(ids, frames.schema_id("value") == F.col("_id"), "left_semi")
    return decode_mixed_records(distinct_records(framed), registry).where(F.col("record_type") == record_type)


def decode_mixed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record typed by the schema id in its frame, rejects marked with a reason."""
    return decoded_mixed(spark, data_dir).select(
        "partition", "offset", F.col("key_text").alias("key"), "schema_id", "record_type",
        "person", "transaction", "reject_reason",
    )


def split_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed record labelled with its branch (ids, transactions, Unknown)."""
    log = mixed_records(spark, data_dir, dedupe=False).where(F.col("key").isNotNull())
    df = distinct_records(log.select("partition", "offset", "key"))
    k = key_text("key")
    return df.select("partition", "offset", k.alias("key"), branch_of(k).alias("branch"))


def merge_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids output: branches ids and Unknown together, each row keeping its branch."""
    return split_branches(spark, data_dir).where(F.col("branch").isin(IDS, UNKNOWN))


def filter_amount(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Transactions (whatever their key) whose whole-dollar amount exceeds ``threshold``."""
    tx = decoded_type(spark, data_dir, "Transaction")
    return keep_large(tx, threshold).select(
        "partition", "offset", F.col("key_text").alias("key"),
        dollars().alias("dollars"), cents().alias("cents"),
    )


def run_route(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD, dedupe: bool = True):
    out = workspace(spark, "router")
    return run_router(mixed_records(spark, data_dir, dedupe), read_registry(spark, data_dir), out, threshold)


def routed_rows(topics: DataFrame) -> DataFrame:
    return topics.select("topic", "branch", key_text("key").alias("key"), "partition", "offset")


def route_events(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD, dedupe: bool = True
) -> DataFrame:
    """Routes the mixed log and returns what was written to topics ids and transactions.

    The run also writes the quarantine and counts every stage; see
    ``keyfold.plans.router``. Repeated copies in an at-least-once export are
    dropped first, which is the job's only shuffle; for a source without
    copies (a live topic) pass ``dedupe=False`` and the router is one narrow
    pass from scan to write.
    """
    run = run_route(spark, data_dir, threshold, dedupe)
    return routed_rows(read_topics(spark, run.out_dir))


def route_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the router set aside, read back from its quarantine with the reason."""
    run = run_route(spark, data_dir)
    q = read_quarantine(spark, run.out_dir)
    return q.select("partition", "offset", key_text("key").alias("key"), "reason")


def tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records counted at each router stage while the router writes its outputs."""
    run = run_route(spark, data_dir)
    rows = [(stage, int(n)) for stage, n in run.counts.items()]
    return spark.createDataFrame(rows, "stage string, records bigint")


def route_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: input = to_ids + to_transactions + dropped + rejected."""
    routed = route(mixed_records(spark, data_dir), read_registry(spark, data_dir))
    o = F.col("outcome")
    return routed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(o == IDS).alias("to_ids"),
        F.count_if(o == TRANSACTIONS).alias("to_transactions"),
        F.count_if(o == "dropped").alias("dropped"),
        F.count_if(o == "rejected").alias("rejected"),
    )


def dispatch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reader's expected type by key prefix next to the type the frame names."""
    df = decoded_mixed(spark, data_dir).where(F.col("key").isNotNull())
    exp = expected_type(F.col("key_text"))
    status = (
        F.when(exp == "Unexpected", F.lit("unexpected"))
        .when(F.col("record_type") == exp, F.lit("match"))
        .otherwise(F.lit("reject"))
    )
    return df.select(
        "partition", "offset", F.col("key_text").alias("key"), exp.alias("expected_type"),
        F.col("record_type").alias("actual_type"), status.alias("status"),
    )


def display_lines(topics: DataFrame, registry: DataFrame) -> DataFrame:
    """Routed records rendered as their reader shows them, with a status.

    shown: 'key => text' when the key prefix names the decoded type;
    unexpected: 'Unexpected key' for keys of neither prefix; reject otherwise.
    """
    dec = decode_mixed_records(topics, registry)
    k = F.col("key_text")
    exp = expected_type(k)
    actual = F.col("record_type")
    text = F.when(actual == "Person", person_line(F.col("person"))).when(
        actual == "Transaction", transaction_line(F.col("transaction"))
    )
    status = (
        F.when(exp == "Unexpected", F.lit("unexpected")).when(actual == exp, F.lit("shown")).otherwise(F.lit("reject"))
    )
    line = (
        F.when(status == "shown", F.concat(k, F.lit(" => "), text))
        .when(status == "unexpected", F.concat(F.lit("Unexpected "), k))
    )
    return dec.select("topic", "partition", "offset", "key", "value", "timestamp",
                      actual.alias("actual_type"), status.alias("status"), line.alias("line"))


def display_routed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads both router topics from the earliest record and shows each record.

    Records whose type does not match their key are written to a quarantine
    next to the router's outputs.
    """
    registry = read_registry(spark, data_dir)
    run = run_route(spark, data_dir)
    shown = display_lines(read_topics(spark, run.out_dir), registry)
    out = f"{run.out_dir}/display"
    shown.write.partitionBy("status").parquet(out)
    back = spark.read.schema(shown.schema).parquet(out)
    return back.select("topic", "partition", "offset", "actual_type", "status", "line")


def routed_transactions(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The records of branch transactions with the router's decision; no others are searched for copies."""
    log = mixed_records(spark, data_dir, dedupe=False).where(branch_of(key_text("key")) == TRANSACTIONS)
    return route(distinct_records(log), read_registry(spark, data_dir), threshold)


def large_transactions_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the transactions topic per sender ('?' when the sender is empty)."""
    tx = routed_transactions(spark, data_dir).where(F.col("outcome") == TRANSACTIONS)
    sender = F.col("transaction.from")
    sender = F.when(F.coalesce(F.char_length(sender), F.lit(0)) > 0, sender).otherwise(F.lit("?"))
    return tx.groupBy(sender.alias("sender")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(dollars().cast("bigint") * 100 + cents()).alias("total_cents"),
        F.max(dollars()).alias("largest_dollars"),
    )


def amount_threshold_bands(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Transactions the router decided on, counted by where their amount lies against the threshold.

    The router compares whole dollars, so an amount of ``threshold`` dollars
    and some cents is dropped although it exceeds the threshold. Bands:
    ``above`` (whole dollars above the threshold, routed), ``cents_over``
    (exactly the threshold in dollars plus cents, dropped) and
    ``at_or_below`` (dropped). Per band and outcome: transactions, total
    amount and the smallest and largest amount, all in cents. Shows what the
    whole-dollar rule drops before anyone changes it.

    Only keys of the transactions branch are kept before the dedupe, so the
    shuffle carries those records alone; the band totals are aggregated
    partially map-side, one row per band and task.
    """
    log = read_log_table(spark, data_dir, "mixed_input")
    tr = distinct_records(log.where(branch_of(key_text("key")) == TRANSACTIONS))
    routed = route(tr, read_registry(spark, data_dir), threshold)
    tx = routed.where(F.col("outcome").isin(TRANSACTIONS, "dropped"))
    d, c = dollars(), cents()
    band = (
        F.when(d > F.lit(threshold), F.lit("above"))
        .when((d == F.lit(threshold)) & (c > 0), F.lit("cents_over"))
        .otherwise(F.lit("at_or_below"))
    )
    amount = d.cast("bigint") * 100 + c
    return tx.groupBy(band.alias("band"), "outcome").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(amount).alias("total_cents"),
        F.min(amount).alias("smallest_cents"),
        F.max(amount).alias("largest_cents"),
    )


def latest_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids topic read as a table: latest Person per key; a null value deletes the key.

    The ids topic takes every keyed record outside branch transactions
    whatever its value, so its records are picked by key alone and only their
    values are decoded. Copies cannot change which record is the latest.
    """
    records = mixed_records(spark, data_dir, dedupe=False).where(F.col("key").isNotNull())
    ids = records.where(branch_of(key_text("key")).isin(IDS, UNKNOWN))
    dec = decode_mixed_records(ids, read_registry(spark, data_dir))
    accepted = dec.where(F.col("value").isNull() | (F.col("record_type") == "Person"))
    accepted = accepted.select(
        F.col("key_text").alias("key"), "partition", "offset",
        F.col("value").isNull().alias("is_delete"), "person",
    )
    table = latest(accepted, ["key"], ["is_delete", "person"]).where(~F.col("is_delete"))
    p = F.col("person")
    return table.select(
        "key",
        p.first_name.alias("first_name"), p.middle_name.alias("middle_name"), p.last_name.alias("last_name"),
        p.home.City.alias("city"), p.home.State.alias("state"),
        person_line(p).alias("text"), "partition", "offset",
    )


def format_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded Person rendered as 'first middle last - City, State'."""
    df = decoded_type(spark, data_dir, "Person")
    return df.select("partition", "offset", F.col("key_text").alias("key"), person_line(F.col("person")).alias("line"))


def format_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded Transaction rendered as 'from -> to : $D.CC for description'."""
    df = decoded_type(spark, data_dir, "Transaction")
    return df.select(
        "partition", "offset", F.col("key_text").alias("key"), transaction_line(F.col("transaction")).alias("line")
    )


def quantiles_by_rank(
    values: DataFrame, column: str, quantiles, accuracy: int = 10_000, tolerance: float = 0.01
) -> list[tuple[float, int]]:
    """(q, value) pairs: a present value whose share of values at or below it is closest to q.

    A sketch pass proposes, for each q, the sketch quantiles at q and at
    q -/+ 0.9 * ``tolerance``. A second pass counts, for each proposal v,
    the values at or below v and those strictly below it, and finds the
    largest value below v; the share at or below that smaller value is exactly
    the share strictly below v. Among these candidates the one whose share is
    closest to q wins, which also handles a value repeated so often that the
    share jumps past q at v. Both passes are single aggregates.
    """
    probes = sorted({min(1.0, max(0.0, round(q + d * tolerance, 6))) for q in quantiles for d in (-0.9, 0.0, 0.9)})
    proposals = values.agg(F.percentile_approx(column, probes, accuracy).alias("v")).first().v
    if proposals is None:
        return []
    vs = sorted(set(int(v) for v in proposals))
    c = F.col(column)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, v in enumerate(vs):
        aggs += [F.count_if(c <= v).alias(f"le{i}"), F.count_if(c < v).alias(f"lt{i}"),
                 F.max(F.when(c < v, c)).alias(f"prev{i}")]
    row = values.agg(*aggs).first()
    share: dict[int, float] = {}
    for i, v in enumerate(vs):
        share[v] = row[f"le{i}"] / row.n
        if row[f"prev{i}"] is not None:
            share[int(row[f"prev{i}"])] = row[f"lt{i}"] / row.n
    return [(float(q), min(share, key=lambda v: (abs(share[v] - q), v))) for q in quantiles]


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, quantiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10_000,
) -> DataFrame:
    """Per quantile q, a transaction amount (in cents) whose share of amounts at or below it is near q.

    Amounts are decoded once and written to the work folder, so the two
    aggregate passes of ``quantiles_by_rank`` read a single column.
    """
    tx = decoded_type(spark, data_dir, "Transaction")
    path = f"{workspace(spark, 'amount_quantiles')}/amounts"
    tx.select((dollars().cast("bigint") * 100 + cents()).alias("amount")).write.parquet(path)
    rows = quantiles_by_rank(spark.read.parquet(path), "amount", quantiles, accuracy)
    return spark.createDataFrame(rows, "q double, amount_cents bigint")
