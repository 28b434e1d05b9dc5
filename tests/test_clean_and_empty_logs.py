"""Jobs over logs without bad records, without any record, and with keys that are no text."""

import datetime as dt

import pytest

from keyfold.functions import frames, wire
from keyfold.operators.routing import stage_counts
from keyfold.plans import log_health, mixed_log, object_log, producers, readers
from keyfold.sources.logs import LOG_SCHEMA, read_log
from pyspark.sql import functions as F

LOGS = ["object_updates", "mixed_input", "purchase_events"]


def tables_with(spark, small, folder, **logs):
    """A tables folder with the given logs; the others are empty."""
    for name in LOGS:
        rows = logs.get(name, spark.createDataFrame([], LOG_SCHEMA))
        rows.write.parquet(f"{folder}/{name}.parquet")
    for name in ("schema_registry", "consumer_offsets"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    return tables_with(spark, small, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", [
    log_health.quarantine_bad_records, log_health.dedupe_log_copies, object_log.enabled_status, object_log.scan_table,
    object_log.print_stores, object_log.upsert_exactly_once, mixed_log.display_routed_records, mixed_log.route_events,
    producers.repartition_log, readers.read_incremental, readers.route_new_records, mixed_log.format_persons,
])
def test_empty_logs_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_clean_logs_have_no_quarantine(spark, small, tmp_path):
    body = wire.test_object(F.lit("a"), F.lit(1), F.lit(2), F.lit(True))
    clean = spark.range(3).select(
        F.lit("a").cast("binary").alias("key"), frames.frame(201, body).alias("value"), F.lit("object-updates").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"))
    folder = tables_with(spark, small, tmp_path, object_updates=clean)
    assert log_health.quarantine_bad_records(spark, folder).count() == 0


def test_hot_keys_are_told_apart_by_their_bytes(spark, small, tmp_path):
    now = dt.datetime(2026, 3, 2)
    keys = [b"\xff\x41"] * 100 + [b"\xfe\x41"] * 60
    rows = [(k, b"x", "purchase-events", 0, i, now) for i, k in enumerate(keys)]
    folder = tables_with(spark, small, tmp_path, purchase_events=spark.createDataFrame(rows, LOG_SCHEMA))
    assert sorted(r["records"] for r in log_health.approx_hot_keys(spark, folder).collect()) == [60, 100]


def test_appended_records_keep_their_create_time(spark, tmp_path):
    then = dt.datetime(2020, 1, 2, 3, 4, 5)
    rows = spark.createDataFrame([(b"k", b"v", "t", 0, 7, then)], LOG_SCHEMA)
    producers.append_to_log(rows, "t", f"{tmp_path}/log")
    producers.append_to_log(rows.drop("timestamp"), "t", f"{tmp_path}/log")
    times = [r["timestamp"] for r in read_log(spark, f"{tmp_path}/log").orderBy("timestamp").collect()]
    assert times[0] == then and times[1].year > 2020


def test_router_writes_its_counts(spark, small):
    run = mixed_log.run_route(spark, small)
    written = {r["stage"]: r["records"] for r in spark.read.parquet(f"{run.out_dir}/counts").collect()}
    assert written == run.counts and len(written) == len(stage_counts(mixed_log.route(
        mixed_log.mixed_records(spark, small), mixed_log.read_registry(spark, small))))


def test_each_change_is_published_once(spark, odd):
    out = object_log.run_enabled_status(spark, odd)
    written = spark.read.parquet(f"{out}/log")
    decoded = object_log.decoded_objects(spark, odd)
    accepted = decoded.where("key is not null and (is_delete or reject_reason is null)")
    places = lambda df: sorted(map(tuple, df.select("partition", "offset").collect()))
    assert places(written.where("sink = 'Output'")) == places(accepted)
    assert places(written.where("sink = 'quarantine'")) == places(decoded.where("reject_reason is not null"))


def test_unread_records_are_picked_before_copies_are_dropped(spark, small):
    for df in (mixed_log.split_branches(spark, small), log_health.schema_usage(spark, small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not [x for x in plan.splitlines() if "HashAggregate(keys" in x and " value#" in x.replace("[", " ")]
