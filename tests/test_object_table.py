"""The persisted object table and its history, against plain folds of the same log."""

import pytest
from pyspark.sql import functions as F

from keyfold.operators import tables
from keyfold.operators.snapshots import newest_snapshot, publish_snapshot
from keyfold.plans import object_history, object_table
from keyfold.plans.object_log import changes_before
from keyfold.session import workspace
from keyfold.sources.logs import read_log_table
from keyfold.sources.side_tables import read_registry

from tests import brute

COLUMNS = ["key", "name", "val1", "val2", "enabled", "partition", "offset", "timestamp"]


def accepted(path):
    return brute.object_changes(brute.load(path, "object_updates"), brute.registry(path))


def latest(path):
    return {k: tuple(r[c] for c in COLUMNS[:-1]) for k, r in brute.latest_by_key(accepted(path)).items()}


def rows(df):
    return {r["key"]: tuple(r[c] for c in COLUMNS[:-1]) for r in df.collect()}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_scan_from_a_snapshot_equals_the_whole_fold(spark, request, which):
    path = request.getfixturevalue(which)
    got = object_table.snapshot_object_table(spark, path).collect()
    positions = {r["partition"]: r["next_offset"] for r in brute.load(path, "consumer_offsets")
                 if r["group_id"] == "object-table" and r["topic"] == "object-updates"}
    assert {r["key"]: tuple(r[c] for c in COLUMNS[:-1]) for r in got} == latest(path)
    assert all(r["from_snapshot"] == (r["offset"] < positions.get(r["partition"], -1)) for r in got)
    assert {r["from_snapshot"] for r in got} == {True, False}


def test_only_new_records_are_read_after_a_snapshot(spark, small):
    log, registry = read_log_table(spark, small, "object_updates"), read_registry(spark, small)
    table_dir = workspace(spark, "table")
    middle = log.groupBy("partition").agg(F.expr("cast(percentile(offset, 0.5) as long)").alias("next_offset"))
    middle = middle.where("partition < 6")
    object_table.take_snapshot(spark, log, registry, middle, table_dir)
    later = object_table.records_after(log, middle)
    want = latest(small)
    assert later.count() < log.count()
    assert rows(object_table.scan_object_table(spark, later, registry, table_dir)) == want
    plan = object_table.records_after(log, middle)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(" in plan.split("PushedFilters")[1]

    first = object_table.refresh_snapshot(spark, later, registry, table_dir)
    ends = {r["partition"]: r["next_offset"] for r in first.collect()}
    assert ends == {p: max(r["offset"] for r in brute.load(small, "object_updates") if r["partition"] == p) + 1 for p in range(8)}
    # Nothing of the old log is needed any more: an empty one gives the same table.
    assert rows(object_table.scan_object_table(spark, log.limit(0), registry, table_dir)) == want
    again = object_table.refresh_snapshot(spark, log.limit(0), registry, table_dir)
    assert {r["partition"]: r["next_offset"] for r in again.collect()} == ends
    assert rows(object_table.scan_object_table(spark, log, registry, table_dir)) == want


def test_refresh_continues_the_table_of_the_last_run(spark, small):
    log, registry = read_log_table(spark, small, "object_updates"), read_registry(spark, small)
    table_dir = workspace(spark, "table")
    object_table.refresh_snapshot(spark, log.where("offset < 150"), registry, table_dir)
    assert rows(object_table.scan_object_table(spark, log.limit(0), registry, table_dir)) != latest(small)
    object_table.refresh_table(spark, small, table_dir=table_dir)
    assert rows(object_table.scan_object_table(spark, log.limit(0), registry, table_dir)) == latest(small)


def test_records_below_positions_stay_where_they_are(spark, small):
    log = read_log_table(spark, small, "object_updates")
    ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        below = changes_before(log, ends)
        assert "SortMergeJoin" not in below._jdf.queryExecution().executedPlan().toString()
        assert below.count() == log.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_unfinished_snapshots_are_not_seen(spark):
    folder = workspace(spark, "snapshots")
    assert newest_snapshot(spark, folder) is None
    one = spark.createDataFrame([(1,)], "n int")
    publish_snapshot(one, one, folder)
    spark.range(5).write.parquet(f"{folder}/rows/unfinished")
    assert newest_snapshot(spark, folder)[0].collect() == one.collect()
    publish_snapshot(one.withColumn("n", F.lit(2)), one, folder)
    assert newest_snapshot(spark, folder)[0].first()["n"] == 2


def history(changes):
    """Versions by walking each key's records in order."""
    by_key = {}
    for c in sorted(changes, key=lambda c: (c["offset"], c["partition"])):
        by_key.setdefault(c["key"], []).append(c)
    out = []
    for key, log in by_key.items():
        version, current = 0, None
        for c in log:
            state = None if c["is_delete"] else tuple(c[f] for f in tables.OBJECT_FIELDS)
            if current and state == current[2]:
                current[-1] += 1
                continue
            if current:
                current[-2] = c["offset"]
                out.append(current)
            current = None
            if state:
                version += 1
                current = [key, version, state, c["offset"], c["timestamp"], None, 1]
        if current:
            out.append(current)
    return sorted((k, v, *state, *rest[:1], *rest[2:]) for k, v, state, *rest in out)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_history_equals_a_walk_through_the_log(spark, request, which):
    path = request.getfixturevalue(which)
    got = object_history.object_history(spark, path)
    want = history(accepted(path))
    assert sorted(map(tuple, got.drop("from_timestamp").collect())) == want
    current = {r["key"]: (r["key"], *(r[f] for f in tables.OBJECT_FIELDS)) for r in got.where("to_offset is null").collect()}
    assert current == {k: r[:5] for k, r in latest(path).items()}
    assert sum(r["updates"] for r in got.collect()) == sum(not c["is_delete"] for c in accepted(path))


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_history_does_not_depend_on_the_blocks(spark, block_size):
    states = [None, ("a", 1, 2, True), ("a", 1, 2, True), ("b", 1, 2, True), None, None, ("b", 1, 2, True)] * 6
    log = [{"partition": i % 2, "offset": i // 2 * 3, "timestamp": None, "key": "k" if i % 5 else "other", "is_delete": s is None,
            **dict(zip(tables.OBJECT_FIELDS, s or [None] * 4))} for i, s in enumerate(states)]
    schema = "partition int, offset long, timestamp timestamp, key string, is_delete boolean, name string, val1 int, val2 int, enabled boolean"
    df = spark.createDataFrame([tuple(c.values()) for c in log + log[3:9]], schema)
    got = object_history.versions(df, block_size).drop("from_timestamp")
    assert sorted(map(tuple, got.collect())) == history(log)
