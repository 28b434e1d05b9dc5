"""Repairs of the object table, moved reader groups, the written timeline and the job's stage counts."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyfold.operators.snapshots import newest_snapshot
from keyfold.operators.tables import CHANGE_COLUMNS, OBJECT_FIELDS, live
from keyfold.plans import migration, object_log, repair, timeline
from keyfold.plans.object_table import refresh_snapshot
from keyfold.session import workspace
from keyfold.sources.logs import OBJECT_TOPIC, read_log, read_log_table, read_logs
from keyfold.sources.side_tables import group_positions, read_positions, read_registry

from tests import brute

BOTH = pytest.mark.parametrize("which", ["small", "odd"])


def states(table):
    return {k: tuple(r[f] for f in OBJECT_FIELDS) for k, r in table.items()}


@BOTH
def test_restored_table_is_that_of_the_positions(spark, request, which):
    path = request.getfixturevalue(which)
    out = f"{workspace(spark, 'restored')}/appended"
    appended = repair.restore_object_table(spark, path, log_dir=out).collect()
    changes = brute.object_changes(brute.load(path, "object_updates"), brute.registry(path))
    stored = {r["partition"]: r["next_offset"] for r in brute.load(path, "consumer_offsets")
              if (r["group_id"], r["topic"]) == ("object-table", OBJECT_TOPIC)}
    target = states(brute.latest_by_key([c for c in changes if c["offset"] < stored.get(c["partition"], 1 << 62)]))
    current = states(brute.latest_by_key(changes))
    assert {r["key"] for r in appended} == {k for k in target.keys() | current.keys() if target.get(k) != current.get(k)}
    ends, added = defaultdict(int), defaultdict(list)
    for r in brute.load(path, "object_updates"):
        ends[r["partition"]] = max(ends[r["partition"]], r["offset"])
    for r in appended:
        added[r["partition"]].append(r["offset"])
    assert all(sorted(v) == list(range(ends[p] + 1, ends[p] + 1 + len(v))) for p, v in added.items())

    log, registry = read_log_table(spark, path, "object_updates").unionByName(read_log(spark, out)), read_registry(spark, path)
    assert {r["key"]: tuple(r[f] for f in OBJECT_FIELDS) for r in object_log.latest_table(spark, log, registry).collect()} == target
    positions = group_positions(read_positions(spark, path), "object-table", OBJECT_TOPIC)
    assert repair.undoing_records(spark, log, registry, positions).isEmpty()


@BOTH
def test_retried_records(spark, request, which):
    path = request.getfixturevalue(which)
    old, log = brute.registry(path), brute.distinct(brute.load(path, "object_updates"))
    new = old | {999: "TestObject"}
    latest = {}
    for c in brute.object_changes(log, new):
        latest[c["key"]] = max(latest.get(c["key"], (-1, -1)), (c["offset"], c["partition"]))
    want = []
    for r in log:
        before, after = (brute.frame_verdict(r["value"], reg, ("TestObject",))[0] for reg in (old, new))
        if before in ("ok", "null_value"):
            continue
        key, at = brute.text(r["key"]), (r["offset"], r["partition"])
        outcome = "rejected" if after != "ok" else "null_key" if key is None else "applied" if latest[key] == at else "superseded"
        want.append((r["partition"], r["offset"], key, before, None if after == "ok" else after, outcome))
    assert Counter(map(tuple, repair.retry_quarantine(spark, path).collect())) == Counter(want)


def test_a_retry_brings_the_table_to_where_it_would_have_been(spark, small):
    """Half of the valid schemas are unknown at first, so that many records wait in the quarantine."""
    registry, log = read_registry(spark, small), read_log_table(spark, small, "object_updates")
    table_dir = workspace(spark, "retried")
    partly = registry.where(F.col("schema_id") != 202)
    refresh_snapshot(spark, log, partly, table_dir)
    quarantine = repair.decode_objects(log.distinct(), partly).where("reject_reason is not null").select(*log.columns)
    first = repair.retry_rejected(spark, quarantine, registry, table_dir)
    assert {"applied", "superseded"} <= {r["outcome"] for r in first.collect()}

    def table():
        rows = newest_snapshot(spark, table_dir)[0]
        assert rows.columns == list(CHANGE_COLUMNS)
        return {r["key"]: tuple(r[f] for f in OBJECT_FIELDS) for r in live(rows).collect()}

    want = states(brute.latest_by_key(brute.object_changes(brute.load(small, "object_updates"), brute.registry(small))))
    assert table() == want
    repair.retry_rejected(spark, quarantine, registry, table_dir).collect()
    assert table() == want


@BOTH
def test_moved_reader_groups_miss_nothing(spark, request, which):
    path = request.getfixturevalue(which)
    records = brute.distinct(brute.load(path, "mixed_input"))
    logs = defaultdict(list)
    for r in sorted(records, key=lambda r: (r["offset"], r["partition"])):
        logs[zlib.crc32(r["key"]) % 16 if r["key"] is not None else 0].append(r)
    stored = defaultdict(dict)
    for r in brute.load(path, "consumer_offsets"):
        if r["topic"] == "mixed-input":
            stored[r["group_id"]][r["partition"]] = r["next_offset"]
    want = []
    for group, positions in stored.items():
        for p in range(16):
            read = [r["offset"] < positions.get(r["partition"], -1) for r in logs[p]]
            start = read.index(False) if False in read else len(read)
            want.append((group, p, start, read.count(False), sum(read[start:])))
    assert Counter(map(tuple, migration.migrate_reader_groups(spark, path).collect())) == Counter(want)


def test_rewritten_log_keeps_its_records(spark, odd):
    out = workspace(spark, "rewritten")
    migration.rewrite_log(read_log_table(spark, odd, "mixed_input"), 16, out)
    kept = [(r["key"], r["value"], r["timestamp"].replace(tzinfo=None)) for r in brute.distinct(brute.load(odd, "mixed_input"))]
    got = read_log(spark, f"{out}/log").collect()
    assert Counter((r["key"], r["value"], r["timestamp"].replace(tzinfo=None)) for r in got) == Counter(kept)


def test_the_timeline_is_written_in_order_with_its_payload(spark, odd):
    names, out = ["object_updates", "mixed_input", "purchase_events"], workspace(spark, "timeline")
    written = timeline.write_timeline(read_logs(spark, odd, names), out, block_size=64)
    kept = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["value"]) for n in names for r in brute.load(odd, n)}
    assert {(r["topic"], r["partition"], r["offset"]): (r["key"], r["value"]) for r in written.collect()} == kept
    parts = written.select("part").distinct().orderBy("part").collect()
    in_order = [r["seq"] for p in parts for r in spark.read.parquet(f"{out}/timeline/part={p['part']}").coalesce(1).collect()]
    assert in_order == list(range(len(kept)))


@BOTH
def test_enabled_status_taps(spark, request, which):
    path = request.getfixturevalue(which)
    reg, log = brute.registry(path), brute.distinct(brute.load(path, "object_updates"))
    changes = brute.object_changes(log, reg)
    no_key = sum(r["key"] is None for r in log)
    assert dict(map(tuple, object_log.enabled_status_taps(spark, path).collect())) == {
        "input": len(log), "null_key": no_key, "quarantined": len(log) - no_key - len(changes),
        "table_record": len(changes), "enabled_record": len(changes), "deletes": sum(c["is_delete"] for c in changes)}
