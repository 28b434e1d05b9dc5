"""Streaming jobs: any cut into micro-batches, restarts and a crash give the batch result."""

import os
import tempfile
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.plans import mixed_log, object_log
from keyfold.sources.logs import LOG_SCHEMA
from keyfold.sources.side_tables import read_registry
from keyfold.streaming import jobs
from keyfold.streaming.dedupe import covered, first_copies, seen_ranges, with_offsets

from tests import brute


def _land(spark, path, table, landing, cuts: int, wave: int, waves: int):
    """Writes wave ``wave`` of a table's rows into ``cuts`` files under ``landing``; copies may part."""
    rows = spark.read.parquet(f"{path}/{table}.parquet").orderBy(F.xxhash64("partition", "offset")).collect()
    part = [r for i, r in enumerate(rows) if i * 7 % waves == wave]
    spark.createDataFrame(part, LOG_SCHEMA).repartition(cuts).write.parquet(f"{landing}/wave{wave}")


def _fresh():
    return tempfile.mkdtemp(prefix="keyfold-stream-")


def test_router_stream_equals_batch_across_restart(spark, small):
    base = _fresh()
    registry = read_registry(spark, small)
    for wave in range(2):
        _land(spark, small, "mixed_input", f"{base}/landing", 3, wave, 2)
        jobs.run_router_stream(spark, f"{base}/landing/wave*", registry, f"{base}/out", f"{base}/chk",
                               max_files_per_trigger=1)
    got = mixed_log.routed_rows(jobs.read_stream_topics(spark, f"{base}/out")).collect()
    want = mixed_log.route_events(spark, small).collect()
    assert len(got) == len(want)
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert len(os.listdir(f"{base}/chk/commits")) >= 2


def test_decode_stream_writes_each_record_once(spark, small):
    base = _fresh()
    registry = read_registry(spark, small)
    for wave in range(2):
        _land(spark, small, "object_updates", f"{base}/landing", 2, wave, 2)
        jobs.run_decode_stream(spark, f"{base}/landing/wave*", registry, f"{base}/decoded", f"{base}/chk",
                               max_files_per_trigger=1)
    got = spark.read.parquet(f"{base}/decoded").collect()
    want = object_log.decode_log(spark, small).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


@settings(max_examples=3, deadline=None)
@given(cuts=st.integers(min_value=1, max_value=4), per_trigger=st.integers(min_value=1, max_value=3))
def test_table_stream_is_independent_of_batch_boundaries(spark, small, cuts, per_trigger):
    base = _fresh()
    registry = read_registry(spark, small)
    for wave in range(2):
        _land(spark, small, "object_updates", f"{base}/landing", cuts, wave, 2)
        jobs.run_table_stream(spark, f"{base}/landing/wave*", registry, f"{base}/out", f"{base}/chk",
                              max_files_per_trigger=per_trigger)
    want = brute.latest_by_key(brute.object_changes(brute.load(small, "object_updates"), brute.registry(small)))
    table = {r.key: r for r in jobs.read_table_store(spark, f"{base}/out").collect()}
    assert set(table) == set(want)
    assert all((table[k].offset, table[k].partition, table[k].val1) == (w["offset"], w["partition"], w["val1"])
               for k, w in want.items())
    derived = {(r.key, r.name, r.enabled) for r in jobs.read_table_store(spark, f"{base}/out", jobs.ENABLED_STORE).collect()}
    assert derived == {(k, k, w["enabled"]) for k, w in want.items()}
    published = jobs.read_published(spark, f"{base}/out")
    folded = published.groupBy("key").agg(F.max(F.struct("offset", "partition", "value")).alias("m"))
    live = {bytes(r.key).decode() for r in folded.where(F.col("m.value").isNotNull()).collect()}
    assert live == set(want)
    reg = brute.registry(small)
    rejects = {(r["partition"], r["offset"]) for r in brute.distinct(brute.load(small, "object_updates"))
               if brute.frame_verdict(r["value"], reg, ("TestObject",))[0] not in ("ok", "null_value")}
    quarantined = jobs.read_quarantine(spark, f"{base}/out").collect()
    assert len(quarantined) == len(rejects)
    running = {tuple(r) for r in jobs.scan_running_table(spark, f"{base}/chk").collect()}
    assert running == {tuple(r) for r in jobs.read_table_store(spark, f"{base}/out").select(
        "key", "name", "val1", "val2", "enabled", "partition", "offset", "timestamp").collect()}
    assert {(r.partition, r.offset) for r in quarantined} == rejects
    assert all(r.value is not None and r.reject_reason for r in quarantined)


class Crash(RuntimeError):
    pass


@pytest.mark.parametrize("hook", ["after_write", "after_marker"])
def test_crash_before_progress_is_recorded(spark, small, hook):
    base = _fresh()
    registry = read_registry(spark, small)
    seen = []

    def crash_once(batch_id):
        if batch_id == 1 and not seen:
            store = spark.read.parquet(f"{base}/out/{jobs.TABLE_STORE}")
            visible = jobs.read_committed(spark, f"{base}/out", jobs.TABLE_STORE)
            seen.append((store.where("batch_id = 1").count(), visible.where("batch_id = 1").count()))
            raise Crash("stop after writing")

    def run():
        jobs.run_table_stream(spark, f"{base}/landing/wave*", registry, f"{base}/out", f"{base}/chk", **{hook: crash_once})

    _land(spark, small, "object_updates", f"{base}/landing", 2, 0, 2)
    run()
    _land(spark, small, "object_updates", f"{base}/landing", 2, 1, 2)
    with pytest.raises(Exception, match="stop after writing"):
        run()
    written, visible = seen[0]
    assert written > 0 and visible == (0 if hook == "after_write" else written)
    assert not os.path.exists(f"{base}/chk/tables/commits/1")
    files = sorted(os.listdir(f"{base}/out/{jobs.TABLE_STORE}/batch_id=1"))
    run()
    # An unmarked batch is written again in its place; a marked one stays untouched.
    assert (sorted(os.listdir(f"{base}/out/{jobs.TABLE_STORE}/batch_id=1")) == files) == (hook == "after_marker")
    want = brute.latest_by_key(brute.object_changes(brute.load(small, "object_updates"), brute.registry(small)))
    derived = {(r.key, r.enabled) for r in jobs.read_table_store(spark, f"{base}/out", jobs.ENABLED_STORE).collect()}
    assert derived == {(k, w["enabled"]) for k, w in want.items()}
    batch = jobs.read_committed(spark, f"{base}/out", jobs.TABLE_STORE).where("batch_id = 1")
    assert batch.count() == batch.select("key").distinct().count() == written


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 40), min_size=1), max_size=5))
def test_ranges_hold_what_was_added(arrivals):
    ranges, seen = np.zeros((0, 2), np.int64), set()
    for offsets in arrivals:
        assert covered(ranges, np.array(offsets)).tolist() == [o in seen for o in offsets]
        ranges, seen = with_offsets(ranges, np.array(offsets)), seen | set(offsets)
        assert [o for first, end in ranges.tolist() for o in range(first, end)] == sorted(seen)
        assert all(a[1] < b[0] for a, b in zip(ranges.tolist(), ranges.tolist()[1:]))


def test_copies_in_later_batches_are_dropped_with_small_state(spark):
    base = _fresh()
    stamp = "2026-03-02 00:00:00"
    log = spark.range(10_000).where("id <> 5000").selectExpr(
        "encode(cast(id as string), 'utf-8') as key", "cast(null as binary) as value", "'t' as topic", "0 as partition", "id as offset",
        f"timestamp '{stamp}' as timestamp")
    for wave, rows in enumerate([log.where("offset % 2 = 0"), log, log.where("offset < 100")]):
        rows.write.parquet(f"{base}/in/{wave}")
        stream = first_copies(jobs.read_log_stream(spark, f"{base}/in/*"), block=4096)
        query = stream.writeStream.format("parquet").option("path", f"{base}/out").option(
            "checkpointLocation", f"{base}/chk").trigger(availableNow=True).start()
        query.awaitTermination()
        held = {r["block"]: r["ranges"] for r in seen_ranges(spark, f"{base}/chk").collect()}
        assert held == ({0: 2048, 1: 2047, 2: 904} if wave == 0 else {0: 1, 1: 2, 2: 1})
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == out.select("offset").distinct().count() == 9_999


def test_each_flush_interval_publishes_a_key_once(spark):
    """A job that keeps running publishes the last of several quick changes, one interval after another."""
    base = _fresh()
    registry = spark.createDataFrame([(201, "s", "TestObject", 1)], "schema_id int, subject string, record_type string, version int")

    def land(first):
        rows = spark.range(first, first + 30).selectExpr(
            "encode(concat('k', id % 3), 'utf-8') as key", "unhex('00000000C900') as value", "'t' as topic",
            "0 as partition", "id as offset", "timestamp '2026-03-02 00:00:00' as timestamp")
        rows.coalesce(1).write.parquet(f"{base}/in/{first}")

    land(0)
    queries = jobs.run_table_stream(spark, f"{base}/in/*", registry, f"{base}/out", f"{base}/chk",
                                    available_now=False, processing_time="6 seconds")
    try:
        for first in (100, 200):
            for query in queries:
                query.processAllAvailable()
            land(first)
            time.sleep(1)
            live = {r["key"] for r in jobs.scan_running_table(spark, f"{base}/chk").collect()}
            assert live == {"k0", "k1", "k2"}
        for query in queries:
            query.processAllAvailable()
        starts = [p["timestamp"] for p in queries[1].recentProgress if p["numInputRows"]]
    finally:
        for query in queries:
            query.stop()
    published = jobs.read_published(spark, f"{base}/out").groupBy("batch_id", "key").count().collect()
    assert len(published) >= 9 and all(r["count"] == 1 for r in published)
    seconds = [np.datetime64(t.rstrip("Z")) for t in starts]
    assert all(b - a >= np.timedelta64(4, "s") for a, b in zip(seconds, seconds[1:]))
