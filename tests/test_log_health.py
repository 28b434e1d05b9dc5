"""Health reports against brute-force counts, and sketches within their stated error."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from keyfold.plans import log_health, mixed_log, object_log, purchases

from tests import brute

LOGS = ["object_updates", "mixed_input", "purchase_events"]


def _records(path):
    return brute.distinct([r for t in LOGS for r in brute.load(path, t)])


def test_late_records(spark, odd):
    recs = _records(odd)
    by_part: dict = {}
    for r in recs:
        by_part.setdefault((r["topic"], r["partition"]), []).append(r)
    want = {}
    for lst in by_part.values():
        high = None
        for r in sorted(lst, key=lambda r: r["offset"]):
            if high is not None:
                late = (high - r["timestamp"]) // dt.timedelta(microseconds=1)
                if late > 60_000_000:
                    want[(r["topic"], r["partition"], r["offset"])] = late
            high = r["timestamp"] if high is None else max(high, r["timestamp"])
    got = {(r.topic, r.partition, r.offset): r.lateness_us for r in log_health.late_records(spark, odd).collect()}
    assert got == want
    small_blocks = log_health.late_records(spark, odd, block_size=50).collect()
    assert {(r.topic, r.partition, r.offset): r.lateness_us for r in small_blocks} == want


def test_validate_frames(spark, odd):
    reg = brute.registry(odd)
    expected = {"object_updates": ("TestObject",), "mixed_input": ("Person", "Transaction")}
    want_records, want_repeats, want_bad = Counter(), Counter(), []
    for t, exp in expected.items():
        rows = brute.load(odd, t)
        copies = Counter((r["partition"], r["offset"]) for r in rows)
        for r in brute.distinct(rows):
            status = brute.frame_verdict(r["value"], reg, exp)[0]
            want_records[(r["topic"], status)] += 1
            want_repeats[(r["topic"], status)] += copies[(r["partition"], r["offset"])] - 1
            if status not in ("ok", "null_value"):
                want_bad.append((r["topic"], r["partition"], r["offset"], r["key"], r["value"], status))
    got = {(r.topic, r.status): (r.records, r.repeated_rows) for r in log_health.validate_frames(spark, odd).collect()}
    assert got == {k: (want_records[k], want_repeats[k]) for k in want_records}
    raw = lambda b: None if b is None else bytes(b)
    bad = log_health.quarantine_bad_records(spark, odd).collect()
    got_bad = [(r.topic, r.partition, r.offset, raw(r.key), raw(r.value), r.reason) for r in bad]
    by_position = lambda r: r[:3]
    assert sorted(got_bad, key=by_position) == sorted(want_bad, key=by_position)


def test_approx_distinct_keys_within_error(spark, odd):
    exact = Counter()
    seen = set()
    for r in _records(odd):
        if r["key"] is not None and (r["topic"], r["partition"], r["key"]) not in seen:
            seen.add((r["topic"], r["partition"], r["key"]))
            exact[(r["topic"], r["partition"])] += 1
    got = {(r.topic, r.partition): r.distinct_keys for r in log_health.approx_distinct_keys(spark, odd).collect()}
    parts = {(r["topic"], r["partition"]) for r in _records(odd)}
    assert set(got) == parts
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.05 * max(exact[k], 1), k


def test_approx_hot_keys_bounds(spark, odd):
    per_topic: dict = {}
    for r in _records(odd):
        if r["key"] is not None:
            per_topic.setdefault(r["topic"], Counter())[r["key"]] += 1
    got = {(r.topic, r.key): r.records for r in log_health.approx_hot_keys(spark, odd).collect()}
    for topic, counts in per_topic.items():
        total = sum(counts.values())
        for key, n in counts.items():
            k = (topic, brute.text(key))
            if n >= 0.01 * total:
                assert k in got and abs(got[k] - n) <= 0.05 * n
            if n < 0.005 * total:
                assert k not in got


def test_enabled_flips_and_lifecycle(spark, odd):
    reg = brute.registry(odd)
    valid = []
    for r in brute.distinct(brute.load(odd, "object_updates")):
        status, _, dec = brute.frame_verdict(r["value"], reg, ("TestObject",))
        if r["key"] is not None and status == "ok":
            valid.append((r["offset"], r["partition"], brute.text(r["key"]), dec["enabled"]))
    seq: dict = {}
    for _, _, k, e in sorted(valid):
        seq.setdefault(k, []).append(e)
    want = {k: (len(v), sum(a != b for a, b in zip(v, v[1:])), v[-1]) for k, v in seq.items()}
    got = {r.key: (r.updates, r.flips, r.last_enabled) for r in object_log.enabled_flips(spark, odd).collect()}
    assert got == want

    changes = brute.object_changes(brute.load(odd, "object_updates"), reg)
    life = {r.key: r for r in object_log.key_lifecycle(spark, odd).collect()}
    by_key: dict = {}
    for c in changes:
        by_key.setdefault(c["key"], []).append(c)
    assert set(life) == set(by_key)
    for k, cs in by_key.items():
        last = max(cs, key=lambda c: (c["offset"], c["partition"]))
        assert life[k].changes == len(cs) and life[k].deletes == sum(c["is_delete"] for c in cs)
        assert life[k].live == (not last["is_delete"])


def test_consume_purchases_lines(spark, small):
    lines = {(r.partition, r.offset): r.line for r in purchases.consume_purchases(spark, small).collect()}
    for r in brute.distinct(brute.load(small, "purchase_events")):
        key = "null" if r["key"] is None else brute.text(r["key"])
        value = brute.text(r["value"])
        want = f"Consumed event from topic {r['topic']}: key = {key:<10} value = {'null' if value is None else value}"
        assert lines[(r["partition"], r["offset"])] == want


def test_display_statuses(spark, small):
    rows = mixed_log.display_routed_records(spark, small).collect()
    for r in rows:
        if r.status == "shown":
            assert " => " in r.line
        elif r.status == "unexpected":
            assert r.line.startswith("Unexpected ")
        else:
            assert r.status == "reject" and r.line is None


def test_key_collisions_on_made_up_log(spark, tmp_path):
    from keyfold.sources.logs import LOG_SCHEMA
    from keyfold.sources.side_tables import REGISTRY_SCHEMA

    # Frames and keys below are made up for the test: 00, a big-endian schema id, 00, a body.
    def framed(sid: int) -> bytes:
        return b"\x00" + sid.to_bytes(4, "big") + b"\x00" + b"\x0a\x01x"

    t = dt.datetime(2026, 1, 1)
    at = [t + dt.timedelta(minutes=i) for i in range(10)]
    rows = [
        (b"ID_00001", framed(1), "mixed-input", 0, 0, at[0]),
        (b"ID_00001", framed(1), "mixed-input", 0, 0, at[0]),   # a copy: counts once
        (b"ID_00001", framed(2), "mixed-input", 1, 5, at[3]),
        (b"ID_00001", None, "mixed-input", 1, 6, at[4]),        # a delete: untyped
        (b"ID_00001", framed(99), "mixed-input", 0, 7, at[5]),  # unregistered schema id
        (b"Tr_00002", framed(2), "mixed-input", 0, 1, at[1]),   # one record: no collision
        (b"\xff\xfe", b"\x01", "mixed-input", 0, 2, at[2]),     # not UTF-8, not framed
        (b"\xff\xfe", framed(2), "mixed-input", 0, 3, at[6]),
        (b"\xff\xfd", framed(2), "mixed-input", 0, 4, at[7]),   # differs from the key above
        (None, framed(1), "mixed-input", 0, 8, at[8]),
        (None, framed(1), "mixed-input", 0, 9, at[9]),
    ]
    d = tmp_path / "tables"
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(str(d / "mixed_input.parquet"))
    spark.createDataFrame([(1, "s-Person", "Person", 1), (2, "s-Transaction", "Transaction", 1)],
                          REGISTRY_SCHEMA).write.parquet(str(d / "schema_registry.parquet"))
    got = {bytes(r.key): (r.records, r.partitions, list(r.record_types), r.untyped_records,
                          r.first_timestamp, r.last_timestamp)
           for r in log_health.key_collisions(spark, str(d)).collect()}
    assert got == {
        b"ID_00001": (4, 2, ["Person", "Transaction"], 2, at[0], at[5]),
        b"\xff\xfe": (2, 1, ["Transaction"], 1, at[2], at[6]),
    }


def test_router_backlog_independent_of_block_size(spark, odd):
    whole = sorted(map(tuple, log_health.router_backlog_by_hour(spark, odd).collect()))
    assert whole
    for size in (50, 7):
        assert sorted(map(tuple, log_health.router_backlog_by_hour(spark, odd, block_size=size).collect())) == whole


def test_late_records_sorts_a_partition_in_small_parts(spark, tmp_path, monkeypatch):
    # Made-up logs: one partition of 200,000 records, a second apart, the last one created first.
    created = F.timestamp_seconds(F.when(F.col("id") == 199_999, 0).otherwise(F.col("id")))
    for name in ("object_updates", "mixed_input", "purchase_events"):
        spark.range(200_000 if name == "mixed_input" else 0).select(
            F.lit(b"k").alias("key"), F.lit(b"v").alias("value"), F.lit("mixed-input").alias("topic"), F.lit(0).alias("partition"),
            F.col("id").alias("offset"), created.alias("timestamp")).write.parquet(f"{tmp_path}/{name}.parquet")
    parts = []
    find = log_health.running_max_before

    def watched(df, group, order, value, block, out, **k):
        parts.extend(r["count"] for r in df.groupBy(*group, block.alias("block")).count().collect())
        return find(df, group, order, value, block, out, **k)

    monkeypatch.setattr(log_health, "running_max_before", watched)
    late = log_health.late_records(spark, str(tmp_path)).collect()
    assert [(r.offset, r.lateness_us) for r in late] == [(199_999, 199_998_000_000)]
    assert sum(parts) == 200_000 and max(parts) <= 100_000
