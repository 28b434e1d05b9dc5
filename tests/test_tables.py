"""Latest-value tables, derived tables and per-key history, against hand-made logs and a brute-force fold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyfold.functions.protobuf import message_class
from keyfold.operators import tables
from keyfold.operators.decode import decode_objects
from keyfold.operators.ordered import count_switches, number_within, running_max_before
from keyfold.plans import object_log
from keyfold.sources.side_tables import read_registry

from tests import brute

LOG_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T0 = dt.datetime(2026, 3, 2)


def _obj(key, val1, enabled, name=None) -> bytes:
    body = message_class("TestObject")(name=name or key, val1=val1, val2=300, enabled=enabled).SerializeToString()
    return b"\x00" + (201).to_bytes(4, "big") + b"\x00" + body


# Object updates made up for the test: (offset, key, value); offset 0 has the newest timestamp.
UPDATES = [
    (0, "box-0", _obj("box-0", 100, True)),
    (1, "box-1", _obj("box-1", 150, True)),
    (2, "box-0", _obj("box-0", 199, False)),
    (3, "box-2", _obj("box-2", 120, True)),
    (4, "box-1", _obj("box-1", 151, True, name="other")),
    (5, None, _obj("x", 1, True)),
    (6, "box-2", None),
    (7, "box-3", _obj("box-3", 130, False)),
    (8, "box-3", None),
    (9, "box-3", _obj("box-3", 131, True)),
]


@pytest.fixture(scope="module")
def changes(spark, small):
    rows = [
        (None if k is None else bytearray(k.encode()), None if v is None else bytearray(v), "object-updates", 0, o,
         T0 + dt.timedelta(days=1 if o == 0 else 0, seconds=o))
        for o, k, v in UPDATES
    ]
    log = spark.createDataFrame(rows, LOG_DDL)
    return tables.accepted_changes(decode_objects(log, read_registry(spark, small)))


def test_latest_by_key_follows_offsets_and_deletes(changes):
    rows = {r.key: r for r in tables.latest_by_key(changes).collect()}
    assert sorted(rows) == ["box-0", "box-1", "box-3"]
    assert rows["box-0"].offset == 2 and rows["box-0"].enabled is False
    assert rows["box-1"].offset == 4 and rows["box-1"].name == "other"
    assert rows["box-3"].offset == 9 and rows["box-3"].val1 == 131


def test_derived_table_names_by_key(changes):
    mapped = tables.map_to_enabled(changes)
    folded = tables.live(tables.latest(mapped, ["key"], ["is_delete", "name", "enabled"]))
    got = {(r.key, r.name, r.enabled) for r in folded.collect()}
    assert got == {("box-0", "box-0", False), ("box-1", "box-1", True), ("box-3", "box-3", True)}


def test_filter_enabled_keeps_every_enabled_update(changes):
    kept = changes.where(~F.col("is_delete") & F.col("enabled")).select("offset").collect()
    assert sorted(r.offset for r in kept) == [0, 1, 3, 4, 9]


def test_coalesce_keeps_last_change_per_block(changes):
    out = tables.coalesce_changes(changes, interval=5).collect()
    got = {(r.key, r.block): (r.offset, r.is_delete) for r in out}
    assert got == {
        ("box-0", 0): (2, False), ("box-1", 0): (4, False), ("box-2", 0): (3, False),
        ("box-2", 1): (6, True), ("box-3", 1): (9, False),
    }


def test_latest_by_key_matches_brute_force(spark, odd):
    want = brute.latest_by_key(brute.object_changes(brute.load(odd, "object_updates"), brute.registry(odd)))
    got = {r.key: r for r in object_log.latest_by_key(spark, odd).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.partition, g.offset, g.name, g.val1, g.val2, g.enabled) == (
            w["partition"], w["offset"], w["name"], w["val1"], w["val2"], w["enabled"]), k


def test_decode_log_matches_brute_force(spark, odd):
    reg = brute.registry(odd)
    want = {}
    for r in brute.distinct(brute.load(odd, "object_updates")):
        status, _, dec = brute.frame_verdict(r["value"], reg, ("TestObject",))
        want[(r["partition"], r["offset"])] = (None if status in ("ok", "null_value") else status,
                                               None if dec is None else tuple(dec.values()))
    got = {(r.partition, r.offset): (r.reject_reason, None if r.name is None else (r.name, r.val1, r.val2, r.enabled))
           for r in object_log.decode_log(spark, odd).collect()}
    assert got == want


def test_enabled_status_and_stores(spark, odd):
    want = brute.latest_by_key(brute.object_changes(brute.load(odd, "object_updates"), brute.registry(odd)))
    got = {(r.key, r.name, r.enabled) for r in object_log.enabled_status(spark, odd).collect()}
    assert got == {(k, k, v["enabled"]) for k, v in want.items()}
    stores = object_log.scan_table(spark, odd).groupBy("store").count().collect()
    assert dict(stores) == {"Ktable-store": len(want), "enabled-store": len(want)}


def test_upsert_with_retry_equals_latest(spark, odd):
    a = {tuple(r) for r in object_log.upsert_exactly_once(spark, odd, interval=500).collect()}
    b = {tuple(r) for r in object_log.latest_by_key(spark, odd).collect()}
    assert a == b


def test_only_the_finished_attempt_of_a_batch_is_read(spark, tmp_path):
    columns = ("batch_id long, key string, timestamp timestamp, is_delete boolean, name string, val1 int, val2 int, "
               "enabled boolean, partition int, offset long")
    at = dt.datetime(2026, 3, 2)

    def batch(batch_id, key, val1):
        return spark.createDataFrame([(batch_id, key, at, False, key, val1, 0, True, 0, batch_id)], columns)

    table = str(tmp_path / "table")
    object_log.apply_batches(batch(1, "a", 1), table)
    batch(2, "a", 2).write.parquet(f"{table}/changes/attempt=stopped")
    schema = batch(1, "a", 1).schema
    assert [r.val1 for r in object_log.read_upserted(spark, table, schema).collect()] == [1]
    object_log.apply_batches(batch(1, "a", 1).unionByName(batch(2, "a", 3)), table)
    assert [r.val1 for r in object_log.read_upserted(spark, table, schema).collect()] == [3]
    object_log.apply_batches(batch(2, "a", 3), table)
    stored = spark.read.parquet(f"{table}/changes").where("attempt != 'stopped'")
    assert sorted(r.val1 for r in stored.collect()) == [1, 3]


def test_table_as_of_and_diff(spark, small):
    pos = {r["partition"]: r["next_offset"] for r in brute.load(small, "consumer_offsets")
           if r["group_id"] == "object-catchup" and r["topic"] == "object-updates"}
    ch = brute.object_changes(brute.load(small, "object_updates"), brute.registry(small))
    old = brute.latest_by_key([c for c in ch if c["partition"] in pos and c["offset"] < pos[c["partition"]]])
    new = brute.latest_by_key(ch)
    got_old = {r.key for r in object_log.table_as_of(spark, small).collect()}
    assert got_old == set(old)
    diff = {r.key: r.change for r in object_log.table_diff(spark, small).collect()}
    fields = ("name", "val1", "val2", "enabled")
    want = {}
    for k in set(old) | set(new):
        if k not in old:
            want[k] = "inserted"
        elif k not in new:
            want[k] = "deleted"
        elif any(old[k][f] != new[k][f] for f in fields):
            want[k] = "updated"
    assert diff == want


def test_blocked_scans_equal_plain_windows(spark, odd):
    """Tiny blocks force many blocks per group; results must not change."""
    valid = object_log.valid_updates(spark, odd).where(F.col("key").isNotNull()).select(
        F.col("key_text").alias("key"), "offset", "partition", "enabled")
    rows = valid.collect()
    per_key: dict = {}
    for r in sorted(rows, key=lambda r: (r.offset, r.partition)):
        per_key.setdefault(r.key, []).append(r.enabled)
    want = {k: (len(v), sum(a != b for a, b in zip(v, v[1:])), v[-1]) for k, v in per_key.items()}
    for size in (7, 1 << 20):
        got = count_switches(valid, ["key"], ["offset", "partition"], "enabled", F.floor(F.col("offset") / size))
        assert {r.key: (r.rows, r.switches, r.last_value) for r in got.collect()} == want

    nums = number_within(valid, ["partition"], ["offset", "key"], F.floor(F.col("offset") / 5), out="n").collect()
    by_part: dict = {}
    for r in nums:
        by_part.setdefault(r.partition, []).append((r.offset, r.key, r.n))
    for lst in by_part.values():
        lst.sort()
        assert [n for _, _, n in lst] == list(range(len(lst)))

    valid = valid.withColumn("val", F.when(F.col("offset") % 2 == 1, -F.col("offset")).otherwise(F.col("offset")))
    high = running_max_before(valid, ["partition"], ["offset", "key"], "val", F.floor(F.col("offset") / 3), "h")
    ordered: dict = {}
    for r in rows:
        ordered.setdefault(r.partition, []).append((r.offset, r.key))
    want_high = {}
    for part, lst in ordered.items():
        best = None
        for offset, key in sorted(lst):
            want_high[(part, offset, key)] = best
            val = -offset if offset % 2 else offset
            best = val if best is None else max(best, val)
    got_high = {(r.partition, r.offset, r.key): r.h for r in high.collect()}
    assert got_high == want_high


def test_fold_skips_an_undecodable_winner(spark, small, tmp_path):
    """A key's newest frame has a cut body: the previous valid value must win."""
    good = _obj("ObjA", 110, True)
    cut = _obj("ObjA", 120, False)[:-1]  # ends inside the varint of val2
    rows = [
        (bytearray(b"ObjA"), bytearray(good), "object-updates", 0, 1, T0),
        (bytearray(b"ObjA"), bytearray(cut), "object-updates", 0, 2, T0),
        (bytearray(b"ObjA"), bytearray(cut), "object-updates", 0, 3, T0),
        (bytearray(b"ObjA"), bytearray(b"\x00\x00\x00\x03\xe7\x00"), "object-updates", 0, 7, T0),
        (bytearray(b"ObjB"), bytearray(cut), "object-updates", 0, 4, T0),
        (bytearray(b"ObjC"), bytearray(_obj("ObjC", 1, True)), "object-updates", 0, 5, T0),
        (bytearray(b"ObjC"), None, "object-updates", 0, 6, T0),
    ]
    log = spark.createDataFrame(rows, LOG_DDL)
    for depth in (1, 2, 3):
        out = object_log.fold_accepted(spark, log, read_registry(spark, small), "test", depth=depth).collect()
        folded = {r.key: r for r in out}
        assert set(folded) == {"ObjA", "ObjC"}
        assert folded["ObjA"].offset == 1 and folded["ObjA"].val1 == 110
        assert folded["ObjC"].is_delete and folded["ObjC"].offset == 6


def test_every_accepted_record_is_a_change(changes):
    """An update equal to the previous value is still published; null keys are not."""
    rows = changes.collect()
    assert sorted(r.offset for r in rows) == [0, 1, 2, 3, 4, 6, 7, 8, 9]


def _before(changes, cut):
    return [c for c in changes if c["timestamp"] is not None and c["timestamp"].replace(tzinfo=None) < cut]


def _as_table(latest):
    return {k: (v["name"], v["val1"], v["val2"], v["enabled"], v["offset"]) for k, v in latest.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_key_history_as_of(spark, request, which):
    path = request.getfixturevalue(which)
    rows = brute.load(path, "object_updates")
    ch = brute.object_changes(rows, brute.registry(path))
    secs = [int(r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp()) for r in rows if r["timestamp"] is not None]
    mid = dt.datetime.fromtimestamp((min(secs) + max(secs)) // 2, dt.timezone.utc).replace(tzinfo=None)

    def got(**kw):
        return {r.key: (r.name, r.val1, r.val2, r.enabled, r.offset)
                for r in object_log.key_history_as_of(spark, path, **kw).collect()}

    assert got() == _as_table(brute.latest_by_key(_before(ch, mid)))
    early = dt.datetime.fromtimestamp(min(secs) + (max(secs) - min(secs)) // 5, dt.timezone.utc).replace(tzinfo=None)
    assert got(as_of=early.isoformat(sep=" ")) == _as_table(brute.latest_by_key(_before(ch, early)))
    assert got(as_of="1970-01-01 00:00:00") == {}


def test_running_max_marks_one_row_per_copy_set(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (0, 1, t), (0, 1, t), (0, 1, t),                    # three copies of one record
        (0, 2, t + dt.timedelta(seconds=5)),
        (0, 2, t + dt.timedelta(seconds=9)),                # same offset, other time: a second record
        (0, 3, None), (0, 3, None),                         # copies with a null time
        (0, 4, t), (1, 1, t), (1, 1, t),
    ]
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp")
    for size in (1, 2, 100):
        got = running_max_before(df, ["partition"], ["offset"], "timestamp", F.floor(F.col("offset") / size), "h",
                                 first_copy="first").collect()
        assert len(got) == len(rows)
        firsts = sorted((r.partition, r.offset, r.timestamp or t.min) for r in got if r.first)
        assert firsts == sorted({(p, o, ts or t.min) for p, o, ts in rows})
        highs = {(r.partition, r.offset): r.h for r in got}
        assert highs[(0, 1)] is None and highs[(0, 3)] == t + dt.timedelta(seconds=9)
        assert highs[(0, 4)] == t + dt.timedelta(seconds=9) and highs[(1, 1)] is None


def test_key_history_as_of_takes_late_records_and_drops_later_ones(spark, small, tmp_path):
    cut = T0 + dt.timedelta(hours=1)
    # Object updates made up for the test: (offset, key, value, minutes after T0).
    rows = [
        (0, "A", _obj("A", 1, True), 10),
        (1, "A", _obj("A", 2, False), 90),    # after the cut although at a low offset: ignored
        (2, "B", _obj("B", 3, True), 20),
        (3, "A", _obj("A", 4, True), 30),     # late: written after offset 1 but created before the cut
        (4, "B", None, 40),                   # delete before the cut
        (5, "C", _obj("C", 5, False), 70),    # only after the cut
        (5, "C", _obj("C", 5, False), 70),    # a copy of it
    ]
    d = tmp_path / "tables"
    spark.createDataFrame(
        [(bytearray(k.encode()), None if v is None else bytearray(v), "object-updates", 0, o,
          T0 + dt.timedelta(minutes=m)) for o, k, v, m in rows],
        LOG_DDL,
    ).write.parquet(str(d / "object_updates.parquet"))
    read_registry(spark, small).write.parquet(str(d / "schema_registry.parquet"))
    got = [(r.key, r.val1, r.enabled, r.offset)
           for r in object_log.key_history_as_of(spark, str(d), as_of=cut.isoformat(sep=" ")).collect()]
    assert got == [("A", 4, True, 3)]
    later = {r.key: r.offset for r in object_log.key_history_as_of(spark, str(d), as_of="2030-01-01 00:00:00").collect()}
    assert later == {"A": 3, "C": 5}
