"""Producers and log rewrites: determinism, placement and offset laws, and payload round trips."""

import os
import random

from pyspark.sql import functions as F

from keyfold.operators.decode import decode_mixed_records, decode_objects
from keyfold.plans import object_log, producers
from keyfold.sources.side_tables import read_registry

from tests import brute


def _consecutive(rows, order_key):
    by_part: dict = {}
    for r in rows:
        by_part.setdefault(r.partition, []).append(r)
    return by_part


def test_synthetic_log_is_seeded_and_layout_free(spark, small):
    a = producers.object_updates(spark, 7, 500, 20)
    b = producers.object_updates(spark, 7, 500, 20).repartition(5)
    c = producers.object_updates(spark, 8, 500, 20)
    ra, rb, rc = (sorted(tuple(r) for r in df.collect()) for df in (a, b, c))
    assert ra == rb and ra != rc and len(ra) == 500
    assert all(100 <= r[3] <= 199 and 300 <= r[4] <= 499 and r[1] == r[2] for r in ra)
    assert len({r[1] for r in ra}) <= 20
    n = len(brute.distinct(brute.load(small, "object_updates")))
    assert producers.synthesize_log(spark, small).count() == n


def test_produce_object_updates_round_trip_and_offsets(spark, small):
    out = producers.produce_object_updates(spark, small)
    ends: dict = {}
    for r in brute.load(small, "object_updates"):
        ends[r["partition"]] = max(ends.get(r["partition"], -1), r["offset"])
    rows = out.collect()
    for part, lst in _consecutive(rows, "seq").items():
        lst.sort(key=lambda r: r.seq)
        assert [r.offset for r in lst] == list(range(ends[part] + 1, ends[part] + 1 + len(lst)))
    key_parts: dict = {}
    for r in rows:
        assert key_parts.setdefault(r.key, r.partition) == r.partition
    log = out.select(F.col("key").cast("binary").alias("key"), "value", F.lit("t").alias("topic"), "partition",
                     "offset", F.current_timestamp().alias("timestamp"))
    dec = decode_objects(log, read_registry(spark, small)).collect()
    by_off = {(r.partition, r.offset): r for r in rows}
    for d in dec:
        src = by_off[(d.partition, d.offset)]
        assert d.reject_reason is None and (d.name, d.val1, d.val2, d.enabled) == (
            src.name, src.val1, src.val2, src.enabled)


def test_produce_mixed_records_types_follow_keys(spark, small):
    out = producers.produce_mixed_records(spark, small)
    log = out.select(F.col("key").cast("binary").alias("key"), "value", F.lit("t").alias("topic"), "partition",
                     "offset", F.current_timestamp().alias("timestamp"))
    for r in decode_mixed_records(log, read_registry(spark, small)).collect():
        assert r.reject_reason is None
        assert (r.record_type == "Person") == r.key_text.startswith("ID_")


def test_mixed_records_are_placed_before_they_are_drawn(spark, small, monkeypatch):
    placed = []
    assign = producers.assign_offsets
    monkeypatch.setattr(producers, "assign_offsets", lambda new, *a, **k: placed.append(new.columns) or assign(new, *a, **k))
    out = producers.produce_mixed_records(spark, small)
    assert placed == [["seq", "key", "partition"]]
    assert spark.read.parquet(*out.inputFiles()).columns == ["seq", "key", "value", "partition", "offset"]


def test_produce_purchases_draws_from_the_log(spark, small):
    out = producers.produce_purchases(spark, small).collect()
    rows = brute.load(small, "purchase_events")
    users = {brute.text(r["key"]) for r in rows if r["key"] is not None}
    items = {brute.text(r["value"]) for r in rows if r["value"] is not None}
    assert len(out) == len(brute.distinct(rows))
    assert all(r.key in users and r.value in items for r in out)
    assert sorted(r.seq for r in out) == list(range(len(out)))


def test_long_item_texts_drawn_many_times_take_little_space(spark, tmp_path):
    # Made-up purchases: 200 items with random texts of 20,000 letters, each bought once by 4,000 users.
    rng = random.Random(5)
    items = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20_000)) for _ in range(200)]
    rows = [(i, items[i] if i < 200 else "tea") for i in range(4_000)]
    spark.createDataFrame(rows, "offset long, value string").select(
        F.concat(F.lit("user-"), F.col("offset").cast("string")).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("purchase-events").alias("topic"), F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"),
    ).write.parquet(f"{tmp_path}/in/purchase_events.parquet")
    out = producers.produce_purchases(spark, f"{tmp_path}/in")
    files = [f.removeprefix("file://") for f in out.inputFiles()]
    drawn = out.select(F.sum(F.length("value"))).first()[0]
    assert out.count() == 4_000 and drawn > 60_000_000
    assert sum(os.path.getsize(f) for f in files) < drawn / 5


def test_numbers_of_records_count_copies_once(spark, small):
    log = brute.load(small, "mixed_input")
    n, parts = producers.records_and_partitions(producers.read_log_table(spark, small, "mixed_input"))
    assert n == len(brute.distinct(log)) and parts == sorted({r["partition"] for r in log})


def test_repartition_log_laws(spark, small):
    rows = producers.repartition_log(spark, small).collect()
    assert len(rows) == len(brute.distinct(brute.load(small, "mixed_input")))
    parts: dict = {}
    key_part: dict = {}
    for r in rows:
        assert 0 <= r.partition < 16
        if r.key is not None:
            assert key_part.setdefault(r.key, r.partition) == r.partition
        parts.setdefault(r.partition, []).append(r)
    for lst in parts.values():
        lst.sort(key=lambda r: (r.old_offset, r.old_partition))
        assert [r.offset for r in lst] == list(range(len(lst)))


def test_encode_log_round_trip(spark, odd):
    enc = object_log.encode_log(spark, odd)
    log = enc.select(F.col("key").cast("binary").alias("key"), "value", F.lit("t").alias("topic"), "partition",
                     "offset", F.current_timestamp().alias("timestamp"))
    back = {(r.partition, r.offset): r for r in decode_objects(log, read_registry(spark, odd)).collect()}
    orig = {(r.partition, r.offset): r for r in object_log.decode_log(spark, odd).collect() if r.reject_reason is None}
    assert set(back) == set(orig)
    for k, o in orig.items():
        b = back[k]
        assert b.is_delete == o.is_delete and (b.name, b.val1, b.val2, b.enabled) == (o.name, o.val1, o.val2, o.enabled)
