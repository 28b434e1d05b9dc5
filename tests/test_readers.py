"""Reader groups: a committed position is where the next run starts."""

from pyspark.sql import functions as F

from keyfold.plans import readers
from keyfold.sources.side_tables import read_positions

from tests import brute


def test_second_incremental_run_reads_nothing(spark, small):
    first, committed = readers.incremental_read(spark, small, read_positions(spark, small))
    assert first.count() > 0
    again, committed_again = readers.incremental_read(spark, small, committed)
    assert again.count() == 0
    keys = ["group_id", "topic", "partition", "next_offset"]
    assert sorted(map(tuple, committed.select(*keys).collect())) == sorted(
        map(tuple, committed_again.select(*keys).collect()))
    others = committed.where(F.col("group_id") != "object-table").select(*keys).collect()
    stored = read_positions(spark, small).where(F.col("group_id") != "object-table").select(*keys).collect()
    assert sorted(map(tuple, others)) == sorted(map(tuple, stored))


def test_route_new_records_continues_from_positions(spark, small):
    pos = {r["partition"]: r["next_offset"] for r in brute.load(small, "consumer_offsets")
           if r["group_id"] == "mixed-router" and r["topic"] == "mixed-input"}
    expected = brute.route(brute.load(small, "mixed_input"), brute.registry(small))
    want = {p for p, v in expected.items() if v[0] in ("ids", "transactions") and p[1] >= pos.get(p[0], -1)}
    got = {(r.partition, r.offset) for r in readers.route_new_records(spark, small).collect()}
    assert got == want


def test_router_on_nothing_new_writes_empty_topics(spark, small):
    everything = read_positions(spark, small).limit(0)
    far = spark.createDataFrame(
        [("mixed-router", "mixed-input", p, 10**12, None) for p in range(8)], read_positions(spark, small).schema
    )
    assert readers.route_new_records(spark, small, positions=everything.unionByName(far)).count() == 0


def test_catch_up_equals_full_fold(spark, small):
    want = brute.latest_by_key(brute.object_changes(brute.load(small, "object_updates"), brute.registry(small)))
    got = {r.key: (r.name, r.val1, r.val2, r.enabled) for r in readers.catch_up_object_table(spark, small).collect()}
    assert got == {k: (w["name"], w["val1"], w["val2"], w["enabled"]) for k, w in want.items()}


def test_route_new_records_appends_to_existing_topics(spark, small):
    from keyfold.plans import mixed_log
    from keyfold.plans.router import read_topics
    from keyfold.session import workspace

    topics = workspace(spark, "topics")
    others = read_positions(spark, small).where(F.col("group_id") != "mixed-router")
    first, committed = readers.incremental_route(spark, small, others, topics_dir=topics)
    n = first.count()
    assert n == mixed_log.route_events(spark, small).count()
    second, _ = readers.incremental_route(spark, small, committed, topics_dir=topics)
    assert second.count() == 0
    assert read_topics(spark, topics).count() == n
    rerun, _ = readers.incremental_route(spark, small, others, topics_dir=topics)
    assert rerun.count() == n
    assert read_topics(spark, topics).count() == n
