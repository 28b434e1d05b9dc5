"""Physical plan shapes that matter at scale: shuffle counts, map-side limits, one Python stage."""

import re

from keyfold.operators import tables
from keyfold.operators.routing import route
from keyfold.plans import log_health, mixed_log, object_log, readers
from keyfold.sources.logs import key_text, read_log_table
from keyfold.sources.side_tables import read_positions, read_registry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_router_shuffles_once_and_decodes_once(spark, small):
    plan = _plan(route(mixed_log.mixed_records(spark, small), read_registry(spark, small)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("ArrowEvalPython") == 1
    assert "BroadcastHashJoin" in plan


def test_split_and_merge_do_not_decode(spark, small):
    for df in (mixed_log.split_branches(spark, small), mixed_log.merge_branches(spark, small)):
        assert "ArrowEvalPython" not in _plan(df)


def test_fold_limits_each_task_before_the_shuffle(spark, small):
    log = read_log_table(spark, small, "object_updates").select(
        key_text("key").alias("key"), "partition", "offset", "timestamp", "value")
    plan = _plan(tables.latest(log, ["key"], ["timestamp", "value"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_keys_limit_map_side(spark, small):
    plan = _plan(log_health.hot_keys_topk(spark, small))
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_lag_prunes_columns_and_broadcasts_log_ends(spark, small):
    plan = _plan(readers.consumer_lag(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "value" not in plan.split("FileScan")[2].split("]")[0]


def test_offset_reports_read_no_payload(spark, small):
    plan = _plan(log_health.offset_integrity(spark, small))
    for scan in plan.split("FileScan parquet")[1:]:
        assert "value" not in scan.split("]")[0] and "key" not in scan.split("]")[0]


def test_change_stream_decodes_once(spark, small):
    assert _plan(object_log.table_changes(spark, small)).count("ArrowEvalPython") == 1


def test_router_without_dedupe_is_narrow(spark, small):
    plan = _plan(route(mixed_log.mixed_records(spark, small, dedupe=False), read_registry(spark, small)))
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_frame_validation_shuffles_no_payload(spark, small):
    plan = log_health.validate_frames(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    dedupe = next(line for line in plan.splitlines() if "Aggregate" in line and "offset" in line)
    assert "value#" not in dedupe and "key#" not in dedupe
    assert _plan(log_health.validate_frames(spark, small)).count("Exchange hashpartitioning") == 2


def test_unread_records_are_picked_before_copies_are_dropped(spark, small):
    new = readers.unread_objects(spark, small, read_positions(spark, small), "object-table")
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    log_dedupe = r"Aggregate \[.*\boffset#"  # the stored positions have an aggregate of their own, on next_offset
    above, below = plan.split("Join", 1)
    assert re.search(log_dedupe, above) and not re.search(log_dedupe, below)
