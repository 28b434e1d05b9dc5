"""Queries whose result plain SQL can state, checked against DuckDB over the same files."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from keyfold.plans import log_health, object_log, object_table, producer_runs, producers, purchases, readers, timeline

TABLES = ["object_updates", "mixed_input", "purchase_events", "schema_registry", "consumer_offsets"]

CASES = {
    "offset_integrity": (log_health.offset_integrity, log_health.OFFSET_INTEGRITY_SQL),
    "dedupe_log_copies": (log_health.dedupe_log_copies, log_health.LOG_COPIES_SQL),
    "partition_skew": (log_health.partition_skew, log_health.PARTITION_SKEW_SQL),
    "hot_keys_topk": (log_health.hot_keys_topk, log_health.TOP_KEYS_SQL),
    "schema_usage": (log_health.schema_usage, log_health.SCHEMA_USAGE_SQL),
    "hourly_volume": (log_health.hourly_volume, log_health.HOURLY_VOLUME_SQL),
    "router_backlog_by_hour": (log_health.router_backlog_by_hour, log_health.ROUTER_BACKLOG_SQL),
    "key_collisions": (log_health.key_collisions, log_health.KEY_COLLISIONS_SQL),
    "consumer_lag": (readers.consumer_lag, readers.CONSUMER_LAG_SQL),
    "read_incremental": (readers.read_incremental, readers.UNREAD_OBJECTS_SQL),
    "replay_log": (readers.replay_log, readers.EARLIEST_POSITIONS_SQL),
    "refresh_table": (object_table.refresh_table, object_table.LOG_END_POSITIONS_SQL),
    "purchase_counts": (purchases.purchase_counts, purchases.PURCHASES_PER_USER_ITEM_SQL),
    "items_bought_together": (purchases.items_bought_together, purchases.ITEM_PAIRS_SQL),
    "producer_runs": (producer_runs.producer_runs, producer_runs.PRODUCER_RUNS_SQL),
    "compact_log": (object_log.compact_log, object_log.COMPACTED_LOG_SQL),
    "append_log": (producers.append_log, producers.APPENDED_PURCHASES_SQL),
    "replay_timeline": (timeline.replay_timeline, timeline.TIMELINE_SQL),
}


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(path: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_expected_sql(spark, request, name, which):
    path = request.getfixturevalue(which)
    fn, sql = CASES[name]
    got = Counter(tuple(_norm(v) for v in row) for row in fn(spark, path).collect())
    want = Counter(_duck(path, sql))
    assert got == want
