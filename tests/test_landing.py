"""The landed daily tables: every record in one table and day, and reruns that replace days."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyfold.plans import landing, purchases
from keyfold.session import workspace
from keyfold.sources.logs import LOG_SCHEMA

from tests import brute


def expected(path):
    reg = brute.registry(path)
    out = []
    for table in ("mixed_input", "object_updates", "purchase_events"):
        for r in brute.distinct(brute.load(path, table)):
            if table == "purchase_events":
                name = "purchases"
            elif table == "object_updates":
                name = "objects" if brute.frame_verdict(r["value"], reg, ("TestObject",))[0] in ("ok", "null_value") else "quarantine"
            else:
                status, kind, _ = brute.frame_verdict(r["value"], reg, None)
                name = {"Person": "persons", "Transaction": "transactions"}.get(kind if status == "ok" else None, "quarantine")
            out.append((name, r["timestamp"]))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_each_record_lands_once_in_its_day(spark, request, which):
    path = request.getfixturevalue(which)
    rows = expected(path)
    got = landing.land_daily_tables(spark, path).collect()
    assert {(r["table_name"], r["day"]): r["records"] for r in got} == Counter((t, s.date()) for t, s in rows)
    first = {}
    for t, s in rows:
        first[t, s.date()] = min(s, first.get((t, s.date()), s))
    assert {(r["table_name"], r["day"]): r["first_timestamp"].replace(tzinfo=None) for r in got} == {
        k: v.replace(tzinfo=None) for k, v in first.items()}


def test_a_rerun_replaces_its_days_only(spark, small):
    target = f"{workspace(spark, 'landing')}/tables"
    once = landing.land_daily_tables(spark, small, target).collect()
    assert sorted(once) == sorted(landing.land_daily_tables(spark, small, target).collect())
    rows = landing.landed_rows(spark, small)
    day = min(r["day"] for r in once)
    # The day comes again with its rejects repaired: nothing of it may stay in the quarantine.
    again = rows.where((F.col("day") == F.lit(day)) & (F.col("table_name") != "quarantine"))
    landing.land(again, target)
    left = landing.read_landed(spark, target, "quarantine", rows.schema)
    assert left.where(F.col("day") == F.lit(day)).count() == 0
    assert left.count() == sum(r["records"] for r in once if r["table_name"] == "quarantine" and r["day"] != day)
    assert landing.read_landed(spark, target, "persons", rows.schema).count() == sum(
        r["records"] for r in once if r["table_name"] == "persons")
    reject = left.first()
    assert reject["reason"] and (reject["raw_value"] is not None or reject["reason"] == "null_value")


def test_pairs_are_made_of_common_items_only(spark, monkeypatch):
    """Purchases made up for the test: three common items and one that a single user has."""
    folder = workspace(spark, "purchases")
    bought = [(f"u{i}", item) for i in range(40) for item in ("tea", "Tea", "", *(["rare"] if i == 7 else []))][:-1]
    rows = [(u.encode(), v.encode(), "purchase-events", 0, i, None) for i, (u, v) in enumerate(bought * 2)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{folder}/purchase_events.parquet")
    for heavy in (1_000, 2):
        monkeypatch.setattr(purchases, "HEAVY_BASKET", heavy)
        got = purchases.items_bought_together(spark, folder, percent=5).collect()
        assert sorted(map(tuple, got)) == [
            ("", "Tea", 39, 39, 40, 1.0), ("", "tea", 39, 39, 40, 1.0), ("Tea", "tea", 40, 40, 40, 1.0)]
