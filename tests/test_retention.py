import datetime
import os
from collections import Counter

import pytest

from tidewater.functions.hashing import row_hash
from tidewater.plans import retention
from tidewater.plans.retention import Maintenance, maintain, maintained_tables, policies_not_applied, retention_maintenance
from tidewater.plans.store import Warehouse
from tidewater.sources.raw import read_table

POLICY = "target_table string, policy_id long, archive_after_days int, purge_after_days int, is_active boolean"


def made_up_rows(spark):
    """Three rows a month over two years, one of them twice, and a row without a date."""
    days = [datetime.date(2024 + m // 12, m % 12 + 1, d) for m in range(24) for d in (1, 15, 15)]
    return spark.createDataFrame([(i, d) for i, d in enumerate(days)] + [(99, None)], "id long, as_of_date date")


def policies(spark, archive, purge):
    return spark.createDataFrame([("t", 1, 1, 1, True), ("t", 2, archive, purge, True), ("t", 3, 1, 1, False), ("other", 4, 1, 1, True)], POLICY)


def ids(df):
    return Counter(r.id for r in df.collect())


def test_rows_move_once_and_other_months_keep_their_files(spark):
    wh, rows = Warehouse.scratch(spark, "retention"), made_up_rows(spark)
    ages = {r.id: (datetime.date(2025, 12, 31) - r.as_of_date).days if r.as_of_date else 0 for r in rows.collect()}
    for archive, purge in ((500, 650), (500, 650), (300, 650), (300, None)):
        before = set(wh.read("t").inputFiles()) if wh.has_table("t") else set()
        held = ids(Maintenance(wh).live("t")) if before else Counter(list(ages))
        outcome, = maintain(wh, policies(spark, archive, purge), {"t": (rows, "as_of_date")}, "2025-12-31").collect()
        live, archived = ids(Maintenance(wh).live("t")), ids(Maintenance(wh).archive("t"))
        assert live == Counter(i for i, age in ages.items() if age <= archive)
        assert archived == Counter(i for i, age in ages.items() if archive < age <= 650)
        assert tuple(outcome) == ("t", 2, held.total(), live.total(), len([i for i in held if archive < ages[i] <= 650]), len([i for i in held if ages[i] > 650]))
        gone = before - set(wh.read("t").inputFiles())
        assert all("KEEP-2024" in f or "KEEP-2025-0" in f for f in gone)
        if live == held:
            assert not gone
    assert [r.target_table for r in policies_not_applied(policies(spark, 1, 1), {"t": None}).collect()] == ["other"]


def test_a_run_stopped_before_its_state_is_visible_loses_and_doubles_nothing(spark, monkeypatch):
    wh, rows = Warehouse.scratch(spark, "retention"), made_up_rows(spark)
    table, late = {"t": (rows, "as_of_date")}, policies(spark, 300, 650)
    maintain(wh, policies(spark, 500, 650), table, "2025-12-31")
    before = ids(Maintenance(wh).live("t")), ids(Maintenance(wh).archive("t"))

    def stopped(self, path, payload):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(Warehouse, "put_json", stopped)
        maintain(wh, late, table, "2025-12-31")
    again = Warehouse(spark, wh.root)
    assert (ids(Maintenance(again).live("t")), ids(Maintenance(again).archive("t"))) == before
    maintain(again, late, table, "2025-12-31")
    live, archived = ids(Maintenance(again).live("t")), ids(Maintenance(again).archive("t"))
    assert not live & archived and live + archived == before[0] + before[1] and live != before[0]


def test_all_tables_with_a_policy_are_maintained(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.001")
    tables = maintained_tables(spark, raw)
    in_force = {}
    for p in sorted(read_table(spark, raw, "retention_policies").collect(), key=lambda p: p.policy_id):
        if p.is_active and p.target_table in tables:
            in_force[p.target_table] = p
    want = set()
    for name, policy in in_force.items():
        df, dated_by = tables[name]
        labels = Counter()
        for value, in df.select(dated_by).collect():
            age = (datetime.date(2025, 12, 31) - (value.date() if isinstance(value, datetime.datetime) else value)).days
            labels["purge" if age > (policy.purge_after_days or 1e9) else "archive" if age > (policy.archive_after_days or 1e9) else "keep"] += 1
        want.add((name, policy.policy_id, labels.total(), labels["keep"], labels["archive"], labels["purge"]))
    assert set(map(tuple, retention_maintenance(spark, raw).collect())) == want and len(want) == len(in_force) > 5
    assert retention.retention_maintenance(spark, raw).count() == len(want)


def test_columns_that_follow_from_others_are_kept(spark):
    wh, rows = Warehouse.scratch(spark, "retention"), made_up_rows(spark).withColumn("digest", row_hash("id", "as_of_date"))
    maintain(wh, policies(spark, 500, 650), {"t": (rows, "as_of_date")}, "2025-12-31",
             {"t": {"digest": row_hash("id", "as_of_date")}})
    kept = Maintenance(wh).live("t").unionByName(Maintenance(wh).archive("t"))
    assert kept.columns == rows.columns and kept.count() > 0 and kept.exceptAll(rows).isEmpty()
