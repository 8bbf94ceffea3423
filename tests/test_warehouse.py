"""Properties of the whole warehouse on the smallest sample and on the odd tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import jobs, reports
from tidewater.plans import silver_specs as specs
from tidewater.plans.gold import GOLD_STEPS, GoldRun
from tidewater.plans.runs import silver_run
from tidewater.plans.silver import SilverRun

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def raw(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_rerun_changes_nothing(spark, raw):
    first = silver_run(spark, raw)
    second = SilverRun(spark, raw, previous=first, label="rerun-b")
    for step in specs.SPECS:
        m = second.metrics(step)
        assert m["rows_inserted"] == 0 and m["rows_updated"] == 0, step
        a, b = first.table(step), second.table(step)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, step
        qa, qb = first.quarantine_table(step), second.quarantine_table(step)
        assert qa.exceptAll(qb).count() == 0 and qb.exceptAll(qa).count() == 0, step


def test_each_kept_row_is_loaded_or_quarantined_never_both(spark, raw):
    run = silver_run(spark, raw)
    for step in specs.SPECS:
        m = run.metrics(step)
        assert m["rows_read"] == m["rows_inserted"] + m["records_quarantined"], step
        loaded = run.table(step).select(F.col("_bronze_record_id").alias("r"))
        failed = run.quarantine_table(step).select(F.col("source_record_id").alias("r"))
        assert loaded.join(failed, "r").count() == 0, step
        keys = specs.SPECS[step]().keys
        assert run.table(step).groupBy(*keys).count().filter("count > 1").count() == 0


def test_surrogate_keys_never_move(spark, raw):
    early = SilverRun(spark, raw, ingested_before="2024-09-01 00:00:00", label="sk-early")
    late = SilverRun(spark, raw, previous=early, label="sk-late")
    g1 = GoldRun(early, label="sk-gold-1")
    g2 = GoldRun(late, previous=g1, label="sk-gold-2")
    for step, ek, sk in [("investment_team_dimension", "investment_team_enterprise_key",
                          "investment_team_key"),
                         ("entity_dimension", "entity_enterprise_key", "entity_key"),
                         ("security_dimension", "security_enterprise_key", "security_key")]:
        before = g1.table(step).select(ek, F.col(sk).alias("before"))
        after = g2.table(step).select(ek, F.col(sk).alias("after"))
        assert before.join(after, ek).filter("before != after").count() == 0
        assert before.join(after, ek, "left_anti").count() == 0      # nothing deleted
        keys = sorted(r[0] for r in g2.table(step).select(sk).collect())
        assert keys == list(range(1, len(keys) + 1))                 # dense, unique


def test_raw_slice_equals_view_after_full_load(spark, raw):
    a = jobs.position_by_team(spark, raw)
    b = jobs.team_usd_flow_from_raw(spark, raw)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_usd_totals_reconcile(spark, raw):
    rec = reports.usd_reconciliation(spark, raw)
    assert rec.filter(~F.col("balanced")).count() == 0


def test_full_load_report_and_resume(spark, raw):
    full = {r.tbl: r.cnt for r in jobs.run_full_load(spark, raw).collect()}
    assert len(full) == 19
    stop_after = 3 if raw.endswith("odd") else 14
    resumed = {r.tbl: r.cnt for r in jobs.resume_full_load(spark, raw, stop_after).collect()}
    assert resumed == full


def test_quantiles_within_rank_error(spark, raw):
    q = {r.transaction_type: r for r in reports.transaction_amount_quantiles(spark, raw).collect()}
    txn = jobs.conform_transaction(spark, raw).filter(F.col("transaction_amount_usd").isNotNull())
    values = {}
    for r in txn.select("transaction_type", "transaction_amount_usd").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(values) == set(q)
    for typ, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[typ].n == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            got = getattr(q[typ], name)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (typ, name)


def test_approximate_position_counts(spark, raw):
    exact = {(r[0], r[1]): r[4] for r in jobs.position_by_team(spark, raw).collect()}
    approx = {(r[0], r[1]): r[3] for r in jobs.approx_positions_by_team(spark, raw).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_gold_loads_resolve_or_report(spark, raw):
    gold = jobs.run_all_gold(spark, raw).collect()
    assert [r.target_table for r in gold] == [f"gold.{s}" for s in GOLD_STEPS]
    counts = {r.tbl: r.cnt for r in jobs.run_full_load(spark, raw).collect()}
    for r in gold:
        assert r.rows_inserted == counts[r.target_table]


def test_unresolved_rows_match_load_counts(spark, raw):
    counts = {}
    for r in jobs.gold_unresolved_rows(spark, raw).groupBy("target_table") \
            .agg(F.countDistinct("record_key")).collect():
        counts[r[0]] = r[1]
    for r in jobs.run_all_gold(spark, raw).collect():
        assert counts.get(r.target_table, 0) == r.rows_unresolved, r.target_table


def test_full_load_logs_its_steps(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.001")
    log = {r.target_table: r for r in jobs.full_load_run_log(spark, raw).collect()}
    silver = {r.target_table: r for r in jobs.run_all_silver(spark, raw).collect()}
    assert len(log) == 22 and {r.status for r in log.values()} == {"SUCCESS"}
    for name, r in silver.items():
        assert (log[name].rows_read, log[name].rows_inserted, log[name].rows_quarantined) == (
            r.rows_read, r.rows_inserted, r.rule_failures)
    for name in ("portfolio_dimension", "security_dimension", "position_transactions_fact"):
        source = {"position_transactions_fact": "position_transaction"}.get(name, name.removesuffix("_dimension"))
        assert log[f"gold.{name}"].rows_read == silver[f"silver.{source}"].rows_inserted
        assert log[f"gold.{name}"].start_time >= log[f"silver.{source}"].end_time
    assert log["gold.position_team_bridge"].start_time >= log["gold.position_fact"].end_time
