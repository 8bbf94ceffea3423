import datetime
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.operators.dedup import dedup_latest, latest_where_repeated
from tidewater.operators.keys import number_new_keys
from tidewater.operators.match import cascade_match, cascade_match_strict
from tidewater.operators.merge import merge_on_hash
from tidewater.operators.rules import Rule, failed_rules
from tidewater.operators.runlog import close_stale_runs, fold_runs, with_duration
from tidewater.plans.store import Warehouse
from tidewater.sources.raw import SCHEMAS

T = datetime.datetime


def test_dedup_latest_keeps_newest_and_all_null_keys(spark):
    df = spark.createDataFrame([
        ("k1", T(2025, 1, 1), "r1", "old"), ("k1", T(2025, 1, 2), "r2", "new"),
        ("k2", T(2025, 1, 1), "r3", "tie-low"), ("k2", T(2025, 1, 1), "r4", "tie-high"),
        (None, T(2025, 1, 1), "r5", "n1"), (None, T(2025, 1, 1), "r6", "n2")],
        "k string, _ingested_at timestamp_ntz, _record_id string, v string")
    out = {(r.k, r.v) for r in dedup_latest(df, ["k"]).collect()}
    assert out == {("k1", "new"), ("k2", "tie-high"), (None, "n1"), (None, "n2")}


def test_only_rows_of_repeated_keys_are_grouped(spark):
    day = T(2025, 1, 1)
    once = [(f"k{i}", i % 3, day, f"r{i}", "once") for i in range(50)]
    again = [("k1", 7, day, "a1", "old"), ("k1", 7, T(2025, 1, 2), "a0", "new"), ("k2", 7, day, "a2", "low"), ("k2", 7, day, "a3", "high")]
    no_key = [(None, 1, day, "n1", "none"), (None, 1, day, "n2", "none"), ("k1", None, day, "n3", "none"), ("k1", None, day, "n4", "none")]
    schema = "k string, n int, _ingested_at timestamp_ntz, _record_id string, v string"
    df = spark.createDataFrame(once + again + no_key, schema)
    latest, cached = latest_where_repeated(df, ["k", "n"])
    expected = sorted(map(str, dedup_latest(df, ["k", "n"]).collect()))
    assert sorted(map(str, latest.collect())) == expected and len(expected) == 56
    assert cached[-1].count() == 2                          # the other 54 rows were not shuffled
    spark.conf.set("tidewater.broadcast.maxBytes", "1")     # too many repeated keys to broadcast
    try:
        assert sorted(map(str, latest_where_repeated(df, ["k", "n"])[0].collect())) == expected
    finally:
        spark.conf.unset("tidewater.broadcast.maxBytes")
    assert latest_where_repeated(spark.createDataFrame(once, schema), ["k", "n"])[1] == []


def test_rules_count_null_as_failure_and_respect_guards(spark):
    df = spark.createDataFrame([(None, 1), ("a", None), ("a", 5)], "k string, n int")
    rules = [Rule("POSITIVE", F.col("n") <= 0, "n must be positive", F.col("k").isNotNull()),
             Rule("HAS_K", F.col("k").isNull(), "k missing")]
    got = [r[0] for r in df.select(failed_rules(rules)).collect()]
    assert got == [["HAS_K"], ["POSITIVE"], []]


def test_merge_on_hash_actions(spark):
    target = spark.createDataFrame([("a", "h1", 1), ("b", "h2", 1), ("c", "h3", 1)],
                                   "k string, _row_hash string, v int")
    source = spark.createDataFrame([("a", "h1", 2), ("b", "hX", 2), ("d", "h4", 2)],
                                   "k string, _row_hash string, v int")
    out = {r.k: (r.v, r._action) for r in merge_on_hash(target, source, ["k"]).collect()}
    assert out == {"a": (1, "UNCHANGED"), "b": (2, "UPDATE"), "c": (1, "KEEP"), "d": (2, "INSERT")}


def test_new_keys_are_dense_in_key_order(spark):
    keys = [f"E-{i:05d}" for i in random.Random(7).sample(range(10000), 500)]
    df = spark.createDataFrame([(k,) for k in keys], "ek string")
    wh = Warehouse.scratch(spark, "keys")
    out = number_new_keys(df, "ek", "sk", 41, lambda d, n: wh.write(d, n), 4)
    got = sorted((r.ek, r.sk) for r in out.collect())
    assert got == [(k, 42 + i) for i, k in enumerate(sorted(keys))]


def _markets(spark):
    # Made-up market records for the test.
    return spark.createDataFrame([
        ("W1", "L1", "C1", "I1", "T1", "EQUITY"), ("W2", None, "C2", None, "T2", "EQUITY"),
        ("W3", None, "C2", None, None, "EQUITY"), ("W4", None, None, "I4", "T4", "WARRANT"),
        ("W5", None, None, None, "T5", "EQUITY"), ("W6", None, None, "I1", None, "EQUITY")],
        "wso_security_id string, bank_loan_id string, cusip string, isin string, ticker string, "
        "security_type string")


def test_cascade_match_tiers(spark):
    secs = spark.createDataFrame([
        ("S1", "L1", None, None, None, "EQUITY"),     # loan id
        ("S2", None, "C2", "I4", None, "EQUITY"),     # ambiguous CUSIP, no fall-through to ISIN
        ("S3", None, None, "I4", None, "EQUITY"),     # ISIN
        ("S4", None, None, None, "T5", "EQUITY"),     # ticker and type
        ("S5", None, None, None, "T5", "OPTION"),     # ticker with another type
        ("S6", None, None, None, None, None)],
        "key string, bank_loan_id string, cusip string, isin string, ticker string, security_type string")
    out = {r.key: (r._wso_match_status, r._wso_match_key, r._wso_match_confidence,
                   r._match.id if r._match else None)
           for r in cascade_match(secs, _markets(spark)).collect()}
    assert out == {"S1": ("MATCHED", "BANK_LOAN_ID", "HIGH", "W1"),
                   "S2": ("AMBIGUOUS", "CUSIP_AMBIGUOUS", "LOW", "W2"),
                   "S3": ("MATCHED", "ISIN", "HIGH", "W4"),
                   "S4": ("MATCHED", "TICKER_TYPE", "MEDIUM", "W5"),
                   "S5": ("UNMATCHED", None, None, None),
                   "S6": ("UNMATCHED", None, None, None)}


def test_strict_match_counts_distinct_candidates_exactly(spark):
    market = _markets(spark)
    rnd = random.Random(3)
    vals = {"bank_loan_id": ["L1", None], "cusip": ["C1", "C2", None], "isin": ["I1", "I4", None],
            "ticker": ["T1", "T2", "T4", "T5", None], "security_type": ["EQUITY", "WARRANT"]}
    secs = [(f"S{i}",) + tuple(rnd.choice(vals[c]) for c in
                               ["bank_loan_id", "cusip", "isin", "ticker", "security_type"])
            for i in range(60)]
    sdf = spark.createDataFrame(secs, "key string, bank_loan_id string, cusip string, isin string, "
                                      "ticker string, security_type string")
    got = {r.key: r for r in cascade_match_strict(sdf, market, "key").collect()}
    mrows = market.collect()
    assert len(got) == len(secs)
    for key, loan, cusip, isin, ticker, typ in secs:
        tiers = [("BANK_LOAN_ID", lambda m: loan is not None and m.bank_loan_id == loan),
                 ("CUSIP", lambda m: cusip is not None and m.cusip == cusip),
                 ("ISIN", lambda m: isin is not None and m.isin == isin),
                 ("TICKER_TYPE", lambda m: ticker is not None and m.ticker == ticker and m.security_type == typ)]
        hits = [(label, m) for label, same in tiers for m in mrows if same(m)]
        found = {m.wso_security_id: m for _, m in hits}
        row, own = got[key], (loan, cusip, isin, ticker)
        assert row.candidate_count == len(found), key
        assert row._wso_match_status == ("UNMATCHED", "MATCHED", "AMBIGUOUS")[min(len(found), 2)]
        assert row._wso_match_key == (hits[0][0] if hits else None)
        assert row._wso_match_confidence == ("EXACT" if len(found) == 1 else None)
        if len(found) == 1:
            (m,) = found.values()
            own = tuple(b if b is not None else a for a, b in zip(own, (m.bank_loan_id, m.cusip, m.isin, m.ticker)))
        assert (row.bank_loan_id, row.cusip, row.isin, row.ticker, row.security_type) == (*own, typ)


def _events(spark):
    # Made-up load-step events: a finished run with two FINISH events, an open
    # run, a run whose FINISH came first, a run without START.
    rows = [(1, "r1", "START", T(2025, 1, 1, 0, 0, 0, 900000), "FINISH_LATER"),
            (2, "r1", "FINISH", T(2025, 1, 1, 0, 0, 5), "SUCCESS"),
            (3, "r1", "FINISH", T(2025, 1, 1, 0, 0, 7), "FAILED"),
            (4, "r2", "START", T(2025, 12, 31, 23, 0, 0), "RUNNING"),
            (6, "r3", "FINISH", T(2025, 1, 2, 0, 0, 9), "SUCCESS"),
            (5, "r3", "START", T(2025, 1, 2, 0, 0, 1), "RUNNING"),
            (7, "r4", "FINISH", T(2025, 1, 3), "SUCCESS"),
            (8, "r5", "START", T(2025, 6, 1), "RUNNING")]
    data = [(eid, run, et, ts, "P", "SILVER", "silver.x", "MERGE",
             "RUNNING" if et == "START" else st, None if et == "START" else eid * 10,
             None, None, None, None, None, "tester") for eid, run, et, ts, st in rows]
    return spark.createDataFrame(data, SCHEMAS["run_events"])


def test_fold_runs_and_durations(spark):
    runs = {r.run_id: r for r in with_duration(fold_runs(_events(spark)),
                                               "2026-01-01 00:00:00").collect()}
    assert set(runs) == {"r1", "r2", "r3", "r5"}
    assert runs["r1"].status == "FAILED" and runs["r1"].rows_read == 30
    assert runs["r1"].duration_seconds == 7          # second boundaries crossed
    assert runs["r2"].status == "RUNNING" and runs["r2"].end_time is None
    assert runs["r2"].duration_seconds == 3600
    assert runs["r3"].duration_seconds == 8


def test_stale_runs_are_closed_once(spark):
    now = "2026-01-01 00:00:00"
    once = close_stale_runs(fold_runs(_events(spark)), now, 120)
    twice = close_stale_runs(once, now, 120)
    a = {r.run_id: (r.status, r.error_message) for r in once.collect()}
    assert a["r5"][0] == "FAILED" and "120 minutes" in a["r5"][1]
    assert a["r2"][0] == "RUNNING"                   # only 60 minutes old
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_parent_key_joins(spark):
    from tidewater.operators.joins import fk_orphans, fk_valid
    child = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, p string")
    parent = spark.createDataFrame([("a",), ("a",)], "k string")
    assert [r.id for r in fk_valid(child, [("p", parent, "k")]).collect()] == [1]
    assert sorted(r.id for r in fk_orphans(child, parent, "p", "k").collect()) == [2, 3]


def test_merge_into_large_equals_plain_merge(spark):
    from tidewater.operators.merge import merge_into_large
    target = spark.createDataFrame([(f"k{i}", f"h{i}", i) for i in range(50)],
                                   "k string, _row_hash string, v int")
    source = spark.createDataFrame([("k1", "h1", 100), ("k2", "changed", 200), ("new", "hn", 300)],
                                   "k string, _row_hash string, v int")
    plain = merge_on_hash(target, source, ["k"])
    split = merge_into_large(target, source, ["k"],
                             lambda t, s: merge_on_hash(t, s, ["k"]), source.count())
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))
    import contextlib
    import io
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        split.explain()
    assert "BroadcastHashJoin" in plan.getvalue()
