import datetime

from pyspark.sql import functions as F

from tidewater.plans import catalog
from tidewater.plans.silver import SilverRun


def test_delete_and_lookups(spark):
    # Made-up catalog rows for the test.
    steps = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")],
                                  "pipeline_id bigint, step_sequence int, step_name string")
    gone = spark.createDataFrame([(1, 2), (9, 9)], "pipeline_id bigint, step_sequence int")
    left = catalog.catalog_delete(steps, gone, ["pipeline_id", "step_sequence"])
    assert sorted(r.step_name for r in left.collect()) == ["a", "c"]

    consumers = spark.createDataFrame(
        [("dash", '["gold.position_fact","gold.asset_dimension"]', "P2", True),
         ("risk", '["gold.position_fact_archive"]', "P0", True),
         ("old", '["gold.position_fact"]', "P1", False)],
        "consumer_name string, consuming_tables string, criticality string, is_active boolean")
    req = spark.createDataFrame([("gold.position_fact",)], "table_name string")
    assert [r.consumer_name for r in catalog.consumers_reading(consumers, req).collect()] == ["dash"]
    got = catalog.consumers_reading(consumers, req, include_inactive=True).collect()
    assert [r.consumer_name for r in got] == ["dash", "old"]       # P2 sorts before P1 as text

    policies = spark.createDataFrame(
        [("txn_raw", "BRONZE", 365, True), ("txn_raw", "SILVER", None, True),
         ("asset_raw", "BRONZE", 30, False)],
        "target_table string, layer string, archive_after_days int, is_active boolean")
    asks = spark.createDataFrame([("txn_raw", "BRONZE"), ("asset_raw", "BRONZE")],
                                 "target_table string, layer string")
    assert [r.archive_after_days for r in catalog.active_policies(policies, asks).collect()] == [365]

    filters = spark.createDataFrame([(1, "GROUP", "Credit")],
                                    "filter_id bigint, filter_type string, filter_value string")
    decisions = spark.createDataFrame(
        [(1, "enabled", "disabled", datetime.datetime(2025, 1, 1)),
         (7, "enabled", "disabled", datetime.datetime(2025, 1, 2))],
        "filter_id bigint, before_state string, after_state string, decided_at timestamp_ntz")
    log = catalog.log_filter_decisions(None, decisions, filters, ["filter_id"])
    assert [r.filter_id for r in log.collect()] == [1]
    log = catalog.log_filter_decisions(log, decisions, filters, ["filter_id"])
    assert log.count() == 2


def test_upsert_and_deactivate(spark, data_dir):
    rules = catalog.read_table(spark, f"{data_dir}/odd", "quality_rules")
    from tidewater.plans.store import Warehouse
    wh = Warehouse.scratch(spark, "upsert")
    changes = rules.limit(2).select("rule_code", "rule_name", "target_table", "rule_expression",
                                    "rule_type", "layer", F.lit("EXPECT").alias("severity"),
                                    F.lit("ops").alias("owner")) \
        .unionByName(rules.limit(1).select(F.concat("rule_code", F.lit("_NEW")).alias("rule_code"),
                                           "rule_name", "target_table", "rule_expression",
                                           "rule_type", "layer", "severity", "owner"))
    out, rejects = catalog.catalog_upsert(rules, changes, ["rule_code"], "rule_id",
                                          {"target_column": None, "is_active": True},
                                          "2026-01-01 00:00:00", lambda d, n: wh.write(d, n))
    before = {r.rule_code: r for r in rules.collect()}
    after = {r.rule_code: r for r in out.collect()}
    assert len(after) == len(before) + 1 and rejects.count() == 0
    new = [r for c, r in after.items() if c.endswith("_NEW")][0]
    assert new.rule_id == max(r.rule_id for r in before.values()) + 1 and new.is_active
    for c in [r.rule_code for r in changes.collect() if not r.rule_code.endswith("_NEW")]:
        assert after[c].rule_id == before[c].rule_id and after[c].owner == "ops"
        assert after[c].target_column is None and after[c].created_at == before[c].created_at

    registry = catalog.read_table(spark, f"{data_dir}/odd", "key_registry")
    req = registry.limit(1).select("source_system_id", "key_name")
    out = catalog.catalog_deactivate(registry, req, ["source_system_id", "key_name"],
                                     "2026-01-01 00:00:00")
    assert out.count() == registry.count()
    hit = req.first()
    for r in out.collect():
        if (r.source_system_id, r.key_name) == (hit[0], hit[1]):
            assert r.is_active is False


def test_blocked_feed_skips_its_steps_and_dependents(spark, data_dir):
    run = SilverRun(spark, f"{data_dir}/sf0.001", label="blocked")
    done = [m["target_table"] for m in run.run_all(blocked_feeds={"enterprise_raw"})]
    assert "silver.investment_team" not in done and "silver.portfolio" not in done
    assert "silver.portfolio_entity_ownership" not in done          # needs portfolios
    assert "silver.position_transaction" not in done                # needs portfolios
    assert "silver.entity" in done and "silver.security" in done


def test_changes_that_name_their_parents(spark):
    # Made-up catalog rows for the test.
    from tidewater.plans.store import Warehouse
    wh = Warehouse.scratch(spark, "changes")
    pipelines = spark.createDataFrame([(1, "A", True), (2, "A", True), (3, "B", False), (4, "C", True), (5, None, True)],
                                      "pipeline_id bigint, pipeline_code string, is_active boolean")
    contracts = spark.createDataFrame(
        [(7, 1, 1, "ACTIVE", "x"), (8, 1, 1, "DRAFT", "y"), (9, 4, 1, "ACTIVE", "z")],
        "contract_id bigint, pipeline_id bigint, contract_version int, contract_status string, owner string") \
        .withColumns({c: F.lit("2025-01-01").cast("timestamp_ntz") for c in ("created_at", "updated_at")})
    changes = spark.createDataFrame(
        [(1, "A", 1, "old"), (2, "A", 1, "new"), (3, "B", 1, "b"), (4, "C", 2, "c"), (5, None, 1, "n"), (6, "a", 1, "case")],
        "change_id bigint, pipeline_code string, contract_version int, owner string")
    table, outcomes = catalog.upsert_contracts(contracts, pipelines, changes, "2026-01-01 00:00:00",
                                               lambda df, name: wh.write(df, name))
    assert sorted((r.change_id, r.outcome, r.missing_parent) for r in outcomes.collect()) == [
        (1, "SUPERSEDED", []), (2, "UPDATED", []), (3, "REJECTED", ["B"]), (4, "INSERTED", []),
        (5, "REJECTED", [""]), (6, "REJECTED", ["a"])]
    assert sorted((r.contract_id, r.pipeline_id, r.contract_version, r.contract_status, r.owner) for r in table.collect()) == [
        (7, 1, 1, "DRAFT", "new"), (8, 1, 1, "DRAFT", "new"), (9, 4, 1, "ACTIVE", "z"), (10, 4, 2, "DRAFT", "c")]
