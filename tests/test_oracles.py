import os

import pytest

from tests.oracle import compare, duck
from tidewater.plans import audit, catalog, jobs, lineage, reports

CASES = [
    ("run_log", audit.run_log, audit.RUN_LOG_SQL),
    ("recent_runs", audit.recent_runs, audit.RECENT_RUNS_SQL),
    ("stale_runs", audit.stale_runs, audit.STALE_RUNS_SQL),
    ("run_duration_stats", audit.run_duration_stats, audit.RUN_DURATION_STATS_SQL),
    ("resolve_key_names", catalog.resolve_key_names, catalog.RESOLVE_KEY_NAMES_SQL),
    ("feeds_for_sources", catalog.feeds_for_sources, catalog.FEEDS_FOR_SOURCES_SQL),
    ("rules_for_tables", catalog.rules_for_tables, catalog.RULES_FOR_TABLES_SQL),
    ("active_contracts", catalog.active_contracts, catalog.ACTIVE_CONTRACTS_SQL),
    ("key_paths", catalog.key_paths, catalog.KEY_PATHS_SQL),
    ("crosswalk_translate", catalog.crosswalk_translate, catalog.CROSSWALK_TRANSLATE_SQL),
    ("late_transaction_report", reports.late_transaction_report,
     reports.LATE_TRANSACTION_REPORT_SQL),
    ("retention_classify", reports.retention_classify, reports.RETENTION_CLASSIFY_SQL),
    ("conform_team", jobs.conform_team, jobs.CONFORM_TEAM_SQL),
    ("conform_entity", jobs.conform_entity, jobs.CONFORM_ENTITY_SQL),
    ("conform_market_security", jobs.conform_market_security, jobs.CONFORM_MARKET_SECURITY_SQL),
    ("identifier_ambiguity", reports.identifier_ambiguity, reports.IDENTIFIER_AMBIGUITY_SQL),
    ("cast_profile", reports.cast_profile, reports.CAST_PROFILE_SQL),
    ("ownership_sum_check", reports.ownership_sum_check, reports.OWNERSHIP_SUM_CHECK_SQL),
    ("ownership_as_of", reports.ownership_as_of, reports.OWNERSHIP_AS_OF_SQL),
    ("quarantine_summary", jobs.quarantine_summary, reports.QUARANTINE_SUMMARY_SQL),
    ("run_all_silver", jobs.run_all_silver, reports.RUN_ALL_SILVER_SQL),
    ("run_full_load", jobs.run_full_load, reports.RUN_FULL_LOAD_SQL),
    ("position_by_team", jobs.position_by_team, reports.POSITION_BY_TEAM_SQL),
    ("usd_reconciliation", reports.usd_reconciliation, reports.USD_RECONCILIATION_SQL),
    ("running_position_balance", reports.running_position_balance,
     reports.RUNNING_POSITION_BALANCE_SQL),
    ("investment_hierarchy", jobs.investment_hierarchy, reports.INVESTMENT_HIERARCHY_SQL),
    ("entity_asset_hierarchy", jobs.entity_asset_hierarchy,
     reports.ENTITY_ASSET_HIERARCHY_SQL),
    ("position_detail", jobs.position_detail, reports.POSITION_DETAIL_SQL),
    ("load_position_fact", jobs.load_position_fact, reports.LOAD_POSITION_FACT_SQL),
    ("team_usd_flow_from_raw", jobs.team_usd_flow_from_raw, reports.POSITION_BY_TEAM_SQL),
    ("look_through_asset_exposure", reports.look_through_asset_exposure,
     reports.LOOK_THROUGH_ASSET_EXPOSURE_SQL),
    ("load_team_dimension", jobs.load_team_dimension, jobs.LOAD_TEAM_DIMENSION_SQL),
    ("load_entity_dimension", jobs.load_entity_dimension, jobs.LOAD_ENTITY_DIMENSION_SQL),
    ("latest_market_price", reports.latest_market_price, reports.LATEST_MARKET_PRICE_SQL),
    ("monthly_portfolio_flows", reports.monthly_portfolio_flows,
     reports.MONTHLY_PORTFOLIO_FLOWS_SQL),
    ("committed_capital_by_team", reports.committed_capital_by_team,
     reports.COMMITTED_CAPITAL_BY_TEAM_SQL),
    ("failed_load_impact", lineage.failed_load_impact, lineage.FAILED_LOAD_IMPACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_independent_sql(spark, data_dir, scale, name, job, sql):
    sf_dir = os.path.join(data_dir, scale)
    compare(job(spark, sf_dir), duck(sf_dir), sql)
