"""Warehouse jobs over a raw data folder: conform, load, full runs and views.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame. Tables are built once per run under the session's
checkpoint folder and reused by later calls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.runlog import COUNTERS, fold_runs
from tidewater.plans import gold as g
from tidewater.plans import silver_specs as specs
from tidewater.plans import views
from tidewater.plans.runs import gold_run, silver_run
from tidewater.plans.silver import metrics_frame
from tidewater.plans.store import run_in_waves


# ------------------------------------------------------------------- silver
def conform_team(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Investment teams from the enterprise feed."""
    return silver_run(spark, raw_dir).table("investment_team")


def conform_portfolio_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funds, checked against loaded teams."""
    return silver_run(spark, raw_dir).table("portfolio_group")


def conform_portfolio(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Portfolios, checked against loaded funds."""
    return silver_run(spark, raw_dir).table("portfolio")


def conform_entity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Legal entities from the entity feed."""
    return silver_run(spark, raw_dir).table("entity")


def conform_asset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Assets with their latest valuation."""
    return silver_run(spark, raw_dir).table("asset")


def conform_market_security(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vendor market-data securities keyed by vendor id."""
    return silver_run(spark, raw_dir).table("ws_online_security")


def conform_pricing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily vendor prices, newest restatement per security and date."""
    return silver_run(spark, raw_dir).table("ws_online_pricing")


def conform_portfolio_entity_stake(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Portfolio-to-entity ownership stakes."""
    return silver_run(spark, raw_dir).table("portfolio_entity_ownership")


def conform_entity_asset_stake(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Entity-to-asset ownership stakes."""
    return silver_run(spark, raw_dir).table("entity_asset_ownership")


def conform_security(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Security master matched to market data and enriched with its identifiers."""
    return silver_run(spark, raw_dir).table("security")


def conform_transaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Position transactions, newest delivery per transaction id."""
    return silver_run(spark, raw_dir).table("position_transaction")


def run_all_silver(spark: SparkSession, raw_dir: str, only: str | None = None) -> DataFrame:
    """All conform steps in dependency order (or one feed group) with their load counts."""
    return metrics_frame(spark, silver_run(spark, raw_dir).run_all(only))


def quarantine_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantined rule failures per table, rule and status of a full load."""
    return views.quarantine_summary(silver_run(spark, raw_dir).quarantine())


# --------------------------------------------------------------------- gold
def _gold(step: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return gold_run(spark, raw_dir).table(step)
    job.__name__ = f"load_{step}"
    job.__doc__ = f"The gold table {g.GOLD_TABLES[step]} after a load from empty state."
    return job


load_team_dimension = _gold("investment_team_dimension")
load_portfolio_group_dimension = _gold("portfolio_group_dimension")
load_portfolio_dimension = _gold("portfolio_dimension")
load_entity_dimension = _gold("entity_dimension")
load_asset_dimension = _gold("asset_dimension")
load_security_dimension = _gold("security_dimension")
load_portfolio_entity_bridge = _gold("portfolio_entity_bridge")
load_entity_asset_bridge = _gold("entity_asset_bridge")
load_transaction_fact = _gold("position_transactions_fact")
load_position_fact = _gold("position_fact")
load_position_team_bridge = _gold("position_team_bridge")


def run_all_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All gold loads in dependency order with inserted, updated and unresolved counts."""
    rows = gold_run(spark, raw_dir).run_all()
    return spark.createDataFrame(
        [(r["target_table"], r["rows_inserted"], r["rows_updated"], r["rows_unresolved"])
         for r in rows],
        "target_table string, rows_inserted bigint, rows_updated bigint, rows_unresolved bigint")


REPORTED_SILVER = ["investment_team", "portfolio_group", "portfolio", "entity", "asset",
                   "security", "position_transaction"]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(tbl, cnt) per table, ordered by name, as one query."""
    parts = [df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("tbl"), "cnt")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("tbl")


def full_load_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    silver = silver_run(spark, raw_dir)
    silver.run_all()
    gold = gold_run(spark, raw_dir)
    gold.run_all()
    tables = {f"silver.{s}": silver.table(s) for s in REPORTED_SILVER}
    tables["silver.quarantine"] = silver.quarantine()
    tables.update({g.GOLD_TABLES[s]: gold.table(s) for s in g.GOLD_STEPS})
    return tables


def run_full_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw to silver to gold, then row counts of the nineteen reported tables."""
    return table_counts(full_load_tables(spark, raw_dir))


def full_load_run_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What a full load logged about its 22 steps: row counts and real times, one row per table.

    A step that was stopped or failed and then ran again shows its last run.
    """
    silver, gold = silver_run(spark, raw_dir), gold_run(spark, raw_dir)
    silver.run_all()
    gold.run_all()
    runs = fold_runs(silver.wh.run_events().unionByName(gold.wh.run_events()))
    columns = ["target_layer", "operation", "status", *COUNTERS, "start_time", "end_time"]
    return (runs.groupBy("target_table").agg(F.max_by(F.struct(*columns), "start_time").alias("_last"))
            .select("target_table", "_last.*"))


# -------------------------------------------------------------------- views
AS_OF = views.DEFAULT_AS_OF


def investment_hierarchy(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Team, fund and portfolio with current entity stakes."""
    gr = gold_run(spark, raw_dir)
    return views.investment_hierarchy(
        gr.table("investment_team_dimension"), gr.table("portfolio_group_dimension"),
        gr.table("portfolio_dimension"), gr.table("entity_dimension"),
        gr.table("portfolio_entity_bridge"), as_of)


def entity_asset_hierarchy(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Entities with their current asset stakes and valuations."""
    gr = gold_run(spark, raw_dir)
    return views.entity_asset_hierarchy(gr.table("entity_dimension"),
                                        gr.table("asset_dimension"),
                                        gr.table("entity_asset_bridge"), as_of)


def position_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily positions with all six dimensions."""
    gr = gold_run(spark, raw_dir)
    return views.position_detail(
        gr.table("position_fact"), gr.table("portfolio_dimension"),
        gr.table("portfolio_group_dimension"), gr.table("entity_dimension"),
        gr.table("security_dimension"), gr.table("asset_dimension"),
        gr.table("investment_team_dimension"))


def position_by_team(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weighted and total USD flow and position count per team name and date."""
    gr = gold_run(spark, raw_dir)
    return views.position_by_team(gr.table("position_fact"), gr.table("position_team_bridge"),
                                  gr.table("investment_team_dimension"))


def approx_positions_by_team(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact USD total and an approximate distinct position count per team name and date."""
    gr = gold_run(spark, raw_dir)
    return views.position_by_team(gr.table("position_fact"), gr.table("position_team_bridge"),
                                  gr.table("investment_team_dimension"), approximate=True)


def allocation_check(spark: SparkSession, raw_dir: str, as_of: str = AS_OF,
                     tolerance: float = 0.001) -> DataFrame:
    """Assets whose current entity stakes do not sum to one within the tolerance."""
    bridge = views.current_rows(gold_run(spark, raw_dir).table("entity_asset_bridge"), as_of)
    return (g.allocation_check(bridge, ["asset_key"], "ownership_pct", tolerance)
            .select("asset_key", F.col("weight_sum").cast("decimal(15,4)").alias("weight_sum"),
                    "stake_count"))


# ---------------------------------------------------------- raw-to-report slice
def lazy_silver(spark: SparkSession, raw_dir: str, now: str = "2026-01-01 00:00:00",
                match_securities: bool = True) -> dict:
    """Silver tables as one lazy plan each (no stored state).

    Without ``match_securities`` the security rows skip market-data matching,
    which fills identifiers and labels but never changes which securities load.
    """
    from tidewater.plans.silver import finalize, silver_rows, stage
    from tidewater.sources.raw import read_table
    built: dict[str, DataFrame] = {}

    def get(step: str) -> DataFrame:
        if step not in built:
            spec = specs.SPECS[step]()
            parents = {p.step: get(p.step) for p in spec.parents}
            staged = stage(spec, read_table(spark, raw_dir, spec.feed), parents, payload=False)
            if step == "security" and not match_securities:
                built[step] = finalize(spec, staged.filter(F.size("_failed") == 0), now)
            else:
                if step == "security":
                    parents["ws_online_security"] = get("ws_online_security")
                built[step] = silver_rows(spec, staged, parents, now)
        return built[step]
    return {"get": get}


def team_usd_flow_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """USD flow per team and day straight from the raw feeds, in one job.

    Transactions, securities, teams, funds, portfolios, entities and assets
    are conformed in the same plan; enterprise keys stand in for surrogate
    keys. A transaction counts when its portfolio, entity and security are
    loaded, the first two of which its own validation checks, and the security's
    team, entity and asset are loaded, as the gold loads require.
    """
    get = lazy_silver(spark, raw_dir, match_securities=False)["get"]
    teams = get("investment_team").select(
        F.col("investment_team_enterprise_key").alias("team_ek"), "investment_team_name")
    sec = (get("security")
           .join(teams.select("team_ek"), F.col("investment_team_enterprise_key") == F.col("team_ek"))
           .join(get("entity").select(F.col("entity_enterprise_key").alias("_e")),
                 F.col("entity_enterprise_key") == F.col("_e"))
           .join(get("asset").select(F.col("asset_enterprise_key").alias("_a")),
                 F.col("asset_enterprise_key") == F.col("_a"))
           .select(F.col("security_enterprise_key").alias("security_key"), "team_ek"))
    txn = (get("position_transaction")
           .withColumnsRenamed({"portfolio_enterprise_key": "portfolio_key", "entity_enterprise_key": "entity_key"})
           .join(sec, F.col("security_enterprise_key") == F.col("security_key")))
    positions = (txn.groupBy(*g.POSITION_GRAIN, "team_ek")
                 .agg(F.sum("transaction_amount_usd").cast("decimal(18,4)").alias("transaction_amount_usd"))
                 .withColumn("position_fact_key", g.position_key(*g.POSITION_GRAIN)))
    return (positions.join(teams, "team_ek")
            .groupBy("investment_team_name", "as_of_date")
            .agg(F.sum("transaction_amount_usd").cast("decimal(38,8)").alias("weighted_amount_usd"),
                 F.sum("transaction_amount_usd").cast("decimal(38,4)").alias("total_exposure_usd"),
                 F.count_distinct("position_fact_key").alias("position_count")))


# ------------------------------------------------------------ resumable load
class LoadInterrupted(RuntimeError):
    """Raised when a full load is stopped on purpose after a given step."""


def full_load_steps() -> list[tuple[str, str]]:
    """The 22 steps of a full load: 11 silver conform steps, then 11 gold loads."""
    return [("silver", s) for s in specs.SPECS] + [("gold", s) for s in g.GOLD_STEPS]


def run_full_load_steps(spark: SparkSession, raw_dir: str, label: str,
                        stop_after: int | None = None) -> dict[str, DataFrame]:
    """Run the full load under ``label``; completed steps are skipped on a rerun.

    Each step writes its table and then a completion marker, so a step that
    was stopped mid-write is redone. Steps run side by side where they don't
    depend on each other. ``stop_after`` stops after that many steps of this
    call (for restart drills).
    """
    from tidewater.plans.gold import GoldRun
    from tidewater.plans.silver import SilverRun
    silver = SilverRun(spark, raw_dir, label=f"{label}-silver")
    runs = {"silver": silver, "gold": GoldRun(silver, label=f"{label}-gold")}
    left = [(layer, step) for layer, step in full_load_steps() if runs[layer].wh.step_done(step) is None]
    depends = {**specs.DEPENDS, **g.DEPENDS}
    for layer, run in runs.items():
        run_in_waves([step for of, step in left[:stop_after] if of == layer], depends, run.ensure)
    if stop_after is not None and stop_after < len(left):
        raise LoadInterrupted("stopped before {} step {}".format(*left[stop_after]))
    gold = runs["gold"]
    tables = {f"silver.{s}": silver.table(s) for s in REPORTED_SILVER}
    tables["silver.quarantine"] = silver.quarantine()
    tables.update({g.GOLD_TABLES[s]: gold.table(s) for s in g.GOLD_STEPS})
    return tables


def resume_full_load(spark: SparkSession, raw_dir: str, stop_after: int = 11) -> DataFrame:
    """A full load stopped after ``stop_after`` steps, then restarted; its count report."""
    import uuid
    label = f"resume-{uuid.uuid4().hex[:8]}"
    try:
        run_full_load_steps(spark, raw_dir, label, stop_after)
    except LoadInterrupted:
        pass
    return table_counts(run_full_load_steps(spark, raw_dir, label))


# Independent SQL (DuckDB dialect) stating what two conform steps return, used to
# test them. The row hash is SHA-256 over length-prefixed values joined by '|',
# NULL as '~'.
CONFORM_TEAM_SQL = """
WITH c AS (
  SELECT CASE WHEN starts_with(trim(investment_team_id), 'ENT-IT-')
              THEN 'IT-' || substr(trim(investment_team_id), 8) END AS ek,
         trim(team_name) AS name, nullif(trim(team_short_name), '') AS short_name,
         CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END AS sd,
         CASE WHEN regexp_full_match(trim(stop_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(stop_date), '%Y-%m-%d')::DATE END AS ed,
         trim(investment_team_id) AS src, _record_id, _ingested_at
  FROM enterprise_raw WHERE _record_type = 'investment_team'),
d AS (
  SELECT *, row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) AS rn
  FROM c WHERE ek IS NOT NULL)
SELECT ek AS investment_team_enterprise_key, name AS investment_team_name,
       short_name AS investment_team_short_name, sd AS start_date, ed AS stop_date,
       src AS src_investment_team_id, 1 AS _source_system_id, _record_id AS _bronze_record_id,
       _ingested_at AS _source_modified_at, TIMESTAMP '2026-01-01 00:00:00' AS _conformed_at,
       sha256(concat_ws('|',
         coalesce(length(ek)::VARCHAR || ':' || ek, '~'),
         coalesce(length(name)::VARCHAR || ':' || name, '~'),
         coalesce(length(short_name)::VARCHAR || ':' || short_name, '~'),
         coalesce(length(sd::VARCHAR)::VARCHAR || ':' || sd::VARCHAR, '~'),
         coalesce(length(ed::VARCHAR)::VARCHAR || ':' || ed::VARCHAR, '~'))) AS _row_hash
FROM d
WHERE rn = 1 AND sd IS NOT NULL AND name IS NOT NULL AND name <> ''
"""

CONFORM_ENTITY_SQL = """
WITH c AS (
  SELECT CASE WHEN starts_with(trim(entity_id), 'SEM-E-')
              THEN 'E-' || substr(trim(entity_id), 7) END AS ek,
         trim(entity_name) AS name, nullif(trim(entity_short_name), '') AS short_name,
         nullif(trim(entity_legal_name), '') AS legal_name, upper(trim(entity_type)) AS etype,
         upper(trim(entity_status)) AS estatus, trim(incorporation_jurisdiction) AS juris,
         CASE WHEN regexp_full_match(trim(incorporation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(incorporation_date), '%Y-%m-%d')::DATE END AS inc,
         trim(entity_id) AS src, _record_id, _ingested_at
  FROM entity_raw WHERE _record_type = 'entity'),
d AS (
  SELECT *, row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) AS rn
  FROM c WHERE ek IS NOT NULL)
SELECT ek AS entity_enterprise_key, name AS entity_name, short_name AS entity_short_name,
       legal_name AS entity_legal_name, etype AS entity_type, estatus AS entity_status,
       juris AS incorporation_jurisdiction, inc AS incorporation_date, src AS src_entity_id,
       2 AS _source_system_id, _record_id AS _bronze_record_id,
       _ingested_at AS _source_modified_at, TIMESTAMP '2026-01-01 00:00:00' AS _conformed_at,
       sha256(concat_ws('|',
         coalesce(length(ek)::VARCHAR || ':' || ek, '~'),
         coalesce(length(name)::VARCHAR || ':' || name, '~'),
         coalesce(length(short_name)::VARCHAR || ':' || short_name, '~'),
         coalesce(length(legal_name)::VARCHAR || ':' || legal_name, '~'),
         coalesce(length(etype)::VARCHAR || ':' || etype, '~'),
         coalesce(length(estatus)::VARCHAR || ':' || estatus, '~'),
         coalesce(length(juris)::VARCHAR || ':' || juris, '~'),
         coalesce(length(inc::VARCHAR)::VARCHAR || ':' || inc::VARCHAR, '~'))) AS _row_hash
FROM d
WHERE rn = 1 AND name IS NOT NULL AND name <> ''
"""

CONFORM_MARKET_SECURITY_SQL = """
WITH c AS (
  SELECT nullif(trim(wso_security_id), '') AS k, upper(trim(security_type)) AS st,
         trim(security_name) AS nm, nullif(trim(bank_loan_id), '') AS loan,
         nullif(trim(cusip), '') AS cu, nullif(trim(isin), '') AS isn,
         nullif(trim(ticker), '') AS tk, trim(exchange) AS ex, upper(trim(currency)) AS ccy,
         upper(trim(wso_status)) AS status,
         CASE WHEN regexp_full_match(trim(last_updated),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(trim(last_updated), '%Y-%m-%d %H:%M:%S') END AS lu,
         _record_id, _ingested_at
  FROM market_raw WHERE _record_type = 'security'),
d AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY _ingested_at DESC, _record_id DESC) AS rn
  FROM c WHERE k IS NOT NULL)
SELECT k AS wso_security_id, st AS security_type, nm AS security_name, loan AS bank_loan_id,
       cu AS cusip, isn AS isin, tk AS ticker, ex AS exchange, ccy AS currency,
       status, lu AS last_updated, 6 AS _source_system_id, _record_id AS _bronze_record_id,
       _ingested_at AS _source_modified_at, TIMESTAMP '2026-01-01 00:00:00' AS _conformed_at,
       sha256(concat_ws('|',
         coalesce(length(k)::VARCHAR || ':' || k, '~'),
         coalesce(length(st)::VARCHAR || ':' || st, '~'),
         coalesce(length(nm)::VARCHAR || ':' || nm, '~'),
         coalesce(length(loan)::VARCHAR || ':' || loan, '~'),
         coalesce(length(cu)::VARCHAR || ':' || cu, '~'),
         coalesce(length(isn)::VARCHAR || ':' || isn, '~'),
         coalesce(length(tk)::VARCHAR || ':' || tk, '~'),
         coalesce(length(ex)::VARCHAR || ':' || ex, '~'),
         coalesce(length(ccy)::VARCHAR || ':' || ccy, '~'),
         coalesce(length(status)::VARCHAR || ':' || status, '~'),
         coalesce(length(strftime(lu, '%Y-%m-%d %H:%M:%S'))::VARCHAR || ':'
                  || strftime(lu, '%Y-%m-%d %H:%M:%S'), '~'))) AS _row_hash
FROM d
WHERE rn = 1 AND coalesce(length(cu), 0) <= 9 AND coalesce(length(isn), 0) <= 12
  AND coalesce(length(tk), 0) <= 20 AND coalesce(length(ccy), 0) <= 3
"""


def gold_unresolved_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver rows left out of gold because a parent key did not resolve, per missing parent."""
    return g.unresolved_rows(gold_run(spark, raw_dir))


def contract_gated_silver(spark: SparkSession, raw_dir: str,
                          now: str = "2025-12-31 12:00:00") -> DataFrame:
    """A silver run that skips feeds whose data-contract verdict is BLOCK.

    The contract check runs first; steps reading a blocked feed, and steps
    that need their tables, are not run. Returns the counts of the steps run.
    """
    from tidewater.plans import quality
    from tidewater.plans.silver import SilverRun
    check = quality.contract_check(spark, raw_dir, now)
    blocked = quality.blocked_feeds(check, spark, raw_dir)
    run = SilverRun(spark, raw_dir, label=f"gated-{'-'.join(sorted(blocked)) or 'open'}")
    return metrics_frame(spark, run.run_all(blocked_feeds=blocked))

# Loading from an empty dimension numbers the silver rows 1..n in key order.
LOAD_TEAM_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY investment_team_enterprise_key)::BIGINT AS investment_team_key,
       investment_team_enterprise_key, investment_team_name, investment_team_short_name,
       start_date, stop_date, _row_hash,
       TIMESTAMP '2026-01-01 00:00:00' AS created_date, 'loader' AS created_by,
       TIMESTAMP '2026-01-01 00:00:00' AS modified_date, 'loader' AS modified_by
FROM ({CONFORM_TEAM_SQL})
"""

LOAD_ENTITY_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY entity_enterprise_key)::BIGINT AS entity_key,
       entity_enterprise_key, entity_name, entity_short_name, entity_legal_name, entity_type,
       entity_status, incorporation_jurisdiction, incorporation_date, _row_hash,
       TIMESTAMP '2026-01-01 00:00:00' AS created_date, 'loader' AS created_by,
       TIMESTAMP '2026-01-01 00:00:00' AS modified_date, 'loader' AS modified_by
FROM ({CONFORM_ENTITY_SQL})
"""
