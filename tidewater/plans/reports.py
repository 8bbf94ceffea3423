"""Analytic reports over the raw feeds and the silver and gold tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.clean import blank_to_null, strict_date, strict_decimal
from tidewater.functions.hashing import row_hash
from tidewater.operators import match
from tidewater.operators.periods import periods_above
from tidewater.plans import silver_specs as specs
from tidewater.plans import views
from tidewater.plans.retention import retention_label
from tidewater.plans.runs import gold_run, silver_run
from tidewater.plans.jobs import CONFORM_MARKET_SECURITY_SQL
from tidewater.plans.silver import clean
from tidewater.sources.raw import RAW_FEEDS, read_table

AS_OF = views.DEFAULT_AS_OF


def _unpivot_counts(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One aggregation pass over ``df`` and one row per (column, check)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("kind"),
                     F.col(f"_c{i}").alias("hits")) for i, (col, kind, _) in enumerate(checks)]
    return (wide.select("_rows", F.explode(F.array(*rows)).alias("_r"))
            .select(F.lit(table).alias("table_name"), "_r.column_name", "_r.kind", "_r.hits",
                    "_rows"))


# ------------------------------------------------------------------ raw feeds
CAST_PROFILE = {
    "txn_raw": [("as_of_date", "date"), ("order_date", "date"), ("amount_portfolio", "decimal"),
                ("amount_local", "decimal"), ("amount_usd", "decimal"), ("fx_rate", "decimal")],
    "asset_raw": [("acquisition_date", "date"), ("last_valuation_date", "date"),
                  ("last_valuation_amount", "decimal")],
    "market_raw": [("price_date", "date"), ("price_close", "decimal")],
}


def cast_profile(spark: SparkSession, raw_dir: str, columns=None) -> DataFrame:
    """Valid and invalid counts of text columns as yyyy-MM-dd dates or decimal(18,4)."""
    parts = []
    for table, cols in (columns or CAST_PROFILE).items():
        checks = [(c, "date" if t == "date" else "decimal(18,4)",
                   (strict_date(c) if t == "date" else strict_decimal(c, 18, 4)).isNotNull())
                  for c, t in cols]
        parts.append(_unpivot_counts(read_table(spark, raw_dir, table), table, checks))
    return (reduce(DataFrame.unionByName, parts)
            .select("table_name", "column_name", F.col("kind").alias("target_type"),
                    F.col("hits").alias("valid_count"),
                    (F.col("_rows") - F.col("hits")).alias("invalid_count")))


RAW_REQUIRED = {
    "enterprise_raw": ["_record_type"], "entity_raw": ["_record_type"],
    "market_raw": ["_record_type"], "asset_raw": ["asset_id"], "security_raw": ["security_id"],
    "txn_raw": ["transaction_id"],
}
RAW_MAX_LENGTH = {
    "enterprise_raw": {"vintage_year": 10, "committed_capital_ccy": 10},
    "entity_raw": {"ownership_pct": 20},
    "asset_raw": {"last_valuation_currency": 10},
    "security_raw": {"cusip": 20, "isin": 20, "ticker": 20},
    "market_raw": {"cusip": 20, "isin": 20, "ticker": 20, "currency": 10},
}


def constraint_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows violating the raw tables' NOT NULL, UNIQUE and maximum-length constraints."""
    parts = []
    for table in RAW_FEEDS:
        df = read_table(spark, raw_dir, table)
        checks = [(c, "NOT_NULL", F.col(c).isNull())
                  for c in ["_record_id", "_batch_id", "_ingested_at"] + RAW_REQUIRED[table]]
        checks += [(c, f"MAX_LENGTH:{n}", F.length(c) > n)
                   for c, n in RAW_MAX_LENGTH.get(table, {}).items()]
        parts.append(_unpivot_counts(df, table, checks).select(
            "table_name", "column_name", "kind", "hits"))
        dupes = (df.filter(F.col("_record_id").isNotNull()).groupBy("_record_id")
                 .agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                 .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("hits"))
                 .select(F.lit(table).alias("table_name"), F.lit("_record_id").alias("column_name"),
                         F.lit("UNIQUE").alias("kind"), "hits"))
        parts.append(dupes)
    out = reduce(DataFrame.unionByName, parts)
    kind = F.split("kind", ":")
    return out.select("table_name", "column_name", kind[0].alias("constraint_kind"),
                      F.when(F.size(kind) > 1, kind[1].cast("int")).alias("max_length"),
                      F.col("hits").cast("bigint").alias("violations"))


def late_transaction_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How late transactions land after their business date, per business month."""
    txn = read_table(spark, raw_dir, "txn_raw")
    d = strict_date("as_of_date")
    lag = F.datediff(F.to_date("_ingested_at"), F.col("_d"))
    return (txn.select(d.alias("_d"), "_ingested_at").filter(F.col("_d").isNotNull())
            .withColumn("_lag", lag)
            .groupBy(F.trunc("_d", "MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("_lag") > 7).alias("late_records"),
                 F.max("_lag").cast("int").alias("max_lag_days"),
                 F.count_if(F.col("_lag") < 0).alias("future_records"))
            .withColumn("late_share", (F.col("late_records") / F.col("records")).cast("double")))


def retention_classify(spark: SparkSession, raw_dir: str, as_of: str = "2025-12-31",
                       archive_after_days: int | None = 365,
                       purge_after_days: int | None = 540) -> DataFrame:
    """Keep, archive or purge label per raw transaction record by age; deletes nothing."""
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("_ingested_at"))
    return read_table(spark, raw_dir, "txn_raw").select(
        "_record_id", age.cast("int").alias("age_days"),
        retention_label(F.to_date("_ingested_at"), as_of, archive_after_days, purge_after_days).alias("label"))


# -------------------------------------------------------------------- matching
def identifier_ambiguity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Market identifiers shared by more than one market security."""
    return match.identifier_ambiguity(silver_run(spark, raw_dir).table("ws_online_security"))


def _own_identifiers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded securities with their own cleaned identifiers before enrichment."""
    sr = silver_run(spark, raw_dir)
    raw = read_table(spark, raw_dir, "security_raw").select(
        F.col("_record_id").alias("_bronze_record_id"),
        *[blank_to_null(c).alias(f"own_{c}") for c in match.IDENTIFIERS])
    return sr.table("security").join(raw, "_bronze_record_id")


def security_match_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Securities per match status, key and confidence, and identifiers gained by matching."""
    sec = _own_identifiers(spark, raw_dir)

    def gained(c):
        return F.count_if(F.col(f"own_{c}").isNull() & F.col(c).isNotNull())
    return (sec.groupBy("_wso_match_status", "_wso_match_key", "_wso_match_confidence")
            .agg(F.count(F.lit(1)).alias("securities"),
                 gained("cusip").alias("gained_cusip"), gained("isin").alias("gained_isin"),
                 gained("ticker").alias("gained_ticker"),
                 gained("bank_loan_id").alias("gained_loan_id")))


def cascade_match_strict(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Strict matching of loaded securities: several candidates on any identifier is ambiguous."""
    sec = _own_identifiers(spark, raw_dir).select(
        "security_enterprise_key", "security_type",
        *[F.col(f"own_{c}").alias(c) for c in match.IDENTIFIERS])
    market = silver_run(spark, raw_dir).table("ws_online_security")
    out = match.cascade_match_strict(sec, market, "security_enterprise_key")
    return out.select("security_enterprise_key", *match.IDENTIFIERS, "_wso_match_status",
                      "_wso_match_key", "_wso_match_confidence", "candidate_count")


# ------------------------------------------------------------------- silver
def monthly_portfolio_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net USD flow per portfolio, month and transaction type, all statuses."""
    txn = silver_run(spark, raw_dir).table("position_transaction")
    return (txn.groupBy("portfolio_enterprise_key",
                        F.trunc("as_of_date", "MM").alias("month"), "transaction_type")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("transaction_amount_usd").cast("decimal(38,4)").alias("net_usd"),
                 F.count_if(F.col("transaction_amount_usd").isNull()).alias("usd_missing")))


def transaction_amount_quantiles(spark: SparkSession, raw_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD amounts per transaction type.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a large type is never sorted in one task; its rank
    error is at most n / ``accuracy``.
    """
    txn = (silver_run(spark, raw_dir).table("position_transaction")
           .filter(F.col("transaction_amount_usd").isNotNull()))
    q = F.percentile_approx("transaction_amount_usd", [0.5, 0.9, 0.99], accuracy)
    return (txn.groupBy("transaction_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("transaction_type", "n",
                    *[F.col("_q")[i].cast("decimal(18,4)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def committed_capital_by_team(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Committed capital and fund count per team and currency."""
    sr = silver_run(spark, raw_dir)
    teams = sr.table("investment_team").select("investment_team_enterprise_key",
                                               "investment_team_name")
    return (sr.table("portfolio_group").join(teams, "investment_team_enterprise_key")
            .groupBy("investment_team_enterprise_key", "committed_capital_currency")
            .agg(F.first("investment_team_name").alias("investment_team_name"),
                 F.count(F.lit(1)).alias("fund_count"),
                 F.sum("committed_capital").cast("decimal(38,2)").alias("committed_capital"))
            .select("investment_team_enterprise_key", "investment_team_name",
                    "committed_capital_currency", "fund_count", "committed_capital"))


def latest_market_price(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Latest close on or before ``as_of`` per market security, with its staleness in days."""
    px = (silver_run(spark, raw_dir).table("ws_online_pricing")
          .filter(F.col("price_close").isNotNull()
                  & (F.col("price_date") <= F.lit(as_of).cast("date"))))
    return (px.groupBy("wso_security_id")
            .agg(F.max_by(F.struct("price_date", "price_close", "currency"), "price_date")
                 .alias("_p"))
            .select("wso_security_id", "_p.price_date", "_p.price_close", "_p.currency",
                    F.datediff(F.lit(as_of).cast("date"), F.col("_p.price_date")).cast("int")
                    .alias("days_stale")))


def _valid_on(as_of: str) -> Column:
    d = F.lit(as_of).cast("date")
    return (F.col("effective_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d))


# Rule, silver table, owner and owned key of the stakes that must not exceed one in sum.
STAKE_SUMS = [
    ("BRIDGE_PE_OWNERSHIP_SUM", "portfolio_entity_ownership", "portfolio_enterprise_key", "entity_enterprise_key"),
    ("BRIDGE_EA_OWNERSHIP_SUM", "entity_asset_ownership", "entity_enterprise_key", "asset_enterprise_key")]


def over_allocated_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every period in which the stakes of an owner, or in an owned record, sum to more than one."""
    parts = []
    for rule, step, owner, owned in STAKE_SUMS:
        for side, key in (("owner", owner), ("owned", owned)):
            stakes = silver_run(spark, raw_dir).table(step).withColumnRenamed(key, "group_key")
            parts.append(periods_above(stakes, ["group_key"], "effective_date", "end_date", "ownership_pct", 1).select(
                F.lit(rule).alias("rule_code"), F.lit(side).alias("side"), "group_key", "period_start", "period_end",
                F.col("peak_weight").cast("decimal(15,4)").alias("peak_pct"), F.col("peak_rows").alias("peak_stakes")))
    return reduce(DataFrame.unionByName, parts)


def ownership_sum_check(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Owners and owned records whose stakes valid on ``as_of`` sum to more than one."""
    sr = silver_run(spark, raw_dir)
    parts = []
    for rule, step, owner, owned in STAKE_SUMS:
        stakes = sr.table(step).filter(_valid_on(as_of))
        for side, key in (("owner", owner), ("owned", owned)):
            parts.append(stakes.groupBy(F.col(key).alias("group_key"))
                         .agg(F.sum("ownership_pct").alias("pct_sum"),
                              F.count(F.lit(1)).alias("stake_count"))
                         .filter(F.col("pct_sum") > 1)
                         .select(F.lit(rule).alias("rule_code"), F.lit(side).alias("side"),
                                 "group_key", F.col("pct_sum").cast("decimal(15,4)")
                                 .alias("pct_sum"), "stake_count"))
    return reduce(DataFrame.unionByName, parts)


def _stake_on(stakes: DataFrame, a: str, b: str, as_of: str) -> DataFrame:
    """Per (a, b) pair the stake valid on ``as_of`` with the latest effective date."""
    return (stakes.filter(_valid_on(as_of)).groupBy(a, b)
            .agg(F.max_by("ownership_pct", "effective_date").alias("ownership_pct")))


def look_through_asset_exposure(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each portfolio's effective share of each asset through its entities."""
    sr = silver_run(spark, raw_dir)
    pe = _stake_on(sr.table("portfolio_entity_ownership"), "portfolio_enterprise_key",
                   "entity_enterprise_key", as_of).withColumnRenamed("ownership_pct", "_p1")
    ea = _stake_on(sr.table("entity_asset_ownership"), "entity_enterprise_key",
                   "asset_enterprise_key", as_of).withColumnRenamed("ownership_pct", "_p2")
    assets = sr.table("asset").select("asset_enterprise_key", "last_valuation_amount",
                                      "last_valuation_currency")
    paths = (pe.join(ea, "entity_enterprise_key")
             .groupBy("portfolio_enterprise_key", "asset_enterprise_key")
             .agg(F.count(F.lit(1)).alias("entity_paths"),
                  F.sum(F.col("_p1") * F.col("_p2")).cast("decimal(38,8)")
                  .alias("effective_fraction")))
    return (paths.join(assets, "asset_enterprise_key", "left")
            .select("portfolio_enterprise_key", "asset_enterprise_key", "entity_paths",
                    "effective_fraction",
                    F.round(F.col("effective_fraction").cast("decimal(19,8)")
                            * F.col("last_valuation_amount"), 2)       # keeps all decimals until here
                    .cast("decimal(38,2)").alias("look_through_value"),
                    F.col("last_valuation_currency").alias("valuation_currency")))


def ownership_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each transaction with the portfolio's stake in the entity valid on its date.

    The stakes of a (portfolio, entity) pair are few, so the equi-join on the
    pair followed by the date condition emits a handful of rows per
    transaction; a grouped ``max_by`` then keeps the latest valid stake.
    """
    sr = silver_run(spark, raw_dir)
    txn = sr.table("position_transaction").select(
        "stm_transaction_id", "portfolio_enterprise_key", "entity_enterprise_key", "as_of_date")
    stakes = sr.table("portfolio_entity_ownership").select(
        F.col("portfolio_enterprise_key").alias("_p"), F.col("entity_enterprise_key").alias("_e"),
        "ownership_pct", "effective_date", "end_date")
    cond = ((F.col("portfolio_enterprise_key") == F.col("_p"))
            & (F.col("entity_enterprise_key") == F.col("_e"))
            & (F.col("effective_date") <= F.col("as_of_date"))
            & (F.col("end_date").isNull() | (F.col("as_of_date") < F.col("end_date"))))
    return (txn.join(stakes, cond, "left")
            .groupBy("stm_transaction_id", "portfolio_enterprise_key", "entity_enterprise_key",
                     "as_of_date")
            .agg(F.max_by(F.struct("ownership_pct", "effective_date", "end_date"),
                          "effective_date").alias("_s"))
            .select("stm_transaction_id", "portfolio_enterprise_key", "entity_enterprise_key",
                    "as_of_date", "_s.ownership_pct", "_s.effective_date", "_s.end_date"))


# ------------------------------------------------------------ load reporting
KIND_NAMES = {"ws_online_security": "market security", "ws_online_pricing": "pricing",
              "position_transaction": "transaction"}


def redelivery_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per record kind: keys delivered more than once and whether repeats changed anything.

    Two grouped aggregations per kind (per key and batch, then per key) with
    map-side partial aggregation, so a hot key never gathers in one task.
    """
    parts = []
    for step, make in specs.SPECS.items():
        spec = make()
        cleaned = clean(spec, read_table(spark, raw_dir, spec.feed))
        keyed = cleaned.filter(reduce(lambda a, b: a & b,
                                      [F.col(k).isNotNull() for k in spec.keys]))
        per_batch = (keyed.withColumn("_h", row_hash(*spec.business))
                     .groupBy(*spec.keys, "_batch_id")
                     .agg(F.count(F.lit(1)).alias("_n"), F.min("_h").alias("_lo"),
                          F.max("_h").alias("_hi")))
        per_key = (per_batch.groupBy(*spec.keys)
                   .agg(F.sum("_n").alias("_n"), F.max("_n").alias("_nb"),
                        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")))
        parts.append(per_key.agg(
            F.count(F.lit(1)).alias("key_count"),
            F.count_if(F.col("_n") > 1).alias("redelivered_keys"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_records"),
            F.count_if((F.col("_n") > 1) & (F.col("_lo") != F.col("_hi"))).alias("changed_keys"),
            F.count_if(F.col("_nb") > 1).alias("same_batch_keys"))
            .select(F.lit(KIND_NAMES.get(step, step)).alias("record_kind"), "*"))
    return reduce(DataFrame.unionByName, parts)


def quarantine_rate_by_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per silver table and batch: records loaded, superseded by a newer version, or quarantined."""
    sr = silver_run(spark, raw_dir)
    parts = []
    for step, make in specs.SPECS.items():
        spec = make()
        raw = read_table(spark, raw_dir, spec.feed)
        if spec.record_type is not None:
            raw = raw.filter(F.col("_record_type") == spec.record_type)
        loaded = sr.table(step).select(F.col("_bronze_record_id").alias("_record_id"),
                                       F.lit(True).alias("_loaded"))
        failed = (sr.quarantine_table(step).select(F.col("source_record_id").alias("_record_id"))
                  .distinct().withColumn("_quarantined", F.lit(True)))
        parts.append(raw.select("_record_id", "_batch_id")
                     .join(loaded, "_record_id", "left").join(failed, "_record_id", "left")
                     .groupBy(F.lit(spec.table).alias("silver_table"), "_batch_id")
                     .agg(F.count(F.lit(1)).alias("records"),
                          F.count_if(F.col("_loaded")).alias("loaded"),
                          F.count_if(F.col("_loaded").isNull() & F.col("_quarantined").isNull())
                          .alias("superseded"),
                          F.count_if(F.col("_quarantined")).alias("quarantined")))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------- gold
def running_position_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running USD balance per position over its dates, from the daily position flows.

    The window partitions by position; a position has at most one row per
    date, so no partition outgrows the calendar.
    """
    pos = gold_run(spark, raw_dir).table("position_fact")
    grain = ["portfolio_key", "entity_key", "security_key"]
    daily = (pos.groupBy(*grain, "as_of_date")
             .agg(F.sum("transaction_amount_usd").cast("decimal(38,4)").alias("day_usd")))
    w = (Window.partitionBy(*grain).orderBy("as_of_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("balance_usd",
                            F.sum(F.coalesce("day_usd", F.lit(0))).over(w).cast("decimal(38,4)"))


def usd_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """USD totals per date across the transaction fact, the position fact and the team view."""
    gr = gold_run(spark, raw_dir)
    usd = "transaction_amount_usd"
    fact = (gr.table("position_transactions_fact").groupBy("as_of_date")
            .agg(F.sum(usd).cast("decimal(38,4)").alias("fact_usd")))
    pos = (gr.table("position_fact").groupBy("as_of_date")
           .agg(F.sum(usd).cast("decimal(38,4)").alias("position_usd")))
    team = (views.position_by_team(gr.table("position_fact"), gr.table("position_team_bridge"),
                                   gr.table("investment_team_dimension"))
            .groupBy("as_of_date")
            .agg(F.sum("total_exposure_usd").cast("decimal(38,4)").alias("team_usd")))
    return (fact.join(pos, "as_of_date", "left").join(team, "as_of_date", "left")
            .withColumn("balanced", F.col("fact_usd").eqNullSafe(F.col("position_usd"))
                        & F.col("fact_usd").eqNullSafe(F.col("team_usd"))))


# Independent SQL (DuckDB dialect) stating what the raw-feed reports return, used to test them.
LATE_TRANSACTION_REPORT_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(as_of_date), '%Y-%m-%d')::DATE END AS d,
         CAST(_ingested_at AS DATE) AS landed
  FROM txn_raw)
SELECT date_trunc('month', d)::DATE AS month, count(*) AS records,
       count(*) FILTER (WHERE landed - d > 7) AS late_records,
       max(landed - d)::INTEGER AS max_lag_days,
       count(*) FILTER (WHERE landed - d < 0) AS future_records,
       (count(*) FILTER (WHERE landed - d > 7) / count(*))::DOUBLE AS late_share
FROM t WHERE d IS NOT NULL
GROUP BY 1
"""

RETENTION_CLASSIFY_SQL = """
SELECT _record_id, age_days,
       CASE WHEN age_days > 540 THEN 'PURGE' WHEN age_days > 365 THEN 'ARCHIVE' ELSE 'KEEP' END
         AS label
FROM (SELECT _record_id, (DATE '2025-12-31' - CAST(_ingested_at AS DATE))::INTEGER AS age_days
      FROM txn_raw)
"""

IDENTIFIER_AMBIGUITY_SQL = """
WITH m AS (""" + CONFORM_MARKET_SECURITY_SQL + """),
kinds AS (
  SELECT 'bank_loan_id' AS identifier_kind, bank_loan_id AS v, wso_security_id FROM m
  UNION ALL SELECT 'cusip', cusip, wso_security_id FROM m
  UNION ALL SELECT 'isin', isin, wso_security_id FROM m
  UNION ALL SELECT 'ticker', ticker, wso_security_id FROM m)
SELECT identifier_kind, v AS identifier_value, count(*) AS record_count,
       min(wso_security_id) AS min_wso_security_id
FROM kinds WHERE v IS NOT NULL
GROUP BY identifier_kind, v HAVING count(*) > 1
"""

# Building blocks of the SQL below: strict text-to-value conversions.
_SQL_DATE = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE END")
_SQL_DEC = ("CASE WHEN regexp_full_match(trim({c}), "
            "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            "THEN TRY_CAST(trim({c}) AS DECIMAL({p},{s})) END")


def _d(c):
    return _SQL_DATE.format(c=c)


def _n(c, p, s):
    return _SQL_DEC.format(c=c, p=p, s=s)


CAST_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"'{'date' if k == 'date' else 'decimal(18,4)'}' AS target_type, "
    f"count(*) FILTER (WHERE ({_d(c) if k == 'date' else _n(c, 18, 4)}) IS NOT NULL) AS valid_count, "
    f"count(*) FILTER (WHERE ({_d(c) if k == 'date' else _n(c, 18, 4)}) IS NULL) AS invalid_count "
    f"FROM {t}"
    for t, cols in CAST_PROFILE.items() for c, k in cols)

# Keys loaded by the conform steps the transaction step depends on, and the
# transactions it loads.
_LOADED_TXN_SQL = f"""
WITH team AS (
  SELECT ek FROM (
    SELECT CASE WHEN starts_with(trim(investment_team_id), 'ENT-IT-')
                THEN 'IT-' || substr(trim(investment_team_id), 8) END AS ek,
           trim(team_name) AS nm, {_d('start_date')} AS sd,
           row_number() OVER (PARTITION BY CASE WHEN starts_with(trim(investment_team_id), 'ENT-IT-')
                THEN 'IT-' || substr(trim(investment_team_id), 8) END
                ORDER BY _ingested_at DESC, _record_id DESC) AS rn
    FROM enterprise_raw WHERE _record_type = 'investment_team')
  WHERE ek IS NOT NULL AND rn = 1 AND sd IS NOT NULL AND nm IS NOT NULL AND nm <> ''),
fund_raw AS (
  SELECT CASE WHEN starts_with(trim(portfolio_group_id), 'ENT-PG-')
              THEN 'PG-' || substr(trim(portfolio_group_id), 8) END AS ek,
         CASE WHEN starts_with(trim(pg_team_ref), 'ENT-IT-')
              THEN 'IT-' || substr(trim(pg_team_ref), 8) END AS team_ek,
         trim(pg_name) AS nm, upper(trim(committed_capital_ccy)) AS ccy,
         {_n('committed_capital', 18, 2)} AS capital, _record_id, _ingested_at
  FROM enterprise_raw WHERE _record_type = 'portfolio_group'),
fund AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC,
                                                _record_id DESC) AS rn FROM fund_raw)
  WHERE ek IS NOT NULL AND rn = 1 AND team_ek IN (SELECT ek FROM team)
    AND nm IS NOT NULL AND nm <> '' AND coalesce(length(ccy), 0) <= 3),
portfolio AS (
  SELECT ek FROM (
    SELECT CASE WHEN starts_with(trim(portfolio_id), 'ENT-P-')
                THEN 'P-' || substr(trim(portfolio_id), 7) END AS ek,
           CASE WHEN starts_with(trim(port_pg_ref), 'ENT-PG-')
                THEN 'PG-' || substr(trim(port_pg_ref), 8) END AS fund_ek,
           trim(port_name) AS nm, _record_id, _ingested_at
    FROM enterprise_raw WHERE _record_type = 'portfolio')
  QUALIFY row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND ek IS NOT NULL AND fund_ek IN (SELECT ek FROM fund) AND nm IS NOT NULL AND nm <> ''),
entity AS (
  SELECT ek FROM (
    SELECT CASE WHEN starts_with(trim(entity_id), 'SEM-E-')
                THEN 'E-' || substr(trim(entity_id), 7) END AS ek,
           trim(entity_name) AS nm, _record_id, _ingested_at
    FROM entity_raw WHERE _record_type = 'entity')
  QUALIFY row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND ek IS NOT NULL AND nm IS NOT NULL AND nm <> ''),
security AS (
  SELECT ek FROM (
    SELECT CASE WHEN starts_with(trim(security_id), 'SSM-SEC-')
                THEN 'SEC-' || substr(trim(security_id), 9) END AS ek,
           upper(trim(security_type)) AS st,
           CASE WHEN starts_with(trim(team_ref), 'SSM-IT-') THEN 1 END AS has_team,
           CASE WHEN starts_with(trim(entity_ref), 'SSM-E-') THEN 1 END AS has_entity,
           CASE WHEN starts_with(trim(asset_ref), 'SSM-A-') THEN 1 END AS has_asset,
           nullif(trim(cusip), '') AS cu, nullif(trim(isin), '') AS isn,
           nullif(trim(ticker), '') AS tk, _record_id, _ingested_at
    FROM security_raw)
  QUALIFY row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND ek IS NOT NULL
      AND st IN ('EQUITY', 'SENIOR_DEBT', 'MEZZANINE', 'SUBORDINATED_DEBT', 'CONVERTIBLE',
                 'PREFERRED', 'DERIVATIVE', 'WARRANT', 'OPTION')
      AND has_team = 1 AND has_entity = 1 AND has_asset = 1
      AND coalesce(length(cu), 0) <= 9 AND coalesce(length(isn), 0) <= 12
      AND coalesce(length(tk), 0) <= 20),
txn AS (
  SELECT * FROM (
    SELECT nullif(trim(transaction_id), '') AS id,
           CASE WHEN starts_with(trim(portfolio_id), 'STM-P-')
                THEN 'P-' || substr(trim(portfolio_id), 7) END AS p,
           CASE WHEN starts_with(trim(entity_id), 'STM-E-')
                THEN 'E-' || substr(trim(entity_id), 7) END AS e,
           CASE WHEN starts_with(trim(security_id), 'STM-SEC-')
                THEN 'SEC-' || substr(trim(security_id), 9) END AS s,
           {_d('as_of_date')} AS as_of_date, upper(trim(transaction_type)) AS transaction_type,
           upper(trim(transaction_status)) AS st,
           {_n('amount_portfolio', 18, 4)} AS a_p, {_n('amount_local', 18, 4)} AS a_l,
           {_n('amount_usd', 18, 4)} AS a_u, _record_id, _ingested_at
    FROM txn_raw)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND id IS NOT NULL AND p IN (SELECT ek FROM portfolio) AND e IN (SELECT ek FROM entity)
      AND s IN (SELECT ek FROM security) AND coalesce(a_p, a_l, a_u) IS NOT NULL
      AND as_of_date IS NOT NULL AND transaction_type IS NOT NULL AND st IS NOT NULL)
"""

MONTHLY_PORTFOLIO_FLOWS_SQL = _LOADED_TXN_SQL + """
SELECT p AS portfolio_enterprise_key, date_trunc('month', as_of_date)::DATE AS month,
       transaction_type, count(*) AS txn_count, sum(a_u)::DECIMAL(38,4) AS net_usd,
       count(*) FILTER (WHERE a_u IS NULL) AS usd_missing
FROM txn GROUP BY 1, 2, 3
"""

COMMITTED_CAPITAL_BY_TEAM_SQL = _LOADED_TXN_SQL.replace(
    "team AS (\n  SELECT ek FROM (", "team AS (\n  SELECT ek, nm FROM (") + """
SELECT f.team_ek AS investment_team_enterprise_key, t.nm AS investment_team_name,
       f.ccy AS committed_capital_currency, count(*) AS fund_count,
       sum(f.capital)::DECIMAL(38,2) AS committed_capital
FROM fund f JOIN team t ON t.ek = f.team_ek
GROUP BY 1, 2, 3
"""

LATEST_MARKET_PRICE_SQL = f"""
WITH sec AS (
  SELECT k FROM (
    SELECT nullif(trim(wso_security_id), '') AS k, nullif(trim(cusip), '') AS cu,
           nullif(trim(isin), '') AS isn, nullif(trim(ticker), '') AS tk,
           upper(trim(currency)) AS ccy, _record_id, _ingested_at
    FROM market_raw WHERE _record_type = 'security')
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND k IS NOT NULL AND coalesce(length(cu), 0) <= 9 AND coalesce(length(isn), 0) <= 12
      AND coalesce(length(tk), 0) <= 20 AND coalesce(length(ccy), 0) <= 3),
px AS (
  SELECT nullif(trim(wso_security_id), '') AS k, {_d('price_date')} AS d,
         {_n('price_close', 18, 6)} AS close, upper(trim(currency)) AS ccy,
         _record_id, _ingested_at
  FROM market_raw WHERE _record_type = 'pricing'),
loaded AS (
  SELECT * FROM px
  QUALIFY row_number() OVER (PARTITION BY k, d ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND k IS NOT NULL AND d IS NOT NULL AND k IN (SELECT k FROM sec))
SELECT k AS wso_security_id, d AS price_date, close AS price_close, ccy AS currency,
       (DATE '2025-06-30' - d)::INTEGER AS days_stale
FROM loaded
WHERE close IS NOT NULL AND d <= DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY k ORDER BY d DESC) = 1
"""

# Stakes loaded by the two ownership conform steps, on top of the keys above.
_STAKES_SQL = _LOADED_TXN_SQL + f""",
asset AS (
  SELECT ek FROM (
    SELECT CASE WHEN starts_with(trim(asset_id), 'SAM-A-')
                THEN 'A-' || substr(trim(asset_id), 7) END AS ek,
           trim(asset_name) AS nm, upper(trim(asset_type)) AS typ,
           upper(trim(last_valuation_currency)) AS ccy, _record_id, _ingested_at
    FROM asset_raw)
  QUALIFY row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND ek IS NOT NULL AND nm IS NOT NULL AND nm <> '' AND typ IS NOT NULL AND typ <> ''
      AND coalesce(length(ccy), 0) <= 3),
stake_raw AS (
  SELECT _record_type AS kind,
         CASE WHEN starts_with(trim(portfolio_ref), 'SEM-P-')
              THEN 'P-' || substr(trim(portfolio_ref), 7) END AS p,
         CASE WHEN starts_with(trim(entity_ref), 'SEM-E-')
              THEN 'E-' || substr(trim(entity_ref), 7) END AS e,
         CASE WHEN starts_with(trim(asset_ref), 'SEM-A-')
              THEN 'A-' || substr(trim(asset_ref), 7) END AS a,
         {_n('ownership_pct', 5, 4)} AS pct, {_d('effective_date')} AS eff,
         {_d('end_date')} AS fin, _record_id, _ingested_at
  FROM entity_raw),
pe AS (
  SELECT p, e, pct, eff, fin FROM stake_raw WHERE kind = 'portfolio_entity_ownership'
  QUALIFY row_number() OVER (PARTITION BY p, e, eff ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND p IN (SELECT ek FROM portfolio) AND e IN (SELECT ek FROM entity) AND eff IS NOT NULL
      AND pct > 0 AND pct <= 1 AND (fin IS NULL OR fin > eff)),
ea AS (
  SELECT e, a, pct, eff, fin FROM stake_raw WHERE kind = 'entity_asset_ownership'
  QUALIFY row_number() OVER (PARTITION BY e, a, eff ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND e IN (SELECT ek FROM entity) AND a IN (SELECT ek FROM asset) AND eff IS NOT NULL
      AND pct > 0 AND pct <= 1 AND (fin IS NULL OR fin > eff))
"""

OWNERSHIP_SUM_CHECK_SQL = _STAKES_SQL + """,
valid_pe AS (SELECT * FROM pe WHERE eff <= DATE '2025-06-30' AND (fin IS NULL OR fin > DATE '2025-06-30')),
valid_ea AS (SELECT * FROM ea WHERE eff <= DATE '2025-06-30' AND (fin IS NULL OR fin > DATE '2025-06-30')),
sums AS (
  SELECT 'BRIDGE_PE_OWNERSHIP_SUM' AS rule_code, 'owner' AS side, p AS group_key, sum(pct) AS s, count(*) AS n FROM valid_pe GROUP BY p
  UNION ALL SELECT 'BRIDGE_PE_OWNERSHIP_SUM', 'owned', e, sum(pct), count(*) FROM valid_pe GROUP BY e
  UNION ALL SELECT 'BRIDGE_EA_OWNERSHIP_SUM', 'owner', e, sum(pct), count(*) FROM valid_ea GROUP BY e
  UNION ALL SELECT 'BRIDGE_EA_OWNERSHIP_SUM', 'owned', a, sum(pct), count(*) FROM valid_ea GROUP BY a)
SELECT rule_code, side, group_key, s::DECIMAL(15,4) AS pct_sum, n AS stake_count
FROM sums WHERE s > 1
"""

OWNERSHIP_AS_OF_SQL = _STAKES_SQL + """
SELECT t.id AS stm_transaction_id, t.p AS portfolio_enterprise_key, t.e AS entity_enterprise_key,
       t.as_of_date, s.pct AS ownership_pct, s.eff AS effective_date, s.fin AS end_date
FROM txn t LEFT JOIN pe s
  ON s.p = t.p AND s.e = t.e AND s.eff <= t.as_of_date
     AND (s.fin IS NULL OR t.as_of_date < s.fin)
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY s.eff DESC NULLS LAST) = 1
"""

LOOK_THROUGH_ASSET_EXPOSURE_SQL = _STAKES_SQL.replace(
    "asset AS (\n  SELECT ek FROM (", "asset AS (\n  SELECT ek, val, ccy FROM (").replace(
    "upper(trim(last_valuation_currency)) AS ccy, _record_id, _ingested_at\n    FROM asset_raw)",
    "upper(trim(last_valuation_currency)) AS ccy,\n           "
    + _n("last_valuation_amount", 18, 2) + " AS val, _record_id, _ingested_at\n    FROM asset_raw)"
) + """,
pe_on AS (
  SELECT p, e, arg_max(pct, eff) AS pct FROM pe
  WHERE eff <= DATE '2025-06-30' AND (fin IS NULL OR fin > DATE '2025-06-30') GROUP BY p, e),
ea_on AS (
  SELECT e, a, arg_max(pct, eff) AS pct FROM ea
  WHERE eff <= DATE '2025-06-30' AND (fin IS NULL OR fin > DATE '2025-06-30') GROUP BY e, a),
paths AS (
  SELECT pe_on.p, ea_on.a, count(*) AS entity_paths,
         sum(pe_on.pct * ea_on.pct)::DECIMAL(38,8) AS effective_fraction
  FROM pe_on JOIN ea_on ON ea_on.e = pe_on.e GROUP BY pe_on.p, ea_on.a)
SELECT paths.p AS portfolio_enterprise_key, paths.a AS asset_enterprise_key, entity_paths,
       effective_fraction,
       round(effective_fraction * asset.val, 2)::DECIMAL(38,2) AS look_through_value,
       asset.ccy AS valuation_currency
FROM paths LEFT JOIN asset ON asset.ek = paths.a
"""


def _tk(col, src, canon):
    return (f"CASE WHEN starts_with(trim({col}), '{src}') "
            f"THEN '{canon}' || substr(trim({col}), {len(src) + 1}) END")


def _staged(select: str, source: str, keys: list[str]) -> str:
    """Rows after newest-version dedup; rows with a NULL key part all pass through."""
    null_any = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT * FROM (SELECT {select}, _record_id, _ingested_at FROM {source}) "
            f"QUALIFY ({null_any}) OR row_number() OVER (PARTITION BY {', '.join(keys)} "
            f"ORDER BY _ingested_at DESC, _record_id DESC) = 1")


_SEC_TYPES = ("'EQUITY', 'SENIOR_DEBT', 'MEZZANINE', 'SUBORDINATED_DEBT', 'CONVERTIBLE', "
              "'PREFERRED', 'DERIVATIVE', 'WARRANT', 'OPTION'")

_FAILURES_SQL = _STAKES_SQL + f""",
s_team AS ({_staged(f"{_tk('investment_team_id', 'ENT-IT-', 'IT-')} AS k, trim(team_name) AS nm, {_d('start_date')} AS sd",
                    "enterprise_raw WHERE _record_type = 'investment_team'", ['k'])}),
s_fund AS ({_staged(f"{_tk('portfolio_group_id', 'ENT-PG-', 'PG-')} AS k, {_tk('pg_team_ref', 'ENT-IT-', 'IT-')} AS t, trim(pg_name) AS nm, upper(trim(committed_capital_ccy)) AS ccy",
                    "enterprise_raw WHERE _record_type = 'portfolio_group'", ['k'])}),
s_port AS ({_staged(f"{_tk('portfolio_id', 'ENT-P-', 'P-')} AS k, {_tk('port_pg_ref', 'ENT-PG-', 'PG-')} AS f, trim(port_name) AS nm",
                    "enterprise_raw WHERE _record_type = 'portfolio'", ['k'])}),
s_ent AS ({_staged(f"{_tk('entity_id', 'SEM-E-', 'E-')} AS k, trim(entity_name) AS nm",
                   "entity_raw WHERE _record_type = 'entity'", ['k'])}),
s_asset AS ({_staged(f"{_tk('asset_id', 'SAM-A-', 'A-')} AS k, trim(asset_name) AS nm, upper(trim(asset_type)) AS typ, upper(trim(last_valuation_currency)) AS ccy",
                     "asset_raw", ['k'])}),
s_msec AS ({_staged("nullif(trim(wso_security_id), '') AS k, nullif(trim(cusip), '') AS cu, nullif(trim(isin), '') AS isn, nullif(trim(ticker), '') AS tk, upper(trim(currency)) AS ccy",
                    "market_raw WHERE _record_type = 'security'", ['k'])}),
msec AS (SELECT k FROM s_msec WHERE k IS NOT NULL AND coalesce(length(cu), 0) <= 9
         AND coalesce(length(isn), 0) <= 12 AND coalesce(length(tk), 0) <= 20
         AND coalesce(length(ccy), 0) <= 3),
s_px AS ({_staged(f"nullif(trim(wso_security_id), '') AS k, {_d('price_date')} AS d",
                  "market_raw WHERE _record_type = 'pricing'", ['k', 'd'])}),
s_pe AS ({_staged("p, e, eff, pct, fin", "stake_raw WHERE kind = 'portfolio_entity_ownership'", ['p', 'e', 'eff'])}),
s_ea AS ({_staged("e, a, eff, pct, fin", "stake_raw WHERE kind = 'entity_asset_ownership'", ['e', 'a', 'eff'])}),
s_sec AS ({_staged(f"{_tk('security_id', 'SSM-SEC-', 'SEC-')} AS k, upper(trim(security_type)) AS st, {_tk('team_ref', 'SSM-IT-', 'IT-')} AS t, {_tk('entity_ref', 'SSM-E-', 'E-')} AS e, {_tk('asset_ref', 'SSM-A-', 'A-')} AS a, nullif(trim(cusip), '') AS cu, nullif(trim(isin), '') AS isn, nullif(trim(ticker), '') AS tk",
                   "security_raw", ['k'])}),
s_txn AS ({_staged(f"nullif(trim(transaction_id), '') AS k, {_tk('portfolio_id', 'STM-P-', 'P-')} AS p, {_tk('entity_id', 'STM-E-', 'E-')} AS e, {_tk('security_id', 'STM-SEC-', 'SEC-')} AS s, {_d('as_of_date')} AS d, upper(trim(transaction_type)) AS typ, upper(trim(transaction_status)) AS st, {_n('amount_portfolio', 18, 4)} AS a1, {_n('amount_local', 18, 4)} AS a2, {_n('amount_usd', 18, 4)} AS a3",
                   "txn_raw", ['k'])}),
failures AS (
  SELECT 'silver.investment_team' AS t, 'NOT_NULL_EK' AS r, _record_id FROM s_team WHERE k IS NULL
  UNION ALL SELECT 'silver.investment_team', 'START_DATE_VALID', _record_id FROM s_team WHERE k IS NOT NULL AND sd IS NULL
  UNION ALL SELECT 'silver.investment_team', 'TEAM_NAME_NOT_EMPTY', _record_id FROM s_team WHERE k IS NOT NULL AND coalesce(nm, '') = ''
  UNION ALL SELECT 'silver.portfolio_group', 'NOT_NULL_EK', _record_id FROM s_fund WHERE k IS NULL
  UNION ALL SELECT 'silver.portfolio_group', 'PG_TEAM_EXISTS', _record_id FROM s_fund WHERE k IS NOT NULL AND (t IS NULL OR t NOT IN (SELECT ek FROM team))
  UNION ALL SELECT 'silver.portfolio_group', 'PG_NAME_NOT_EMPTY', _record_id FROM s_fund WHERE k IS NOT NULL AND coalesce(nm, '') = ''
  UNION ALL SELECT 'silver.portfolio_group', 'VALUE_TOO_LONG', _record_id FROM s_fund WHERE k IS NOT NULL AND length(ccy) > 3
  UNION ALL SELECT 'silver.portfolio', 'NOT_NULL_EK', _record_id FROM s_port WHERE k IS NULL
  UNION ALL SELECT 'silver.portfolio', 'PORT_PG_EXISTS', _record_id FROM s_port WHERE k IS NOT NULL AND (f IS NULL OR f NOT IN (SELECT ek FROM fund))
  UNION ALL SELECT 'silver.portfolio', 'PORT_NAME_NOT_EMPTY', _record_id FROM s_port WHERE k IS NOT NULL AND coalesce(nm, '') = ''
  UNION ALL SELECT 'silver.entity', 'NOT_NULL_EK', _record_id FROM s_ent WHERE k IS NULL
  UNION ALL SELECT 'silver.entity', 'ENTITY_NAME_NOT_EMPTY', _record_id FROM s_ent WHERE coalesce(nm, '') = ''
  UNION ALL SELECT 'silver.asset', 'NOT_NULL_EK', _record_id FROM s_asset WHERE k IS NULL
  UNION ALL SELECT 'silver.asset', 'ASSET_NAME_NOT_EMPTY', _record_id FROM s_asset WHERE k IS NOT NULL AND coalesce(nm, '') = ''
  UNION ALL SELECT 'silver.asset', 'ASSET_TYPE_NOT_EMPTY', _record_id FROM s_asset WHERE k IS NOT NULL AND coalesce(nm, '') <> '' AND coalesce(typ, '') = ''
  UNION ALL SELECT 'silver.asset', 'VALUE_TOO_LONG', _record_id FROM s_asset WHERE k IS NOT NULL AND length(ccy) > 3
  UNION ALL SELECT 'silver.ws_online_security', 'NOT_NULL_EK', _record_id FROM s_msec WHERE k IS NULL
  UNION ALL SELECT 'silver.ws_online_security', 'VALUE_TOO_LONG', _record_id FROM s_msec WHERE k IS NOT NULL AND (length(cu) > 9 OR length(isn) > 12 OR length(tk) > 20 OR length(ccy) > 3)
  UNION ALL SELECT 'silver.ws_online_pricing', 'PRICE_DATE_VALID', _record_id FROM s_px WHERE d IS NULL
  UNION ALL SELECT 'silver.ws_online_pricing', 'PRICE_WSO_SEC_EXISTS', _record_id FROM s_px WHERE d IS NOT NULL AND (k IS NULL OR k NOT IN (SELECT k FROM msec))
  UNION ALL SELECT 'silver.portfolio_entity_ownership', 'NOT_NULL_FK', _record_id FROM s_pe WHERE p IS NULL OR e IS NULL
  UNION ALL SELECT 'silver.portfolio_entity_ownership', 'EFFECTIVE_DATE_VALID', _record_id FROM s_pe WHERE eff IS NULL
  UNION ALL SELECT 'silver.portfolio_entity_ownership', 'PE_PORTFOLIO_EXISTS', _record_id FROM s_pe WHERE p IS NOT NULL AND p NOT IN (SELECT ek FROM portfolio)
  UNION ALL SELECT 'silver.portfolio_entity_ownership', 'PE_ENTITY_EXISTS', _record_id FROM s_pe WHERE e IS NOT NULL AND p IN (SELECT ek FROM portfolio) AND e NOT IN (SELECT ek FROM entity)
  UNION ALL SELECT 'silver.portfolio_entity_ownership', 'PE_PCT_RANGE', _record_id FROM s_pe WHERE pct IS NULL OR pct <= 0 OR pct > 1
  UNION ALL SELECT 'silver.portfolio_entity_ownership', 'PE_DATE_VALID', _record_id FROM s_pe WHERE fin IS NOT NULL AND eff IS NOT NULL AND fin <= eff
  UNION ALL SELECT 'silver.entity_asset_ownership', 'NOT_NULL_FK', _record_id FROM s_ea WHERE e IS NULL OR a IS NULL
  UNION ALL SELECT 'silver.entity_asset_ownership', 'EFFECTIVE_DATE_VALID', _record_id FROM s_ea WHERE eff IS NULL
  UNION ALL SELECT 'silver.entity_asset_ownership', 'EA_ENTITY_EXISTS', _record_id FROM s_ea WHERE e IS NOT NULL AND e NOT IN (SELECT ek FROM entity)
  UNION ALL SELECT 'silver.entity_asset_ownership', 'EA_ASSET_EXISTS', _record_id FROM s_ea WHERE a IS NOT NULL AND e IN (SELECT ek FROM entity) AND a NOT IN (SELECT ek FROM asset)
  UNION ALL SELECT 'silver.entity_asset_ownership', 'EA_PCT_RANGE', _record_id FROM s_ea WHERE pct IS NULL OR pct <= 0 OR pct > 1
  UNION ALL SELECT 'silver.entity_asset_ownership', 'EA_DATE_VALID', _record_id FROM s_ea WHERE fin IS NOT NULL AND eff IS NOT NULL AND fin <= eff
  UNION ALL SELECT 'silver.security', 'NOT_NULL_EK', _record_id FROM s_sec WHERE k IS NULL
  UNION ALL SELECT 'silver.security', 'SEC_TYPE_VALID', _record_id FROM s_sec WHERE k IS NOT NULL AND (st IS NULL OR st NOT IN ({_SEC_TYPES}))
  UNION ALL SELECT 'silver.security', 'SEC_HAS_ENTITY', _record_id FROM s_sec WHERE k IS NOT NULL AND e IS NULL
  UNION ALL SELECT 'silver.security', 'SEC_HAS_TEAM', _record_id FROM s_sec WHERE k IS NOT NULL AND t IS NULL
  UNION ALL SELECT 'silver.security', 'SEC_HAS_ASSET', _record_id FROM s_sec WHERE k IS NOT NULL AND a IS NULL
  UNION ALL SELECT 'silver.security', 'VALUE_TOO_LONG', _record_id FROM s_sec WHERE k IS NOT NULL AND (length(cu) > 9 OR length(isn) > 12 OR length(tk) > 20)
  UNION ALL SELECT 'silver.position_transaction', 'NOT_NULL_EK', _record_id FROM s_txn WHERE k IS NULL
  UNION ALL SELECT 'silver.position_transaction', 'NOT_NULL_FK', _record_id FROM s_txn WHERE k IS NOT NULL AND (p IS NULL OR e IS NULL OR s IS NULL)
  UNION ALL SELECT 'silver.position_transaction', 'TXN_PORTFOLIO_EXISTS', _record_id FROM s_txn WHERE k IS NOT NULL AND p IS NOT NULL AND p NOT IN (SELECT ek FROM portfolio)
  UNION ALL SELECT 'silver.position_transaction', 'TXN_ENTITY_EXISTS', _record_id FROM s_txn WHERE k IS NOT NULL AND e IS NOT NULL AND e NOT IN (SELECT ek FROM entity)
  UNION ALL SELECT 'silver.position_transaction', 'TXN_SECURITY_EXISTS', _record_id FROM s_txn WHERE k IS NOT NULL AND s IS NOT NULL AND s NOT IN (SELECT ek FROM security)
  UNION ALL SELECT 'silver.position_transaction', 'TXN_AMOUNT_PRESENT', _record_id FROM s_txn WHERE k IS NOT NULL AND coalesce(a1, a2, a3) IS NULL
  UNION ALL SELECT 'silver.position_transaction', 'TXN_DATE_VALID', _record_id FROM s_txn WHERE k IS NOT NULL AND d IS NULL
  UNION ALL SELECT 'silver.position_transaction', 'TXN_TYPE_NOT_NULL', _record_id FROM s_txn WHERE k IS NOT NULL AND typ IS NULL
  UNION ALL SELECT 'silver.position_transaction', 'TXN_STATUS_NOT_NULL', _record_id FROM s_txn WHERE k IS NOT NULL AND st IS NULL)
"""

QUARANTINE_SUMMARY_SQL = _FAILURES_SQL + """
SELECT t AS source_table, r AS failed_rule, 'PENDING' AS resolution_status,
       count(*) AS failure_count, TIMESTAMP '2026-01-01 00:00:00' AS first_quarantined,
       TIMESTAMP '2026-01-01 00:00:00' AS last_quarantined
FROM failures GROUP BY t, r
"""
RUN_ALL_SILVER_SQL = _FAILURES_SQL + """,
reads AS (
  SELECT 'silver.investment_team' AS t, count(*) AS n FROM s_team
  UNION ALL SELECT 'silver.portfolio_group', count(*) FROM s_fund
  UNION ALL SELECT 'silver.portfolio', count(*) FROM s_port
  UNION ALL SELECT 'silver.entity', count(*) FROM s_ent
  UNION ALL SELECT 'silver.asset', count(*) FROM s_asset
  UNION ALL SELECT 'silver.ws_online_security', count(*) FROM s_msec
  UNION ALL SELECT 'silver.ws_online_pricing', count(*) FROM s_px
  UNION ALL SELECT 'silver.portfolio_entity_ownership', count(*) FROM s_pe
  UNION ALL SELECT 'silver.entity_asset_ownership', count(*) FROM s_ea
  UNION ALL SELECT 'silver.security', count(*) FROM s_sec
  UNION ALL SELECT 'silver.position_transaction', count(*) FROM s_txn),
fails AS (SELECT t, count(DISTINCT _record_id) AS recs, count(*) AS n FROM failures GROUP BY t)
SELECT reads.t AS target_table, reads.n AS rows_read,
       reads.n - coalesce(fails.recs, 0) AS rows_inserted, 0::BIGINT AS rows_updated,
       0::BIGINT AS rows_unchanged, coalesce(fails.recs, 0) AS records_quarantined,
       coalesce(fails.n, 0) AS rule_failures
FROM reads LEFT JOIN fails ON fails.t = reads.t
"""


RUN_FULL_LOAD_SQL = _FAILURES_SQL + """,
sec_dim AS (
  SELECT k FROM s_sec WHERE k IN (SELECT ek FROM security) AND t IN (SELECT ek FROM team)
    AND e IN (SELECT ek FROM entity) AND a IN (SELECT ek FROM asset)),
fact AS (SELECT * FROM txn WHERE s IN (SELECT k FROM sec_dim)),
positions AS (SELECT DISTINCT p, e, s, as_of_date, transaction_type FROM fact),
counts AS (
  SELECT 'silver.investment_team' AS tbl, count(*) AS cnt FROM team
  UNION ALL SELECT 'silver.portfolio_group', count(*) FROM fund
  UNION ALL SELECT 'silver.portfolio', count(*) FROM portfolio
  UNION ALL SELECT 'silver.entity', count(*) FROM entity
  UNION ALL SELECT 'silver.asset', count(*) FROM asset
  UNION ALL SELECT 'silver.security', count(*) FROM security
  UNION ALL SELECT 'silver.position_transaction', count(*) FROM txn
  UNION ALL SELECT 'silver.quarantine', count(*) FROM failures
  UNION ALL SELECT 'gold.investment_team_dimension', count(*) FROM team
  UNION ALL SELECT 'gold.portfolio_group_dimension', count(*) FROM fund
  UNION ALL SELECT 'gold.portfolio_dimension', count(*) FROM portfolio
  UNION ALL SELECT 'gold.entity_dimension', count(*) FROM entity
  UNION ALL SELECT 'gold.asset_dimension', count(*) FROM asset
  UNION ALL SELECT 'gold.security_dimension', count(*) FROM sec_dim
  UNION ALL SELECT 'gold.portfolio_entity_bridge', count(*) FROM pe
  UNION ALL SELECT 'gold.entity_asset_bridge', count(*) FROM ea
  UNION ALL SELECT 'gold.position_transactions_fact', count(*) FROM fact
  UNION ALL SELECT 'gold.position_fact', count(*) FROM positions
  UNION ALL SELECT 'gold.position_team_bridge', count(*) FROM positions)
SELECT tbl, cnt FROM counts ORDER BY tbl
"""

POSITION_BY_TEAM_SQL = RUN_FULL_LOAD_SQL.split("counts AS (")[0].replace(
    "team AS (\n  SELECT ek FROM (", "team AS (\n  SELECT ek, nm FROM (") + """
pos AS (
  SELECT f.p, f.e, f.s, f.as_of_date, f.transaction_type,
         sum(f.a_u)::DECIMAL(18,4) AS usd, any_value(sd.t) AS team_ek
  FROM fact f JOIN s_sec sd ON sd.k = f.s
  GROUP BY f.p, f.e, f.s, f.as_of_date, f.transaction_type)
SELECT team.nm AS investment_team_name, pos.as_of_date,
       sum(pos.usd * 1.0000)::DECIMAL(38,8) AS weighted_amount_usd,
       sum(pos.usd)::DECIMAL(38,4) AS total_exposure_usd, count(*) AS position_count
FROM pos JOIN team ON team.ek = pos.team_ek
GROUP BY team.nm, pos.as_of_date
"""

_POSITIONS_SQL = POSITION_BY_TEAM_SQL.split("SELECT team.nm AS investment_team_name")[0]

USD_RECONCILIATION_SQL = _POSITIONS_SQL + """,
f AS (SELECT as_of_date, sum(a_u)::DECIMAL(38,4) AS fact_usd FROM fact GROUP BY as_of_date),
p AS (SELECT as_of_date, sum(usd)::DECIMAL(38,4) AS position_usd FROM pos GROUP BY as_of_date),
t AS (SELECT as_of_date, sum(usd)::DECIMAL(38,4) AS team_usd FROM pos
      WHERE team_ek IN (SELECT ek FROM team) GROUP BY as_of_date)
SELECT f.as_of_date, f.fact_usd, p.position_usd, t.team_usd,
       (f.fact_usd IS NOT DISTINCT FROM p.position_usd)
         AND (f.fact_usd IS NOT DISTINCT FROM t.team_usd) AS balanced
FROM f LEFT JOIN p ON p.as_of_date = f.as_of_date LEFT JOIN t ON t.as_of_date = f.as_of_date
"""

LOAD_POSITION_FACT_SQL = _POSITIONS_SQL + """,
pk AS (SELECT ek, row_number() OVER (ORDER BY ek) AS sk FROM portfolio),
ek_ AS (SELECT ek, row_number() OVER (ORDER BY ek) AS sk FROM entity),
sk_ AS (SELECT k AS ek, row_number() OVER (ORDER BY k) AS sk FROM sec_dim),
g AS (
  SELECT pk.sk AS portfolio_key, ek_.sk AS entity_key, sk_.sk AS security_key,
         f.as_of_date, f.transaction_type,
         sum(f.a_p)::DECIMAL(18,4) AS transaction_amount_portfolio,
         sum(f.a_l)::DECIMAL(18,4) AS transaction_amount_local,
         sum(f.a_u)::DECIMAL(18,4) AS transaction_amount_usd
  FROM fact f JOIN pk ON pk.ek = f.p JOIN ek_ ON ek_.ek = f.e JOIN sk_ ON sk_.ek = f.s
  GROUP BY ALL)
SELECT portfolio_key, entity_key, security_key, as_of_date, transaction_type,
       sha256(concat_ws('|',
         length(portfolio_key::VARCHAR)::VARCHAR || ':' || portfolio_key::VARCHAR,
         length(entity_key::VARCHAR)::VARCHAR || ':' || entity_key::VARCHAR,
         length(security_key::VARCHAR)::VARCHAR || ':' || security_key::VARCHAR,
         length(as_of_date::VARCHAR)::VARCHAR || ':' || as_of_date::VARCHAR,
         coalesce(length(transaction_type)::VARCHAR || ':' || transaction_type, '~')))
         AS position_fact_key,
       'DAILY_SUMMARY' AS position_type, transaction_amount_portfolio, transaction_amount_local,
       transaction_amount_usd
FROM g
"""

RUNNING_POSITION_BALANCE_SQL = LOAD_POSITION_FACT_SQL.split("SELECT portfolio_key, entity_key, security_key, as_of_date, transaction_type,\n       sha256")[0] + """
SELECT portfolio_key, entity_key, security_key, as_of_date,
       sum(transaction_amount_usd)::DECIMAL(38,4) AS day_usd,
       sum(coalesce(sum(transaction_amount_usd), 0)) OVER (
         PARTITION BY portfolio_key, entity_key, security_key ORDER BY as_of_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,4) AS balance_usd
FROM g GROUP BY portfolio_key, entity_key, security_key, as_of_date
"""

INVESTMENT_HIERARCHY_SQL = _STAKES_SQL.replace(
    "team AS (\n  SELECT ek FROM (", "team AS (\n  SELECT ek, nm FROM (") + """,
team_d AS (SELECT ek, nm, row_number() OVER (ORDER BY ek) AS sk FROM team),
fund_d AS (SELECT f.*, row_number() OVER (ORDER BY f.ek) AS sk FROM fund f),
port_raw AS (
  SELECT * FROM (
    SELECT CASE WHEN starts_with(trim(portfolio_id), 'ENT-P-')
                THEN 'P-' || substr(trim(portfolio_id), 7) END AS ek,
           CASE WHEN starts_with(trim(port_pg_ref), 'ENT-PG-')
                THEN 'PG-' || substr(trim(port_pg_ref), 8) END AS fund_ek,
           trim(port_name) AS nm, _record_id, _ingested_at
    FROM enterprise_raw WHERE _record_type = 'portfolio')
  QUALIFY row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND ek IS NOT NULL),
port_d AS (SELECT r.ek, r.nm, r.fund_ek, row_number() OVER (ORDER BY r.ek) AS sk
           FROM port_raw r WHERE r.ek IN (SELECT ek FROM portfolio)),
ent_raw AS (
  SELECT * FROM (
    SELECT CASE WHEN starts_with(trim(entity_id), 'SEM-E-')
                THEN 'E-' || substr(trim(entity_id), 7) END AS ek,
           trim(entity_name) AS nm, upper(trim(entity_type)) AS typ,
           upper(trim(entity_status)) AS st, _record_id, _ingested_at
    FROM entity_raw WHERE _record_type = 'entity')
  QUALIFY row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND ek IS NOT NULL),
ent_d AS (SELECT r.*, row_number() OVER (ORDER BY r.ek) AS sk
          FROM ent_raw r WHERE r.ek IN (SELECT ek FROM entity)),
fund_attr AS (
  SELECT * FROM (
    SELECT CASE WHEN starts_with(trim(portfolio_group_id), 'ENT-PG-')
                THEN 'PG-' || substr(trim(portfolio_group_id), 8) END AS ek,
           CASE WHEN regexp_full_match(trim(vintage_year), '[0-9]+')
                THEN TRY_CAST(trim(vintage_year) AS INTEGER) END AS vintage,
           trim(strategy) AS strategy, upper(trim(fund_status)) AS status,
           _record_id, _ingested_at
    FROM enterprise_raw WHERE _record_type = 'portfolio_group')
  QUALIFY row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) = 1),
cur AS (SELECT * FROM pe WHERE fin IS NULL OR fin > DATE '2025-06-30')
SELECT t.sk::BIGINT AS investment_team_key, t.nm AS investment_team_name,
       f.sk::BIGINT AS portfolio_group_key, f.nm AS portfolio_group_name,
       fa.vintage AS vintage_year, fa.strategy, fa.status AS fund_status,
       p.sk::BIGINT AS portfolio_key, p.nm AS portfolio_name, e.sk::BIGINT AS entity_key,
       c.pct AS ownership_pct, c.eff AS effective_date, c.fin AS end_date,
       e.nm AS entity_name, e.typ AS entity_type, e.st AS entity_status
FROM port_d p
JOIN fund_d f ON f.ek = p.fund_ek
JOIN fund_attr fa ON fa.ek = f.ek
JOIN team_d t ON t.ek = f.team_ek
LEFT JOIN cur c ON c.p = p.ek
LEFT JOIN ent_d e ON e.ek = c.e
"""

ENTITY_ASSET_HIERARCHY_SQL = INVESTMENT_HIERARCHY_SQL.split("cur AS (")[0] + f"""asset_attr AS (
  SELECT * FROM (
    SELECT CASE WHEN starts_with(trim(asset_id), 'SAM-A-')
                THEN 'A-' || substr(trim(asset_id), 7) END AS ek,
           trim(asset_name) AS nm, upper(trim(asset_type)) AS typ,
           upper(trim(asset_subtype)) AS sub, upper(trim(asset_status)) AS st,
           trim(location_country) AS country, {_n('last_valuation_amount', 18, 2)} AS val,
           upper(trim(last_valuation_currency)) AS ccy, _record_id, _ingested_at
    FROM asset_raw)
  QUALIFY row_number() OVER (PARTITION BY ek ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND ek IS NOT NULL),
asset_d AS (SELECT r.*, row_number() OVER (ORDER BY r.ek) AS sk
            FROM asset_attr r WHERE r.ek IN (SELECT ek FROM asset)),
cur AS (SELECT * FROM ea WHERE fin IS NULL OR fin > DATE '2025-06-30')
SELECT e.sk::BIGINT AS entity_key, e.nm AS entity_name, e.typ AS entity_type,
       a.sk::BIGINT AS asset_key, c.pct AS ownership_pct, c.eff AS effective_date,
       c.fin AS end_date, a.nm AS asset_name, a.typ AS asset_type, a.sub AS asset_subtype,
       a.st AS asset_status, a.country AS location_country, a.val AS last_valuation_amount,
       a.ccy AS last_valuation_currency
FROM ent_d e
LEFT JOIN cur c ON c.e = e.ek
LEFT JOIN asset_d a ON a.ek = c.a
"""

_PF_PREFIX, _PF_SELECT = LOAD_POSITION_FACT_SQL.split(
    "\nSELECT portfolio_key, entity_key, security_key, as_of_date, transaction_type,\n       sha256")
_HIER_DIMS = INVESTMENT_HIERARCHY_SQL[INVESTMENT_HIERARCHY_SQL.index("team_d AS ("):
                                      INVESTMENT_HIERARCHY_SQL.index("cur AS (")]
_ASSET_DIMS = ENTITY_ASSET_HIERARCHY_SQL[ENTITY_ASSET_HIERARCHY_SQL.index("asset_attr AS ("):
                                         ENTITY_ASSET_HIERARCHY_SQL.index("cur AS (")]

POSITION_DETAIL_SQL = _PF_PREFIX.rstrip() + """,
pf AS (SELECT portfolio_key, entity_key, security_key, as_of_date, transaction_type,
       sha256""" + _PF_SELECT + "),\n" + _HIER_DIMS + _ASSET_DIMS + """sec_attr AS (
  SELECT * FROM (
    SELECT CASE WHEN starts_with(trim(security_id), 'SSM-SEC-')
                THEN 'SEC-' || substr(trim(security_id), 9) END AS k,
           upper(trim(security_type)) AS st, trim(security_group) AS grp,
           trim(security_name) AS nm, nullif(trim(bank_loan_id), '') AS loan,
           nullif(trim(cusip), '') AS cu, nullif(trim(isin), '') AS isn,
           nullif(trim(ticker), '') AS tk,
           CASE WHEN starts_with(trim(team_ref), 'SSM-IT-')
                THEN 'IT-' || substr(trim(team_ref), 8) END AS t,
           CASE WHEN starts_with(trim(asset_ref), 'SSM-A-')
                THEN 'A-' || substr(trim(asset_ref), 7) END AS a,
           _record_id, _ingested_at
    FROM security_raw)
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND k IS NOT NULL),
m_attr AS (
  SELECT * FROM (
    SELECT nullif(trim(wso_security_id), '') AS k, upper(trim(security_type)) AS st,
           nullif(trim(bank_loan_id), '') AS loan, nullif(trim(cusip), '') AS cu,
           nullif(trim(isin), '') AS isn, nullif(trim(ticker), '') AS tk, _record_id, _ingested_at
    FROM market_raw WHERE _record_type = 'security')
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY _ingested_at DESC, _record_id DESC) = 1
      AND k IN (SELECT k FROM msec)),
t1 AS (SELECT loan AS v, arg_min(struct_pack(loan := loan, cu := cu), k) AS b FROM m_attr
       WHERE loan IS NOT NULL GROUP BY loan),
t2 AS (SELECT cu AS v, arg_min(struct_pack(loan := loan, cu := cu), k) AS b FROM m_attr
       WHERE cu IS NOT NULL GROUP BY cu),
t3 AS (SELECT isn AS v, arg_min(struct_pack(loan := loan, cu := cu), k) AS b FROM m_attr
       WHERE isn IS NOT NULL GROUP BY isn),
t4 AS (SELECT tk AS v, st AS v2, arg_min(struct_pack(loan := loan, cu := cu), k) AS b
       FROM m_attr WHERE tk IS NOT NULL AND st IS NOT NULL GROUP BY tk, st),
sec_d AS (
  SELECT s.k, s.st, s.grp, s.nm, s.t, s.a,
         coalesce(s.loan, coalesce(t1.b, t2.b, t3.b, t4.b).loan) AS loan,
         coalesce(s.cu, coalesce(t1.b, t2.b, t3.b, t4.b).cu) AS cu
  FROM sec_attr s
  LEFT JOIN t1 ON t1.v = s.loan LEFT JOIN t2 ON t2.v = s.cu LEFT JOIN t3 ON t3.v = s.isn
  LEFT JOIN t4 ON t4.v = s.tk AND t4.v2 = s.st
  WHERE s.k IN (SELECT k FROM sec_dim))
SELECT pf.position_fact_key, pf.as_of_date, pf.position_type, pf.transaction_type,
       pf.transaction_amount_usd, pf.transaction_amount_local, pf.transaction_amount_portfolio,
       p.nm AS portfolio_name, p.ek AS portfolio_enterprise_key, f.nm AS portfolio_group_name,
       fa.vintage AS vintage_year, e.nm AS entity_name, e.typ AS entity_type,
       s.st AS security_type, s.grp AS security_group, s.nm AS security_name,
       s.loan AS bank_loan_id, s.cu AS cusip, a.nm AS asset_name, a.typ AS asset_type,
       t.nm AS investment_team_name
FROM pf
JOIN port_d p ON p.sk = pf.portfolio_key
JOIN fund_d f ON f.ek = p.fund_ek
JOIN fund_attr fa ON fa.ek = f.ek
JOIN ent_d e ON e.sk = pf.entity_key
JOIN sk_ ON sk_.sk = pf.security_key
JOIN sec_d s ON s.k = sk_.ek
JOIN asset_d a ON a.ek = s.a
JOIN team_d t ON t.ek = s.t
"""
