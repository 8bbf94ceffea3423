"""Metadata-driven quality checks, extraction filters and data-contract checks."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.rules import QUARANTINE_COLUMNS
from tidewater.plans import silver_specs as specs
from tidewater.plans.runs import silver_run
from tidewater.plans.store import Warehouse
from tidewater.sources.raw import RAW_FEEDS, read_table

SEVERITY_ACTION = {"EXPECT": "WARN", "EXPECT_OR_DROP": "DROP", "EXPECT_OR_FAIL": "FAIL"}


class QualityRuleFailure(RuntimeError):
    """A fail-severity quality rule found failing rows."""


def rules_for(rules: DataFrame, table: str) -> list[dict]:
    """Active rules whose target is exactly ``table`` (catalog metadata, read on the driver)."""
    return [r.asDict() for r in rules.filter(F.col("is_active") & (F.col("target_table") == table))
            .select("rule_code", "rule_expression", "severity").orderBy("rule_code").collect()]


def evaluate_rules(df: DataFrame, rules: list[dict]) -> DataFrame:
    """Add ``_failed``: codes of the rules whose expression is false or NULL for the row."""
    checks = [F.when(~F.coalesce(F.expr(r["rule_expression"]), F.lit(False)),
                     F.lit(r["rule_code"])) for r in rules]
    failed = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return df.withColumn("_failed", failed)


def apply_quality_rules(df: DataFrame, rules: list[dict], table: str, now: str,
                        wh: Warehouse, name: str) -> DataFrame:
    """Evaluate rules with warn, drop or fail severity.

    Counts failures per rule in one pass; raises ``QualityRuleFailure`` when a
    fail-severity rule fails, before anything is written. Otherwise writes the
    kept rows (dropping rows that fail a drop-severity rule) and quarantines
    the dropped rows with their rule codes. Returns one row per rule.
    """
    flagged = evaluate_rules(df, rules)
    counts = flagged.agg(*[F.count_if(F.array_contains("_failed", r["rule_code"]))
                           .alias(f"_{i}") for i, r in enumerate(rules)]).first() if rules else []
    summary = []
    for i, r in enumerate(rules):
        failed = counts[f"_{i}"]
        action = SEVERITY_ACTION.get(r["severity"], "WARN") if failed else "PASS"
        summary.append((r["rule_code"], r["severity"], failed, action))
    failing = [s[0] for s in summary if s[3] == "FAIL"]
    if failing:
        raise QualityRuleFailure(f"{table}: fail-severity rules failed: {', '.join(failing)}")
    drop_codes = [r["rule_code"] for r in rules if r["severity"] == "EXPECT_OR_DROP"]
    dropped = F.arrays_overlap("_failed", F.array(*[F.lit(c) for c in drop_codes])) \
        if drop_codes else F.lit(False)
    flagged = flagged.withColumn("_dropped", dropped)
    payload_cols = [c for c in df.columns]
    wh.write(flagged.filter(~F.col("_dropped")).select(*df.columns), f"{name}/kept")
    quarantine = (flagged.filter("_dropped")
                  .select(F.lit(table).alias("source_table"),
                          F.col("_bronze_record_id").alias("source_record_id"),
                          F.explode(F.filter("_failed", lambda c: F.array_contains(
                              F.array(*[F.lit(x) for x in drop_codes]), c))).alias("failed_rule"),
                          F.lit("dropped by quality rule").alias("failure_detail"),
                          F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"})
                          .alias("raw_payload"),
                          F.lit("PENDING").alias("resolution_status"),
                          F.lit(now).cast("timestamp_ntz").alias("quarantined_at"),
                          F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
                          F.lit(None).cast("string").alias("_batch_id"),
                          F.col("_source_modified_at").alias("_ingested_at")))
    wh.write(quarantine.select(*QUARANTINE_COLUMNS), f"{name}/quarantine")
    return df.sparkSession.createDataFrame(
        summary, "rule_code string, severity string, failed_rows bigint, action string")


def apply_quality_rules_to_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quality rules of the rules table applied to silver transactions."""
    table = "silver.position_transaction"
    rules = rules_for(read_table(spark, raw_dir, "quality_rules"), table)
    sr = silver_run(spark, raw_dir)
    wh = Warehouse.for_run(spark, "quality", sr.wh.root, table)
    return apply_quality_rules(sr.table("position_transaction"), rules, table, sr.now, wh,
                               f"expectations/{uuid.uuid4().hex[:8]}")


# ---------------------------------------------------------------- extended rules
EK_PREFIX = {"investment_team": "IT", "portfolio_group": "PG", "portfolio": "P", "entity": "E",
             "asset": "A", "security": "SEC"}


def _c(name: str) -> Column:
    return F.col(name)


def extended_rule_checks(step: str, as_of: str, known: dict[str, Column]) -> list[tuple]:
    """(rule_code, severity, pass condition) of the further silver rules for a table."""
    asof = F.lit(as_of).cast("date")
    spec = specs.SPECS[step]()
    checks = []
    keys = {f"{name}_enterprise_key": prefix for name, prefix in EK_PREFIX.items()
            if name == step or step.endswith("_ownership")}
    if keys := {k: p for k, p in keys.items() if k in spec.keys}:      # stakes have two
        checks.append(("VALID_EK_FORMAT", "FAIL", reduce(lambda a, b: a & b, [
            _c(key).rlike(f"^{prefix}-[0-9]+\\z") for key, prefix in keys.items()])))
    checks += [("NO_DUPLICATE_EK", "FAIL", ~_c("_dup")),
               ("ROW_HASH_NOT_NULL", "FAIL", _c("_row_hash").isNotNull()),
               ("SOURCE_SYSTEM_VALID", "FAIL", _c("_source_system_id").between(1, 6))]
    extra = {
        "investment_team": [
            ("STOP_AFTER_START", "FAIL", _c("stop_date").isNull() | (_c("stop_date") > _c("start_date"))),
            ("FUTURE_START_DATE", "WARN", ~(_c("start_date") > asof))],
        "portfolio_group": [
            ("PG_HAS_TEAM", "FAIL", _c("investment_team_enterprise_key").isNotNull()),
            ("VINTAGE_YEAR_RANGE", "WARN", _c("vintage_year").isNull()
             | _c("vintage_year").between(1980, 2026))],
        "portfolio": [("PORT_HAS_PG", "FAIL", _c("portfolio_group_enterprise_key").isNotNull())],
        "portfolio_entity_ownership": [
            ("PE_DATE_VALID", "FAIL", _c("end_date").isNull() | (_c("end_date") > _c("effective_date")))],
        "entity_asset_ownership": [
            ("EA_DATE_VALID", "FAIL", _c("end_date").isNull() | (_c("end_date") > _c("effective_date")))],
        "asset": [("VALUATION_POSITIVE", "WARN", _c("last_valuation_amount").isNull()
                   | (_c("last_valuation_amount") > 0))],
        "security": [
            ("SEC_HAS_ASSET", "FAIL", _c("asset_enterprise_key").isNotNull()),
            ("SEC_HAS_TEAM", "FAIL", _c("investment_team_enterprise_key").isNotNull()),
            ("SEC_PARENTS_EXIST", "FAIL", known.get("security", F.lit(True)))],
        "position_transaction": [
            ("TXN_FX_RATE_POSITIVE", "FAIL", _c("base_fx_rate").isNull() | (_c("base_fx_rate") > 0)),
            ("TXN_DATE_NOT_FUTURE", "WARN", ~(_c("as_of_date") > asof))],
    }
    return checks + extra.get(step, [])


def extended_rules(spark: SparkSession, raw_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Failures of the further silver rules per table and rule; a NULL check fails."""
    sr = silver_run(spark, raw_dir)
    parts = []
    for step, make in specs.SPECS.items():
        spec = make()
        df = sr.table(step)
        dup_keys = (df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("_n"))
                    .filter("_n > 1").select(*spec.keys, F.lit(True).alias("_dup")))
        df = df.join(dup_keys, spec.keys, "left").withColumn("_dup", F.coalesce("_dup", F.lit(False)))
        known = {}
        if step == "security":
            for col, parent in (("investment_team_enterprise_key", "investment_team"),
                                ("entity_enterprise_key", "entity"),
                                ("asset_enterprise_key", "asset")):
                keys = sr.table(parent).select(F.col(specs.SPECS[parent]().keys[0]).alias(f"_k_{col}"),
                                               F.lit(True).alias(f"_ok_{col}"))
                df = df.join(keys, F.col(col) == F.col(f"_k_{col}"), "left")
            known["security"] = reduce(lambda a, b: a & b, [
                F.coalesce(_c(f"_ok_{c}"), F.lit(False)) for c in
                ("investment_team_enterprise_key", "entity_enterprise_key", "asset_enterprise_key")])
        checks = extended_rule_checks(step, as_of, known)
        aggs = [F.count(F.lit(1)).alias("checked_rows")]
        aggs += [F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"_{i}")
                 for i, (_, _, cond) in enumerate(checks)]
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(code).alias("rule_code"), F.lit(sev).alias("severity"),
                         F.col(f"_{i}").alias("failed_rows")) for i, (code, sev, _) in enumerate(checks)]
        parts.append(wide.select(F.lit(spec.table).alias("silver_table"), "checked_rows",
                                 F.explode(F.array(*rows)).alias("_r"))
                     .select("silver_table", "_r.rule_code", "_r.severity", "checked_rows",
                             "_r.failed_rows"))
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------- extraction filters
def apply_extraction_filters(df: DataFrame, filters: DataFrame, columns: dict[str, str],
                             as_of: str) -> DataFrame:
    """Keep rows allowed by the enabled extraction filters in force on ``as_of``.

    ``filters`` has filter_type, filter_value, is_enabled, effective_from and
    effective_to. Values of one type are alternatives (OR); types combine with
    AND. Comparison is exact after trimming; NULL never matches. The filter
    table is small, so each type is a broadcast semi join.
    """
    d = F.lit(as_of).cast("date")
    live = filters.filter(F.col("is_enabled")
                          & (F.col("effective_from").isNull() | (F.col("effective_from") <= d))
                          & (F.col("effective_to").isNull() | (F.col("effective_to") >= d)))
    out = df
    for ftype, col in columns.items():
        values = (live.filter(F.col("filter_type") == ftype)
                  .select(F.trim("filter_value").alias("_v")).distinct())
        out = out.join(F.broadcast(values), F.trim(F.col(col)) == F.col("_v"), "left_semi")
    return out


def filter_transactions(spark: SparkSession, raw_dir: str, filters: DataFrame,
                        as_of: str = "2025-06-30") -> DataFrame:
    """Silver transactions kept by the extraction filters, with their security group."""
    sr = silver_run(spark, raw_dir)
    txn = sr.table("position_transaction").join(
        sr.table("security").select("security_enterprise_key", "security_group"),
        "security_enterprise_key")
    kept = apply_extraction_filters(txn, filters, {"GROUP": "security_group",
                                                   "CATEGORY": "transaction_category"}, as_of)
    return kept.select("stm_transaction_id", "transaction_category", "security_group")


# ------------------------------------------------------------------- contracts
# Raw tables behind each landing table name of the pipeline catalog.
LANDING_TABLES = {
    "bronze.src_enterprise_raw": "enterprise_raw",
    "bronze.src_entity_mgmt_raw": "entity_raw",
    "bronze.src_asset_mgmt_raw": "asset_raw",
    "bronze.src_security_mgmt_raw": "security_raw",
    "bronze.src_txn_mgmt_raw": "txn_raw",
    "bronze.src_ws_online_raw": "market_raw",
}
SINGLE_KIND = {"asset_raw": "asset", "security_raw": "security", "txn_raw": "transaction"}


def batch_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and latest landing time per (raw table, batch, record kind)."""
    parts = []
    for table in RAW_FEEDS:
        df = read_table(spark, raw_dir, table)
        kind = F.col("_record_type") if "_record_type" in df.columns else F.lit(SINGLE_KIND[table])
        parts.append(df.groupBy(F.lit(table).alias("raw_table"), "_batch_id", kind.alias("kind"))
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.max("_ingested_at").alias("latest")))
    return reduce(DataFrame.unionByName, parts)


def contract_check(spark: SparkSession, raw_dir: str, now: str = "2025-12-31 12:00:00",
                   tolerance: float = 3.0) -> DataFrame:
    """Check raw data against active contracts: record kinds, batch volumes and freshness."""
    now_ts = F.lit(now).cast("timestamp_ntz")
    landing = spark.createDataFrame(list(LANDING_TABLES.items()),
                                    "target_bronze_table string, raw_table string")
    contracts = (read_table(spark, raw_dir, "data_contracts")
                 .filter((F.col("contract_status") == "ACTIVE")
                         & (F.col("effective_date") <= F.to_date(now_ts))
                         & (F.col("expiration_date").isNull()
                            | (F.col("expiration_date") > F.to_date(now_ts))))
                 .join(read_table(spark, raw_dir, "pipelines")
                       .select("pipeline_id", "target_bronze_table"), "pipeline_id")
                 .join(F.broadcast(landing), "target_bronze_table")
                 .select("contract_id", "raw_table", "freshness_sla_minutes",
                         "breaking_change_policy",
                         F.from_json("schema_definition", "entities array<string>")["entities"]
                         .alias("entities"),
                         F.get_json_object("volume_expectation", "$.typical_rows")
                         .cast("double").alias("typical")))
    batches = (batch_profile(spark, raw_dir).join(contracts, "raw_table")
               .groupBy("contract_id", "_batch_id")
               .agg(F.sum("rows").alias("rows"),
                    F.sum(F.when(~F.coalesce(F.array_contains("entities", F.col("kind")),
                                             F.lit(False)), F.col("rows")).otherwise(0))
                    .alias("unexpected"),
                    F.max("latest").alias("latest"), F.first("typical").alias("typical")))
    per = (batches.groupBy("contract_id")
           .agg(F.count(F.lit(1)).alias("batches"),
                F.sum("unexpected").cast("bigint").alias("unexpected_kind_rows"),
                F.count_if((F.col("rows") > F.col("typical") * tolerance)
                           | (F.col("rows") < F.col("typical") / tolerance))
                .alias("volume_failed_batches"),
                F.max("latest").alias("latest")))
    out = (contracts.join(per, "contract_id", "left")
           .withColumn("batches", F.coalesce("batches", F.lit(0)).cast("bigint"))
           .withColumn("unexpected_kind_rows", F.coalesce("unexpected_kind_rows", F.lit(0)).cast("bigint"))
           .withColumn("volume_failed_batches", F.coalesce("volume_failed_batches", F.lit(0)).cast("bigint"))
           .withColumn("minutes_since", F.timestamp_diff("MINUTE", F.col("latest"), now_ts).cast("bigint"))
           .withColumn("fresh", F.coalesce(F.col("minutes_since") <= F.col("freshness_sla_minutes"),
                                           F.lit(False))))
    ok = (F.col("unexpected_kind_rows") == 0) & (F.col("volume_failed_batches") == 0) & F.col("fresh")
    return out.select("contract_id", "batches", "unexpected_kind_rows", "volume_failed_batches",
                      "minutes_since", "fresh",
                      F.when(ok, F.lit("PASS")).otherwise(F.col("breaking_change_policy"))
                      .alias("verdict"))


def blocked_feeds(check: DataFrame, spark: SparkSession, raw_dir: str) -> set[str]:
    """Raw tables whose contract verdict is BLOCK; their loads should not run."""
    contracts = read_table(spark, raw_dir, "data_contracts").select("contract_id", "pipeline_id")
    pipes = read_table(spark, raw_dir, "pipelines").select("pipeline_id", "target_bronze_table")
    rows = (check.filter(F.col("verdict") == "BLOCK").join(contracts, "contract_id")
            .join(pipes, "pipeline_id").select("target_bronze_table").distinct().collect())
    return {LANDING_TABLES[r[0]] for r in rows if r[0] in LANDING_TABLES}
