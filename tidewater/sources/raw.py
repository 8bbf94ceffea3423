"""Declared schemas of the raw feeds, the run-event log and the catalog tables.

Tables are always read with their declared schema, never inferred, so a batch
id such as ``001`` stays text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

LANDING_COLUMNS = ["_record_id", "_batch_id", "_ingested_at", "_source_file"]


def _raw(*business: str, record_type: bool = False) -> StructType:
    fields = [StructField("_record_id", StringType()), StructField("_batch_id", StringType()),
              StructField("_ingested_at", TimestampNTZType()),
              StructField("_source_file", StringType())]
    if record_type:
        fields.append(StructField("_record_type", StringType()))
    fields += [StructField(name, StringType()) for name in business]
    return StructType(fields)


def _typed(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype()) for name, dtype in spec])


S, L, I, B, D, T = StringType, LongType, IntegerType, BooleanType, DateType, TimestampNTZType

SCHEMAS: dict[str, StructType] = {
    "enterprise_raw": _raw(
        "investment_team_id", "team_name", "team_short_name", "start_date", "stop_date",
        "portfolio_group_id", "pg_name", "pg_short_name", "pg_description", "pg_team_ref",
        "vintage_year", "strategy", "committed_capital", "committed_capital_ccy", "fund_status",
        "portfolio_id", "port_name", "port_short_name", "port_pg_ref", record_type=True),
    "entity_raw": _raw(
        "entity_id", "entity_name", "entity_short_name", "entity_legal_name", "entity_type",
        "entity_status", "incorporation_jurisdiction", "incorporation_date", "ownership_id",
        "portfolio_ref", "entity_ref", "asset_ref", "ownership_pct", "effective_date",
        "end_date", record_type=True),
    "asset_raw": _raw(
        "asset_id", "asset_name", "asset_short_name", "asset_legal_name", "asset_type",
        "asset_subtype", "asset_status", "location_country", "location_region",
        "acquisition_date", "last_valuation_date", "last_valuation_amount",
        "last_valuation_currency"),
    "security_raw": _raw(
        "security_id", "security_type", "security_group", "security_name", "security_status",
        "team_ref", "entity_ref", "asset_ref", "bank_loan_id", "cusip", "isin", "ticker"),
    "market_raw": _raw(
        "wso_security_id", "security_type", "security_name", "bank_loan_id", "cusip", "isin",
        "ticker", "exchange", "currency", "wso_status", "last_updated", "price_date",
        "price_close", "price_open", "price_high", "price_low", "volume", record_type=True),
    "txn_raw": _raw(
        "transaction_id", "portfolio_id", "entity_id", "security_id", "as_of_date",
        "transaction_type", "transaction_category", "transaction_status", "amount_portfolio",
        "amount_local", "amount_usd", "fx_rate", "quantity", "order_id", "order_date",
        "order_status"),
    "run_events": _typed(
        ("event_id", L), ("run_id", S), ("event_type", S), ("event_time", T),
        ("pipeline_code", S), ("target_layer", S), ("target_table", S), ("operation", S),
        ("status", S), ("rows_read", L), ("rows_inserted", L), ("rows_updated", L),
        ("rows_deleted", L), ("rows_quarantined", L), ("error_message", S),
        ("executed_by", S)),
    "pipelines": _typed(
        ("pipeline_id", L), ("source_system_id", L), ("pipeline_code", S),
        ("pipeline_name", S), ("description", S), ("ingestion_pattern", S),
        ("schedule_type", S), ("schedule_expression", S), ("target_bronze_table", S),
        ("target_silver_table", S), ("target_gold_tables", S), ("job_id", S),
        ("managing_owner", S), ("sla_minutes", I), ("is_active", B), ("created_at", T),
        ("updated_at", T)),
    "data_contracts": _typed(
        ("contract_id", L), ("source_system_id", L), ("pipeline_id", L),
        ("contract_version", I), ("contract_status", S), ("schema_definition", S),
        ("delivery_sla_minutes", I), ("freshness_sla_minutes", I), ("volume_expectation", S),
        ("breaking_change_policy", S), ("owner", S), ("effective_date", D),
        ("expiration_date", D), ("notes", S), ("created_at", T), ("updated_at", T)),
    "key_registry": _typed(
        ("key_id", L), ("source_system_id", L), ("key_name", S), ("key_aliases", S),
        ("key_type", S), ("data_type", S), ("example_values", S), ("source_table", S),
        ("source_column", S), ("lake_table", S), ("lake_column", S), ("description", S),
        ("is_active", B), ("created_at", T), ("updated_at", T)),
    "key_crosswalk": _typed(
        ("crosswalk_id", L), ("from_key_id", L), ("to_key_id", L), ("mapping_type", S),
        ("mapping_confidence", S), ("transformation_rule", S), ("conditions", S),
        ("bidirectional", B), ("validated_by", S), ("validation_date", D), ("is_active", B),
        ("created_at", T), ("updated_at", T)),
    "quality_rules": _typed(
        ("rule_id", L), ("rule_code", S), ("rule_name", S), ("target_table", S),
        ("target_column", S), ("rule_expression", S), ("rule_type", S), ("severity", S),
        ("layer", S), ("owner", S), ("is_active", B), ("created_at", T), ("updated_at", T)),
    "ingestion_pipeline_steps": _typed(
        ("step_id", L), ("pipeline_id", L), ("step_sequence", I), ("step_name", S),
        ("step_type", S), ("description", S), ("executor", S), ("executor_owner", S),
        ("input_reference", S), ("output_reference", S), ("key_columns_used", S),
        ("error_handling", S), ("created_at", T), ("updated_at", T)),
    "consumers": _typed(
        ("consumer_id", L), ("consumer_name", S), ("consumer_type", S), ("consuming_tables", S),
        ("owning_team", S), ("contact", S), ("access_method", S), ("criticality", S),
        ("freshness_requirement", S), ("notification_channel", S), ("is_active", B),
        ("created_at", T), ("updated_at", T)),
    "retention_policies": _typed(
        ("policy_id", L), ("target_table", S), ("layer", S), ("retention_days", I),
        ("time_travel_days", I), ("log_retention_days", I), ("archive_after_days", I),
        ("purge_after_days", I), ("vacuum_strategy", S), ("regulatory_basis", S), ("owner", S),
        ("is_active", B), ("created_at", T), ("updated_at", T)),
    "extraction_filters": _typed(
        ("filter_id", L), ("source_system_id", L), ("filter_type", S), ("filter_value", S),
        ("is_active", B), ("rationale", S), ("decided_by", S), ("effective_date", D),
        ("expiration_date", D), ("created_at", T), ("updated_at", T)),
}

RAW_FEEDS = ["enterprise_raw", "entity_raw", "asset_raw", "security_raw", "market_raw", "txn_raw"]


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def data_version(spark: SparkSession, root: str, names: list[str] | None = None) -> str:
    """A digest of the files that a data folder's tables consist of.

    It changes when files are added, removed or rewritten: it covers their
    paths, their total size and the time at which each table last changed.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    digest = hashlib.sha256(root.encode())
    for name in names or sorted(SCHEMAS):
        path = hadoop.Path(table_path(root, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            files = sorted(read_table(spark, root, name).inputFiles())
            state = (files, fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime())
            digest.update(repr((name, state)).encode())
    return digest.hexdigest()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw, log or catalog table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def bronze_scan(df: DataFrame, record_type: str | None = None,
                batch_id: str | None = None) -> DataFrame:
    """One record kind of a raw feed, optionally one batch; no batch means all history.

    Both are plain filters, so they reach the Parquet scan (and prune
    partitions when the raw table is partitioned by batch).
    """
    from pyspark.sql import functions as F
    if record_type is not None:
        df = df.filter(F.col("_record_type") == record_type)
    if batch_id is not None:
        df = df.filter(F.col("_batch_id") == batch_id)
    return df
