"""Row rules and the quarantine split.

A rule is a failure condition with an optional guard: the rule is checked
only where the guard is true. A condition that evaluates to NULL counts as a
failure, so three-valued logic never lets a bad row through. All rules of a
table are evaluated in one projection into an array of failed rule codes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARANTINE_COLUMNS = [
    "source_table", "source_record_id", "failed_rule", "failure_detail", "raw_payload",
    "resolution_status", "quarantined_at", "resolved_at", "_batch_id", "_ingested_at",
]


@dataclass(frozen=True)
class Rule:
    code: str
    fails: Column
    detail: str
    guard: Column | None = None

    def failure(self) -> Column:
        hit = F.coalesce(self.fails, F.lit(True))
        if self.guard is not None:
            hit = F.coalesce(self.guard, F.lit(False)) & hit
        return hit


def failed_rules(rules: list[Rule]) -> Column:
    """Array of the codes of the rules a row fails, in rule order."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(r.failure(), F.lit(r.code)) for r in rules]))


def rule_details(rules: list[Rule]) -> Column:
    """Map from rule code to its failure description."""
    pairs = []
    for r in rules:
        pairs += [F.lit(r.code), F.lit(r.detail)]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")


def quarantine_rows(staged: DataFrame, rules: list[Rule], source_table: str,
                    raw: Column, now, failed_col: str = "_failed") -> DataFrame:
    """One quarantine row per (record, failed rule), status PENDING.

    The payload is the record's raw values (the ``raw`` struct) as JSON, NULLs
    included.
    """
    details = rule_details(rules)
    payload = F.to_json(raw, {"ignoreNullFields": "false"})
    return (staged.filter(F.size(failed_col) > 0)
            .select(F.lit(source_table).alias("source_table"),
                    F.col("_record_id").alias("source_record_id"),
                    F.explode(failed_col).alias("failed_rule"),
                    payload.alias("raw_payload"), "_batch_id", "_ingested_at")
            .select("source_table", "source_record_id", "failed_rule",
                    details[F.col("failed_rule")].alias("failure_detail"), "raw_payload",
                    F.lit("PENDING").alias("resolution_status"),
                    F.lit(now).cast("timestamp_ntz").alias("quarantined_at"),
                    F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
                    "_batch_id", "_ingested_at"))


def merge_quarantine(existing: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Add quarantine rows whose (table, record, rule) is not already present.

    Re-running a load therefore adds nothing, and an existing row keeps its
    status and time.
    """
    if existing is None:
        return new_rows
    key = ["source_table", "source_record_id", "failed_rule"]
    fresh = new_rows.join(existing.select(*key), key, "left_anti")
    return existing.select(*QUARANTINE_COLUMNS).unionByName(fresh.select(*QUARANTINE_COLUMNS))
