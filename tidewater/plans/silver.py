"""Silver conform steps: raw feed rows to typed, validated, keyed silver tables.

A step scans one record kind of a raw feed, cleans and types every column in
one projection, keeps the newest version per key, checks parent keys and
rules, merges the passing rows into the silver table by row hash and writes
one quarantine row per (record, failed rule). ``SilverRun`` runs the steps in
dependency order, writing each table once under the run's state folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.hashing import row_hash
from tidewater.operators.dedup import dedup_latest, latest_where_repeated
from tidewater.operators.match import IDENTIFIERS, cascade_match
from tidewater.operators.merge import INSERT, UNCHANGED, UPDATE, IGNORED, merge_newer, merge_on_hash
from tidewater.operators.rules import (
    QUARANTINE_COLUMNS, Rule, failed_rules, merge_quarantine, quarantine_rows,
)
from tidewater.plans import silver_specs as specs
from tidewater.plans.store import MONTH, Warehouse, by_month, run_in_waves, step_lock
from tidewater.session import broadcast_if_small, fits_broadcast
from tidewater.sources.raw import RAW_FEEDS, data_version, read_table

DEFAULT_NOW = "2026-01-01 00:00:00"
# Tables that grow with time, and the date by whose month a lasting warehouse stores them.
MONTHLY = {"position_transaction": "as_of_date", "ws_online_pricing": "price_date"}
MATCH_COLUMNS = ["_wso_match_status", "_wso_match_key", "_wso_match_confidence"]


def ts(value: str):
    """A timestamp literal without time zone."""
    return F.lit(value).cast("timestamp_ntz")


def all_rules(spec: specs.ConformSpec) -> list[Rule]:
    rules = spec.rules()
    if spec.null_key_rule:
        key = F.col(spec.keys[0])
        rules = [Rule(spec.null_key_rule, key.isNull(),
                      f"{spec.keys[0]} is NULL after cleaning and key translation")] + rules
    return rules


def of_kind(spec: specs.ConformSpec, raw: DataFrame) -> DataFrame:
    """The rows of the record kind that a step reads."""
    return raw if spec.record_type is None else raw.filter(F.col("_record_type") == spec.record_type)


def typed(spec: specs.ConformSpec, records: DataFrame, payload: bool = True) -> DataFrame:
    """Typed columns of raw records, with landing columns and (as ``payload``) raw values kept."""
    return records.select(*[expr.alias(name) for name, expr in spec.columns],
                          *[expr.alias(name) for name, expr in spec.sources],
                          "_record_id", "_batch_id", "_ingested_at",
                          *([F.struct(*spec.raw_columns).alias("_raw")] if payload else []))


def clean(spec: specs.ConformSpec, raw: DataFrame, payload: bool = True) -> DataFrame:
    """Typed columns of one record kind."""
    return typed(spec, of_kind(spec, raw), payload)


def keyed(spec: specs.ConformSpec, raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """One record kind's raw values with its cleaned merge key, and the names of the key's columns.

    Versions are told apart on raw values, so that no row carries them twice through a shuffle.
    """
    columns, names = dict(spec.columns), [f"_key_{i}" for i in range(len(spec.keys))]
    return of_kind(spec, raw).select(*[columns[k].alias(name) for k, name in zip(spec.keys, names)],
                                     *spec.raw_columns, "_record_id", "_batch_id", "_ingested_at"), names


def check(spec: specs.ConformSpec, cleaned: DataFrame, parents: dict[str, DataFrame],
          parent_rows: dict[str, int] | None = None) -> DataFrame:
    """Add parent-existence flags and the array of failed rule codes.

    A parent key set whose row count is known and within the broadcast bound
    is broadcast, so the (possibly skewed) child rows are not shuffled.
    """
    df = cleaned
    for p in spec.parents:
        known = parents[p.step].select(F.col(p.parent_key).alias("_parent_key"),
                                       F.lit(True).alias(p.flag))
        known = broadcast_if_small(cleaned.sparkSession, known,
                                   (parent_rows or {}).get(p.step))
        df = df.join(known, df[p.column] == known["_parent_key"], "left").drop("_parent_key")
    return df.withColumn("_failed", failed_rules(all_rules(spec)))


def stage(spec: specs.ConformSpec, raw: DataFrame, parents: dict[str, DataFrame],
          parent_rows: dict[str, int] | None = None, payload: bool = True) -> DataFrame:
    """Clean, keep the newest version per key, then validate (dedup comes first)."""
    return check(spec, typed(spec, dedup_latest(*keyed(spec, raw)), payload), parents, parent_rows)


def enrich_security(valid: DataFrame, market: DataFrame) -> DataFrame:
    """Match securities to market records and fill missing identifiers from the match."""
    matched = cascade_match(valid, market)
    for c in IDENTIFIERS:
        matched = matched.withColumn(c, F.coalesce(F.col(c), F.col("_match")[c]))
    return matched.drop("_match")


def finalize(spec: specs.ConformSpec, valid: DataFrame, now: str,
             conformed_at=None) -> DataFrame:
    """Silver columns in table order, with lineage and the row hash."""
    business = spec.business + [c for c in spec.extra_hash if c in valid.columns]
    return valid.select(
        *business, *[name for name, _ in spec.sources],
        F.lit(spec.source_system_id).cast("int").alias("_source_system_id"),
        F.col("_record_id").alias("_bronze_record_id"),
        F.col("_ingested_at").alias("_source_modified_at"),
        (conformed_at if conformed_at is not None else ts(now)).alias("_conformed_at"),
        row_hash(*business).alias("_row_hash"))


def silver_rows(spec: specs.ConformSpec, staged: DataFrame, parents: dict[str, DataFrame],
                now: str, conformed_at=None) -> DataFrame:
    valid = staged.filter(F.size("_failed") == 0)
    if spec.step == "security":
        valid = enrich_security(valid, parents["ws_online_security"])
    return finalize(spec, valid, now, conformed_at)


def quarantine_of(spec: specs.ConformSpec, staged: DataFrame, now: str) -> DataFrame:
    return quarantine_rows(staged, all_rules(spec), spec.table, F.col("_raw"), now)


class SilverRun:
    """The silver tables of one run over a raw data folder.

    ``previous`` is the state the run merges into (None: empty state).
    ``ingested_before`` restricts the raw rows to those landed earlier.
    ``batches`` restricts them to the given batch ids. ``root`` places the run
    in a folder of its own instead of one named by its inputs; its merges then
    keep track of when each key was last seen and ignore older versions. With
    ``files``, a folder that all loads share, tables that grow with time lie
    there by month, and a load writes only the months whose rows it changes.
    Tables are built on demand in dependency order and written once; a run
    with the same inputs and parameters reuses them.
    """

    def __init__(self, spark: SparkSession, raw_root: str, now: str = DEFAULT_NOW,
                 ingested_before: str | None = None, previous: "SilverRun | None" = None,
                 label: str = "silver", parents_from: "SilverRun | None" = None,
                 batches: list[str] | None = None, root: str | None = None,
                 files: str | None = None):
        self.spark = spark
        self.raw_root = raw_root.rstrip("/")
        self.now = now
        self.ingested_before = ingested_before
        self.previous = previous
        self.parents_from = parents_from
        self.batches = batches
        self.tracks_age = root is not None
        self.files = files
        self.wh = Warehouse(spark, root) if root else Warehouse.for_run(
            spark, label, data_version(spark, self.raw_root, RAW_FEEDS), now, ingested_before,
            previous.wh.root if previous else None,
            parents_from.wh.root if parents_from else None)

    def raw(self, feed: str) -> DataFrame:
        df = read_table(self.spark, self.raw_root, feed)
        if self.ingested_before:
            df = df.filter(F.col("_ingested_at") < ts(self.ingested_before))
        if self.batches is not None:
            df = df.filter(F.col("_batch_id").isin(self.batches))
        return df

    # ------------------------------------------------------------------ steps
    def table(self, step: str) -> DataFrame:
        """The silver table of a step, building it (and its parents) if needed."""
        self.ensure(step)
        return self.wh.read(f"silver/{step}")

    def quarantine_table(self, step: str) -> DataFrame:
        self.ensure(step)
        return self.wh.read(f"quarantine/{step}")

    def parent_table(self, step: str) -> DataFrame:
        if self.parents_from is not None:
            return self.parents_from.table(step)
        return self.table(step)

    def parent_rows(self, step: str) -> int | None:
        run = self.parents_from or self
        return run.ensure(step).get("rows_total")

    def ensure(self, step: str) -> dict:
        with step_lock(self.wh, step):
            done = self.wh.step_done(step)
            if done is not None:
                return done
            for dep in specs.DEPENDS.get(step, []):
                if self.parents_from is None:
                    self.ensure(dep)
            return self._run(step)

    def metrics(self, step: str) -> dict:
        return self.ensure(step)

    def _run(self, step: str) -> dict:
        spec = specs.SPECS[step]()
        run_id = uuid.uuid4().hex
        info = {"pipeline_code": "SILVER_CONFORM", "layer": "SILVER", "table": spec.table,
                "operation": "MERGE"}
        self.wh.log_event(run_id, "START", info, "RUNNING")
        try:
            metrics = self._conform(spec)
        except Exception as exc:
            self.wh.log_event(run_id, "FINISH", info, "FAILED", error=str(exc))
            raise
        self.wh.log_event(run_id, "FINISH", info, "SUCCESS", metrics)
        self.wh.mark_done(step, metrics)
        return metrics

    def _conform(self, spec: specs.ConformSpec) -> dict:
        parents = {p.step: self.parent_table(p.step) for p in spec.parents}
        if spec.step == "security":
            parents["ws_online_security"] = self.parent_table("ws_online_security")
        rows = {p.step: self.parent_rows(p.step) for p in spec.parents}
        latest, cached = latest_where_repeated(*keyed(spec, self.raw(spec.feed)))
        staged = check(spec, typed(spec, latest), parents, rows)
        try:
            new_rows = silver_rows(spec, staged, parents, self.now)
            merged = self._merge(spec, new_rows)

            stage_obs = Observation(f"stage_{spec.step}_{uuid.uuid4().hex[:6]}")
            observed = staged.select("_failed", "_raw", "_record_id", "_batch_id", "_ingested_at").observe(
                stage_obs, F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.size("_failed") > 0).alias("records_quarantined"),
                F.coalesce(F.sum(F.size("_failed")), F.lit(0)).alias("rule_failures"))
            fresh = quarantine_of(spec, observed, self.now)
            existing = self._previous(f"quarantine/{spec.step}")
            self.wh.write(merge_quarantine(existing, fresh).select(*QUARANTINE_COLUMNS),
                          f"quarantine/{spec.step}")
        finally:
            for df in cached:
                df.unpersist()
        return {"target_table": spec.table, **stage_obs.get, **merged}

    def _merge(self, spec: specs.ConformSpec, new_rows: DataFrame) -> dict:
        """Merge conformed rows into the previous state of their table; returns the counts."""
        name, target = f"silver/{spec.step}", self._previous(f"silver/{spec.step}")
        if self.tracks_age:
            new_rows = new_rows.withColumn("_last_seen_at", F.col("_source_modified_at"))
        if self.files is None or spec.step not in MONTHLY:
            merged = merge_newer(target, new_rows, spec.keys) if self.tracks_age else merge_on_hash(target, new_rows, spec.keys)
            return self._counted(merged, lambda df: self.wh.write(df, name))
        months, kept, placed = None, 0, None
        if target is not None:
            columns = new_rows.columns
            new_rows = (self.wh.write(new_rows.drop("_row_hash"), f"work/{spec.step}")
                        .withColumn("_row_hash", row_hash(*spec.business)).select(*columns))
            kept = self.previous.ensure(spec.step)["rows_total"]
            if new_rows.isEmpty():
                self.wh.adopt(name, self.previous.wh)
                return {**dict.fromkeys(("rows_inserted", "rows_updated", "rows_unchanged", "rows_ignored"), 0), "rows_total": kept}
            known = self._known_keys(spec, new_rows, target)
            months = [r[0] for r in known.select(MONTH).distinct().collect()]
            target = target.filter(F.col(MONTH).isin(*months))
            keys, number = known.select(*spec.keys), known.count()
            if fits_broadcast(self.spark, keys, number):
                keys = F.broadcast(keys)
                placed = by_month(target.join(keys, spec.keys, "left_anti").select(*new_rows.columns), MONTHLY[spec.step])
                unseen = new_rows.join(keys, spec.keys, "left_anti").withColumn("_action", F.lit(INSERT))
                target, new_rows = (df.join(keys, spec.keys, "left_semi") for df in (target, new_rows))
                kept -= number
            else:
                kept -= target.count()
        merged = merge_newer(target, new_rows, spec.keys)
        counts = self._counted(merged if placed is None else merged.unionByName(unseen), lambda df: self.wh.grow(
            by_month(df, MONTHLY[spec.step]), name, f"{self.files}/{spec.step}", [MONTH], self.previous and self.previous.wh, months,
            placed=placed, derived={"_row_hash": row_hash(*spec.business)}))
        return {**counts, "rows_total": counts["rows_total"] + kept}

    def _counted(self, merged: DataFrame, write) -> dict:
        obs = Observation(f"merge_{uuid.uuid4().hex[:6]}")
        write(merged.observe(obs, *[F.count_if(F.col("_action") == a).alias(f"rows_{name}") for a, name in (
            (INSERT, "inserted"), (UPDATE, "updated"), (UNCHANGED, "unchanged"), (IGNORED, "ignored"))],
            F.count(F.lit(1)).alias("rows_total")).drop("_action"))
        return obs.get

    def _known_keys(self, spec: specs.ConformSpec, new_rows: DataFrame, target: DataFrame) -> DataFrame:
        """The keys of the new rows that the target has, with the months of their rows there.

        A merge can change the rows of these months only. New keys are added to theirs.
        """
        keys = broadcast_if_small(self.spark, new_rows.select(*spec.keys), new_rows.count())
        return self.wh.write(target.select(*spec.keys, MONTH).join(keys, spec.keys, "left_semi"), f"work/{spec.step}_known")

    def _previous(self, name: str) -> DataFrame | None:
        if self.previous is None:
            return None
        step = name.split("/", 1)[1]
        self.previous.ensure(step)
        return self.previous.wh.read(name)

    # ---------------------------------------------------------------- reports
    def run_all(self, only: str | None = None,
                blocked_feeds: set[str] | None = None) -> list[dict]:
        """Run every step (or one feed group) in dependency order.

        Steps reading a feed in ``blocked_feeds`` (for example feeds whose data
        contract verdict is BLOCK) are not run, nor are steps that need them.
        """
        steps = specs.GROUPS[only] if only else list(specs.SPECS)
        blocked = {s for s in specs.SPECS if specs.SPECS[s]().feed in (blocked_feeds or set())}
        changed = True
        while changed:
            extra = {s for s, deps in specs.DEPENDS.items() if set(deps) & blocked} - blocked
            changed = bool(extra)
            blocked |= extra
        return run_in_waves([s for s in steps if s not in blocked], specs.DEPENDS, self.ensure)

    def quarantine(self, steps: list[str] | None = None) -> DataFrame:
        """The quarantine table: all steps' quarantine rows."""
        steps = steps or list(specs.SPECS)
        return reduce(DataFrame.unionByName, [self.quarantine_table(s) for s in steps])


METRIC_COLUMNS = ["target_table", "rows_read", "rows_inserted", "rows_updated",
                  "rows_unchanged", "records_quarantined", "rule_failures"]


def metrics_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Per-step load metrics as a DataFrame (one row per step)."""
    schema = ("target_table string, rows_read bigint, rows_inserted bigint, "
              "rows_updated bigint, rows_unchanged bigint, records_quarantined bigint, "
              "rule_failures bigint")
    return spark.createDataFrame([tuple(r[c] for c in METRIC_COLUMNS) for r in rows], schema)
