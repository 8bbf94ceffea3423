"""Gold loads: dimensions with stable surrogate keys, ownership bridges and facts.

Dimensions are type 1: a load inserts new enterprise keys with the next
surrogate keys, overwrites rows whose silver hash changed and deletes nothing.
Bridges upsert on both surrogate keys and the effective date; the transaction
fact appends unseen transaction ids; the position fact and the position-team
bridge are rebuilt whole. ``GoldRun`` runs the eleven loads in dependency
order over a ``SilverRun``, writing each table once under its state folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.functions.hashing import row_hash
from tidewater.operators.keys import number_new_keys
from tidewater.operators.merge import INSERT, UPDATE, append_new, merge_on_columns, merge_on_hash
from tidewater.plans.silver import DEFAULT_NOW, SilverRun, ts
from tidewater.plans.store import MONTH, Warehouse, by_month, run_in_waves, step_lock
from tidewater.session import broadcast_if_small, fits_broadcast

AUDIT_COLUMNS = ["created_date", "created_by", "modified_date", "modified_by"]
ALLOCATION_TOLERANCE = 0.001


@dataclass
class DimensionSpec:
    step: str
    table: str
    silver: str
    ek: str
    sk: str
    attributes: list[str]
    # (silver column, parent dimension step, parent enterprise key, parent surrogate key)
    parents: list[tuple[str, str, str, str]] = field(default_factory=list)


DIMENSIONS = {
    "investment_team_dimension": DimensionSpec(
        "investment_team_dimension", "gold.investment_team_dimension", "investment_team",
        "investment_team_enterprise_key", "investment_team_key",
        ["investment_team_name", "investment_team_short_name", "start_date", "stop_date"]),
    "entity_dimension": DimensionSpec(
        "entity_dimension", "gold.entity_dimension", "entity", "entity_enterprise_key",
        "entity_key",
        ["entity_name", "entity_short_name", "entity_legal_name", "entity_type",
         "entity_status", "incorporation_jurisdiction", "incorporation_date"]),
    "asset_dimension": DimensionSpec(
        "asset_dimension", "gold.asset_dimension", "asset", "asset_enterprise_key", "asset_key",
        ["asset_name", "asset_short_name", "asset_legal_name", "asset_type", "asset_subtype",
         "asset_status", "location_country", "location_region", "acquisition_date",
         "last_valuation_date", "last_valuation_amount", "last_valuation_currency"]),
    "portfolio_group_dimension": DimensionSpec(
        "portfolio_group_dimension", "gold.portfolio_group_dimension", "portfolio_group",
        "portfolio_group_enterprise_key", "portfolio_group_key",
        ["portfolio_group_name", "portfolio_group_short_name", "portfolio_group_description",
         "investment_team_key", "vintage_year", "strategy", "committed_capital",
         "committed_capital_currency", "fund_status"],
        [("investment_team_enterprise_key", "investment_team_dimension",
          "investment_team_enterprise_key", "investment_team_key")]),
    "portfolio_dimension": DimensionSpec(
        "portfolio_dimension", "gold.portfolio_dimension", "portfolio",
        "portfolio_enterprise_key", "portfolio_key",
        ["portfolio_name", "portfolio_short_name", "portfolio_group_key"],
        [("portfolio_group_enterprise_key", "portfolio_group_dimension",
          "portfolio_group_enterprise_key", "portfolio_group_key")]),
    "security_dimension": DimensionSpec(
        "security_dimension", "gold.security_dimension", "security",
        "security_enterprise_key", "security_key",
        ["security_type", "security_group", "security_name", "security_status",
         "investment_team_key", "entity_key", "asset_key", "bank_loan_id", "cusip", "isin",
         "ticker"],
        [("investment_team_enterprise_key", "investment_team_dimension",
          "investment_team_enterprise_key", "investment_team_key"),
         ("entity_enterprise_key", "entity_dimension", "entity_enterprise_key", "entity_key"),
         ("asset_enterprise_key", "asset_dimension", "asset_enterprise_key", "asset_key")]),
}

BRIDGES = {
    "portfolio_entity_bridge": ("gold.portfolio_entity_bridge", "portfolio_entity_ownership",
                                ("portfolio_enterprise_key", "portfolio_dimension",
                                 "portfolio_enterprise_key", "portfolio_key"),
                                ("entity_enterprise_key", "entity_dimension",
                                 "entity_enterprise_key", "entity_key")),
    "entity_asset_bridge": ("gold.entity_asset_bridge", "entity_asset_ownership",
                            ("entity_enterprise_key", "entity_dimension",
                             "entity_enterprise_key", "entity_key"),
                            ("asset_enterprise_key", "asset_dimension",
                             "asset_enterprise_key", "asset_key")),
}

GOLD_STEPS = ["investment_team_dimension", "entity_dimension", "asset_dimension",
              "portfolio_group_dimension", "portfolio_dimension", "security_dimension",
              "portfolio_entity_bridge", "entity_asset_bridge", "position_transactions_fact",
              "position_fact", "position_team_bridge"]

GOLD_TABLES = {s: f"gold.{s}" for s in GOLD_STEPS}

DEPENDS = {
    "portfolio_group_dimension": ["investment_team_dimension"],
    "portfolio_dimension": ["portfolio_group_dimension"],
    "security_dimension": ["investment_team_dimension", "entity_dimension", "asset_dimension"],
    "portfolio_entity_bridge": ["portfolio_dimension", "entity_dimension"],
    "entity_asset_bridge": ["entity_dimension", "asset_dimension"],
    "position_transactions_fact": ["portfolio_dimension", "entity_dimension",
                                   "security_dimension"],
    "position_fact": ["position_transactions_fact"],
    "position_team_bridge": ["position_fact", "security_dimension"],
}

POSITION_GRAIN = ["portfolio_key", "entity_key", "security_key", "as_of_date", "transaction_type"]
AMOUNTS = ["transaction_amount_portfolio", "transaction_amount_local", "transaction_amount_usd"]
FACT_PARENTS = [
    ("portfolio_enterprise_key", "portfolio_dimension", "portfolio_enterprise_key", "portfolio_key"),
    ("entity_enterprise_key", "entity_dimension", "entity_enterprise_key", "entity_key"),
    ("security_enterprise_key", "security_dimension", "security_enterprise_key", "security_key")]


def with_parents(df: DataFrame, lookups, dims: dict[str, DataFrame],
                 dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Attach parent surrogate keys by left joins, and ``_resolved``: whether all were found.

    Dimensions of a known size within the broadcast bound are broadcast; larger
    ones are joined with a shuffle.
    """
    for col, dim_step, ek, sk in lookups:
        dim = broadcast_if_small(df.sparkSession,
                                 dims[dim_step].select(F.col(ek).alias("_lk"), F.col(sk)),
                                 (dim_rows or {}).get(dim_step))
        df = df.join(dim, F.col(col) == F.col("_lk"), "left").drop("_lk")
    ok = F.lit(True)
    for *_, sk in lookups:
        ok = ok & F.col(sk).isNotNull()
    return df.withColumn("_resolved", ok)


def resolve(df: DataFrame, lookups, dims: dict[str, DataFrame],
            dim_rows: dict[str, int] | None = None) -> tuple[DataFrame, int]:
    """Rows with their parents' surrogate keys; those with an unresolved one are left out and counted."""
    if not lookups:
        return df, 0
    flagged = with_parents(df, lookups, dims, dim_rows)
    unresolved = flagged.agg(F.count_if(~F.col("_resolved"))).first()[0]
    return flagged.filter("_resolved").drop("_resolved"), unresolved


class GoldRun:
    """The gold tables built from one silver run."""

    def __init__(self, silver: SilverRun, now: str = DEFAULT_NOW, actor: str = "loader",
                 previous: "GoldRun | None" = None, label: str = "gold",
                 root: str | None = None, facts: str | None = None):
        self.silver = silver
        self.spark = silver.spark
        self.now = now
        self.actor = actor
        self.previous = previous
        self.facts = facts        # a folder to which all loads add their transactions, by month
        self.wh = Warehouse(self.spark, root) if root else Warehouse.for_run(
            self.spark, label, silver.wh.root, now, actor, previous.wh.root if previous else None)

    def table(self, step: str) -> DataFrame:
        self.ensure(step)
        return self.wh.read(f"gold/{step}")

    def ensure(self, step: str) -> dict:
        with step_lock(self.wh, step):
            done = self.wh.step_done(step)
            if done is not None:
                return done
            for dep in DEPENDS.get(step, []):
                self.ensure(dep)
            rows_read = self._rows_read(step)
            run_id = uuid.uuid4().hex
            info = {"pipeline_code": "GOLD_LOAD", "layer": "GOLD", "table": GOLD_TABLES[step],
                    "operation": "REBUILD" if step in ("position_fact", "position_team_bridge")
                    else "MERGE"}
            self.wh.log_event(run_id, "START", info, "RUNNING")
            try:
                metrics = self._load(step)
            except Exception as exc:
                self.wh.log_event(run_id, "FINISH", info, "FAILED", error=str(exc))
                raise
            metrics = {"target_table": GOLD_TABLES[step], "rows_read": rows_read, **metrics}
            self.wh.log_event(run_id, "FINISH", info, "SUCCESS", metrics)
            self.wh.mark_done(step, metrics)
            return metrics

    def run_all(self) -> list[dict]:
        return run_in_waves(GOLD_STEPS, DEPENDS, self.ensure)

    def _rows_read(self, step: str) -> int:
        """Rows of the table that a step loads from, which is built first if needed."""
        if step == "position_fact":
            return self.ensure("position_transactions_fact")["rows_total"]
        if step == "position_team_bridge":
            return self.ensure("position_fact")["rows_total"]
        source = (DIMENSIONS[step].silver if step in DIMENSIONS
                  else BRIDGES[step][1] if step in BRIDGES else "position_transaction")
        return self.silver.ensure(source)["rows_total"]

    def _previous(self, step: str) -> DataFrame | None:
        if self.previous is None:
            return None
        return self.previous.table(step)

    def _audit(self) -> list:
        now, actor = ts(self.now), F.lit(self.actor)
        return [now.alias("created_date"), actor.alias("created_by"),
                now.alias("modified_date"), actor.alias("modified_by")]

    def _rows(self, dims: dict[str, DataFrame]) -> dict[str, int]:
        return {step: self.ensure(step).get("rows_total") for step in dims}

    def _write_merge(self, merged: DataFrame, step: str) -> dict:
        obs = Observation(f"gold_{step}_{uuid.uuid4().hex[:6]}")
        merged = merged.observe(obs, F.count_if(F.col("_action") == INSERT).alias("ins"),
                                F.count_if(F.col("_action") == UPDATE).alias("upd"),
                                F.count(F.lit(1)).alias("total"))
        self.wh.write(merged.drop("_action"), f"gold/{step}")
        return {"rows_inserted": obs.get["ins"], "rows_updated": obs.get["upd"],
                "rows_total": obs.get["total"]}

    def _load(self, step: str) -> dict:
        if step in DIMENSIONS:
            return self._dimension(DIMENSIONS[step])
        if step in BRIDGES:
            return self._bridge(step, *BRIDGES[step])
        return getattr(self, f"_{step}")()

    # ------------------------------------------------------------- dimensions
    def _dimension(self, spec: DimensionSpec) -> dict:
        silver = self.silver.table(spec.silver)
        dims = {p[1]: self.table(p[1]) for p in spec.parents}
        resolved, unresolved = resolve(silver, spec.parents, dims, self._rows(dims))
        incoming = resolved.select(F.lit(None).cast("bigint").alias(spec.sk), spec.ek,
                                   *spec.attributes, "_row_hash", *self._audit())
        existing = self._previous(spec.step)
        keep_created = {c: F.col("_t")[c] for c in (spec.sk, "created_date", "created_by")}
        merged = merge_on_hash(existing, incoming, [spec.ek], on_update=keep_created)
        base = 0
        if existing is not None:
            base = existing.agg(F.max(spec.sk)).first()[0] or 0
        known = merged.filter(F.col("_action") != INSERT)
        numbered = number_new_keys(
            merged.filter(F.col("_action") == INSERT).drop(spec.sk), spec.ek, spec.sk, base,
            lambda df, name: self.wh.write(df, f"work/{spec.step}{name}"),
            int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        out = known.unionByName(numbered.select(*known.columns))
        metrics = self._write_merge(out, spec.step)
        metrics["rows_unresolved"] = unresolved
        return metrics

    # ---------------------------------------------------------------- bridges
    def _bridge(self, step: str, table: str, silver_step: str, owner, owned) -> dict:
        stakes = self.silver.table(silver_step)
        dims = {owner[1]: self.table(owner[1]), owned[1]: self.table(owned[1])}
        resolved, unresolved = resolve(stakes, [owner, owned], dims, self._rows(dims))
        keys = [owner[3], owned[3], "effective_date"]
        incoming = resolved.select(*keys[:2], "ownership_pct", "effective_date", "end_date",
                                   F.lit(2).cast("int").alias("source_system_key"),
                                   *self._audit())
        keep_created = {c: F.col("_t")[c] for c in ("created_date", "created_by")}
        merged = merge_on_columns(self._previous(step), incoming, keys,
                                  ["ownership_pct", "end_date"], on_update=keep_created)
        metrics = self._write_merge(merged, step)
        metrics["rows_unresolved"] = unresolved
        return metrics

    # ------------------------------------------------------------------ facts
    def _position_transactions_fact(self) -> dict:
        txns = self.silver.table("position_transaction")
        dims = {d: self.table(d) for _, d, _, _ in FACT_PARENTS}
        resolved, unresolved = resolve(txns, FACT_PARENTS, dims, self._rows(dims))
        incoming = transaction_rows(resolved).select(
            "*", ts(self.now).alias("created_date"), F.lit(self.actor).alias("created_by"))
        if self.facts:
            rows = self._rows(dims)
            in_place = self.silver.files is not None and all(
                fits_broadcast(self.spark, dims[d].select(ek, sk), rows[d]) for _, d, ek, sk in FACT_PARENTS)
            return {**self._add_transactions(incoming, in_place), "rows_unresolved": unresolved}
        merged = append_new(self._previous("position_transactions_fact"), incoming,
                            ["position_transaction_fact_key"])
        metrics = self._write_merge(merged, "position_transactions_fact")
        metrics["rows_unresolved"] = unresolved
        return metrics

    def _add_transactions(self, incoming: DataFrame, in_place: bool) -> dict:
        """Write only transactions whose id is not yet in the fact, partitioned by month.

        Ids alone are compared, and rows move only where the new ids are too many to
        broadcast. ``in_place`` tells that the incoming rows lie by month as they are read.
        """
        name, key, total = "position_transactions_fact", "position_transaction_fact_key", 0
        if self.previous:
            total = self.previous.ensure(name)["rows_total"]
            held = self.previous.table(name).select(key)
            ids = self.wh.write(incoming.select(key).join(held, key, "left_anti"), f"work/{name}_ids")
            if fits_broadcast(self.spark, ids, number := ids.count()):
                incoming = incoming.join(broadcast_if_small(self.spark, ids, number), key, "left_semi")
            else:
                incoming, in_place = incoming.join(held, key, "left_anti"), False
        obs = Observation(f"fact_{uuid.uuid4().hex[:6]}")
        rows = by_month(incoming).observe(obs, F.count(F.lit(1)).alias("n"))
        self.wh.grow(None if in_place else rows, f"gold/{name}", f"{self.facts}/{name}", [MONTH],
                     self.previous.wh if self.previous else None, placed=rows if in_place else None)
        return {"rows_inserted": obs.get["n"], "rows_updated": 0, "rows_total": total + obs.get["n"]}

    def _write_rebuilt(self, rows: DataFrame, step: str, in_place: bool = False, derived: dict | None = None) -> DataFrame:
        """Write a rebuilt table, by month where the run keeps its facts by month."""
        if self.facts:
            rows = by_month(rows)
            return self.wh.grow(None if in_place else rows, f"gold/{step}", f"{self.facts}/{step}", [MONTH],
                                placed=rows if in_place else None, derived=derived)
        return self.wh.write(rows, f"gold/{step}")

    def _position_fact(self) -> dict:
        fact = self.table("position_transactions_fact")
        rebuilt = position_rows(fact)
        obs = Observation(f"pos_{uuid.uuid4().hex[:6]}")
        rebuilt = rebuilt.observe(obs, F.count(F.lit(1)).alias("n"))
        self._write_rebuilt(rebuilt, "position_fact", derived=position_derived())
        return {"rows_inserted": obs.get["n"], "rows_updated": 0, "rows_unresolved": 0,
                "rows_total": obs.get["n"]}

    def _position_team_bridge(self) -> dict:
        securities, number = self.table("security_dimension"), self.ensure("security_dimension").get("rows_total")
        bridge = team_bridge_rows(self.table("position_fact"), securities, number)
        obs = Observation(f"ptb_{uuid.uuid4().hex[:6]}")
        written = self._write_rebuilt(bridge.observe(obs, F.count(F.lit(1)).alias("n")), "position_team_bridge",
                                      in_place=fits_broadcast(self.spark, teams_of(securities), number))
        packed = written.select(F.unhex("position_fact_key").alias("position_fact_key"), "allocation_pct")
        off = allocation_check(packed, ["position_fact_key"], "allocation_pct",
                               ALLOCATION_TOLERANCE).count()
        return {"rows_inserted": obs.get["n"], "rows_updated": 0, "rows_unresolved": 0,
                "rows_total": obs.get["n"], "allocation_warnings": off}


def transaction_rows(resolved: DataFrame) -> DataFrame:
    """Silver transactions with their parents' surrogate keys as rows of the transaction fact."""
    return resolved.select(
        F.col("stm_transaction_id").alias("position_transaction_fact_key"),
        "portfolio_key", "entity_key", "security_key", "as_of_date", "transaction_type",
        "transaction_category", "transaction_status",
        F.lit(5).cast("int").alias("source_system_key"),
        F.col("stm_transaction_id").alias("source_system_transaction_id"),
        F.col("transaction_type").alias("source_system_transaction_type"),
        *AMOUNTS, "base_fx_rate", "quantity", "order_id", "order_date", "order_status")


def position_key(*cols) -> F.Column:
    """Identifier of a position grain, stable across rebuilds."""
    return row_hash(*cols)


def position_derived() -> dict[str, F.Column]:
    """The columns of a position that follow from its grain."""
    return {"position_fact_key": position_key(*POSITION_GRAIN)}


def position_rows(fact: DataFrame) -> DataFrame:
    """Daily flows: amounts summed per position grain (NULL when all are NULL)."""
    return (fact.groupBy(*POSITION_GRAIN)
            .agg(*[F.sum(a).cast("decimal(18,4)").alias(a) for a in AMOUNTS])
            .select(*POSITION_GRAIN, position_key(*POSITION_GRAIN).alias("position_fact_key"),
                    F.lit("DAILY_SUMMARY").alias("position_type"), *AMOUNTS))


def teams_of(securities: DataFrame) -> DataFrame:
    return securities.select("security_key", "investment_team_key")


def team_bridge_rows(positions: DataFrame, securities: DataFrame,
                     security_rows: int | None = None) -> DataFrame:
    """Each position allocated wholly to its security's team."""
    teams = broadcast_if_small(positions.sparkSession, teams_of(securities), security_rows)
    return (positions.join(teams, "security_key")
            .select(*POSITION_GRAIN, "position_fact_key", "investment_team_key",
                    F.lit(1).cast("decimal(5,4)").alias("allocation_pct")))


def allocation_check(bridge: DataFrame, group_keys: list[str], weight: str,
                     tolerance: float, count_col: str = "stake_count") -> DataFrame:
    """Groups of a weighted bridge whose weights differ from one by more than ``tolerance``."""
    return (bridge.groupBy(*group_keys)
            .agg(F.sum(weight).alias("weight_sum"), F.count(F.lit(1)).alias(count_col))
            .filter(F.abs(F.col("weight_sum") - F.lit(1)) > F.lit(tolerance)))


def unresolved_rows(gold: GoldRun) -> DataFrame:
    """Silver rows a gold load leaves out, with the parents that did not resolve.

    One row per (target table, record key, missing parent); the record key is
    the silver key, parts joined by '|'.
    """
    loads = []
    for spec in DIMENSIONS.values():
        if spec.parents:
            loads.append((spec.table, spec.silver, [spec.ek], spec.parents))
    for step, (table, silver_step, owner, owned) in BRIDGES.items():
        loads.append((table, silver_step, [owner[0], owned[0], "effective_date"], [owner, owned]))
    loads.append(("gold.position_transactions_fact", "position_transaction", ["stm_transaction_id"], FACT_PARENTS))
    parts = []
    for table, silver_step, keys, lookups in loads:
        df = gold.silver.table(silver_step)
        missing = []
        for col, dim_step, ek, sk in lookups:
            dim = gold.table(dim_step).select(F.col(ek).alias(f"_lk_{col}"),
                                              F.lit(True).alias(f"_ok_{col}"))
            df = df.join(dim, F.col(col) == F.col(f"_lk_{col}"), "left")
            missing.append(F.when(F.col(f"_ok_{col}").isNull(), F.lit(dim_step.replace(
                "_dimension", ""))))
        parts.append(df.select(F.lit(table).alias("target_table"),
                               F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
                               .alias("record_key"),
                               F.explode(F.array_compact(F.array(*missing)))
                               .alias("missing_parent")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
