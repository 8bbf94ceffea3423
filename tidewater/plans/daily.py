"""Daily loads into a named warehouse that outlives runs and releases.

A warehouse remembers which raw batches it has loaded. A load takes the others,
or those asked for, through silver and gold, and merges them into the tables of
the load before it. Every load leaves a complete state. Transactions, prices
and facts lie by month in folders that all loads share: a load adds its new rows
and rewrites only months in which it changes rows.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import restatement
from tidewater.plans.gold import GOLD_TABLES, GoldRun
from tidewater.plans.silver import DEFAULT_NOW, SilverRun
from tidewater.plans.store import Warehouse, locked
from tidewater.session import state_root
from tidewater.sources.raw import RAW_FEEDS, read_table


def raw_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch id and landing time of all raw rows."""
    return reduce(DataFrame.unionByName, [
        read_table(spark, raw_dir, feed).select("_batch_id", "_ingested_at") for feed in RAW_FEEDS])


class DailyWarehouse:
    """A warehouse kept under a name in the shared folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.ledger = Warehouse(spark, f"{state_root(spark)}/tidewater/warehouses/{name}")

    def loads(self) -> list[dict]:
        """All finished loads in order: their batches, run folders and table counts."""
        names = sorted(self.ledger._children("_steps"))
        return [self.ledger.get_json(f"_steps/{n}") for n in names if n.endswith(".json")]

    def _runs(self, raw_dir: str, load: dict, now: str, before: tuple | None) -> tuple[SilverRun, GoldRun]:
        silver, gold = before or (None, None)
        silver = SilverRun(self.spark, raw_dir, now=now, previous=silver, batches=load["batches"],
                           root=load.get("silver", f"{load['root']}/silver"), files=f"{self.ledger.root}/silver")
        return silver, GoldRun(silver, now=now, previous=gold, root=f"{load['root']}/gold", facts=f"{self.ledger.root}/facts")

    def current(self, raw_dir: str) -> tuple[SilverRun, GoldRun] | None:
        """The silver and gold tables as the last load left them."""
        loads = self.loads()
        return self._runs(raw_dir, loads[-1], loads[-1]["now"], None) if loads else None

    def load(self, raw_dir: str, batch_ids: list[str] | None = None, now: str = DEFAULT_NOW) -> DataFrame:
        """Load the raw batches not yet loaded, or those of ``batch_ids`` among them.

        Returns ``target_table``, ``rows_inserted``, ``rows_updated`` and
        ``row_count`` for the 22 silver and gold tables. Without a new batch no
        table changes. A load that was stopped goes on where it stopped.
        """
        with locked():
            loads = self.loads()
            loaded = {b for load in loads for b in load["batches"]}
            landed = {r[0] for r in raw_batches(self.spark, raw_dir).select("_batch_id").distinct().collect()}
            new = sorted(b for b in landed - loaded if batch_ids is None or b in batch_ids)
            if loads and not new:
                rows = [(table, 0, 0, count) for table, _, _, count in loads[-1]["tables"]]
            else:
                digest = hashlib.sha256(repr(new).encode()).hexdigest()[:12]
                load = {"batches": new, "now": now, "root": f"{self.ledger.root}/load-{len(loads) + 1:06d}-{digest}"}
                silver, gold = self._runs(raw_dir, load, now, self.current(raw_dir))
                rows = [(m["target_table"], m["rows_inserted"], m["rows_updated"], m["rows_total"])
                        for m in silver.run_all() + gold.run_all()]
                self.ledger.mark_done(f"load-{len(loads) + 1:06d}", {**load, "tables": rows})
        return self.spark.createDataFrame([tuple(r) for r in rows],
                                          "target_table string, rows_inserted bigint, rows_updated bigint, row_count bigint")

    def restate(self, raw_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
        """Bring corrections of transactions that are already in the fact into gold.

        Returns one row per month of the fact: ``month``, ``corrected_count`` (rows
        replaced, by their new date), ``usd_before`` and ``usd_after``. Without
        corrections no table changes. ``unresolved_corrections`` lists what can't be restated.
        """
        with locked():
            loads = self.loads()
            silver, before = self.current(raw_dir)
            name = f"load-{len(loads) + 1:06d}"
            root = f"{self.ledger.root}/{name}-restated"
            after = GoldRun(silver, now=now, root=f"{root}/gold", facts=before.facts)
            report = restatement.restate(before, after)
            if report is None:
                return restatement.unchanged_months(before)
            counts = {table: after.ensure(step)["rows_total"] for step, table in GOLD_TABLES.items()}
            self.ledger.mark_done(name, {"batches": [], "now": now, "root": root, "silver": silver.wh.root, "tables": [
                (table, 0, 0, counts.get(table, count)) for table, _, _, count in loads[-1]["tables"]]})
        return report

    def unresolved_corrections(self, raw_dir: str) -> DataFrame:
        """Transactions of the fact whose silver row has a parent that doesn't resolve; a restatement leaves them as they are."""
        return restatement.unresolved_corrections(self.current(raw_dir)[1])
