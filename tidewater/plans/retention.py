"""Scheduled maintenance by the retention policies: old rows go to an archive or are deleted.

A table under maintenance is stored in slices of one month and one label, KEEP
or ARCHIVE. A run writes the months that have rows to move, and its new
state becomes visible in one step: the archived rows appear in the archive and
disappear from the table together, so a stopped run neither loses nor doubles any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.hashing import row_hash
from tidewater.plans.gold import position_derived
from tidewater.plans.quality import LANDING_TABLES
from tidewater.plans.runs import gold_run, silver_run
from tidewater.plans.silver_specs import SPECS
from tidewater.plans.store import Warehouse, locked, run_in_waves
from tidewater.sources.raw import data_version, read_table

SLICE = "retention_slice"
KEEP, ARCHIVE, PURGE = "KEEP", "ARCHIVE", "PURGE"
OUTCOME = "target_table string, policy_id bigint, rows_before bigint, rows_kept bigint, rows_archived bigint, rows_purged bigint"


def retention_label(day: Column, as_of: str, archive_after: int | None, purge_after: int | None) -> Column:
    """What becomes of a row of a given date: PURGE beyond one age in days, ARCHIVE beyond the other, else KEEP."""
    age, label = F.datediff(F.lit(as_of).cast("date"), day), F.lit(KEEP)
    if archive_after is not None:
        label = F.when(age > archive_after, F.lit(ARCHIVE)).otherwise(label)
    if purge_after is not None:
        label = F.when(age > purge_after, F.lit(PURGE)).otherwise(label)
    return label


def policies_in_force(policies: DataFrame) -> DataFrame:
    """The active policy of each table; of several, the one with the greatest id."""
    columns = ["policy_id", "archive_after_days", "purge_after_days"]
    return (policies.filter("is_active").groupBy("target_table")
            .agg(F.max_by(F.struct(*columns), "policy_id").alias("_policy")).select("target_table", "_policy.*"))


class Maintenance:
    """Copies of tables that are maintained in one warehouse state."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def live(self, table: str) -> DataFrame:
        """The rows that earlier runs have kept."""
        return self.wh.read(table).filter(F.col(SLICE).startswith(KEEP)).drop(SLICE)

    def archive(self, table: str) -> DataFrame:
        """The rows that all runs have moved to the table's archive."""
        return self.wh.read(table).filter(F.col(SLICE).startswith(ARCHIVE)).drop(SLICE)

    def run(self, table: str, given: DataFrame, dated_by: str, policy, as_of: str,
            derived: dict[str, Column] | None = None) -> tuple:
        """Apply a policy to a table: the state of earlier runs or, in the first run, the ``given`` rows.

        Rows age by the column ``dated_by``; rows without a date are kept. Returns
        the counts of an outcome row. Months without rows to move keep their files.
        The columns of ``derived`` follow from others, so that rows move without them.
        """
        known = self.wh.has_table(table)
        rows = self.wh.read(table).filter(F.col(SLICE).startswith(KEEP)) if known else given
        day = F.to_date(dated_by)
        label = F.coalesce(retention_label(day, as_of, policy.archive_after_days, policy.purge_after_days), F.lit(KEEP))
        month = F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("undated"))
        counts = {(r[0], r[1]): r[2] for r in rows.groupBy(month, label).count().collect()}      # one row a month and label
        moving = {m for m, what in counts if what != KEEP}
        if moving or not known:
            if known:
                rows = rows.filter(F.col(SLICE).isin(*[f"{KEEP}-{m}" for m in moving])).drop(SLICE)
            written = rows.withColumn(SLICE, F.concat_ws("-", label, month)).filter(~F.col(SLICE).startswith(PURGE))
            self.wh.grow(written, table, self.wh.path(f"files/{table}"), [SLICE], self.wh if known else None,
                         {f"{KEEP}-{m}" for m in moving} if known else None, derived=derived)
        total = {what: sum(n for (_, w), n in counts.items() if w == what) for what in (KEEP, ARCHIVE, PURGE)}
        return (table, policy.policy_id, sum(total.values()), total[KEEP], total[ARCHIVE], total[PURGE])


def derived_columns() -> dict[str, dict[str, Column]]:
    """The columns of maintained tables that follow from their other columns."""
    hashes = {f"silver.{step}": {"_row_hash": row_hash(*SPECS[step]().business)} for step in ("position_transaction", "ws_online_pricing")}
    return {**hashes, "gold.position_fact": position_derived()}


def maintained_tables(spark: SparkSession, raw_dir: str) -> dict[str, tuple[DataFrame, str]]:
    """The tables that maintenance knows, each with the column its rows age by."""
    silver, gold = silver_run(spark, raw_dir), gold_run(spark, raw_dir)
    return {**{name: (read_table(spark, raw_dir, feed), "_ingested_at") for name, feed in LANDING_TABLES.items()},
            "silver.position_transaction": (silver.table("position_transaction"), "as_of_date"),
            "silver.ws_online_pricing": (silver.table("ws_online_pricing"), "price_date"),
            "gold.position_fact": (gold.table("position_fact"), "as_of_date"),
            "gold.position_transactions_fact": (gold.table("position_transactions_fact"), "as_of_date")}


def maintain(wh: Warehouse, policies: DataFrame, tables: dict[str, tuple[DataFrame, str]], as_of: str,
             derived: dict[str, dict[str, Column]] | None = None) -> DataFrame:
    """Apply the policies in force to all tables that have one, and list what became of their rows."""
    in_force = {p.target_table: p for p in policies_in_force(policies).filter(F.col("target_table").isin(*tables)).collect()}
    done = run_in_waves(sorted(in_force), {}, lambda name: Maintenance(wh).run(
        name, *tables[name], in_force[name], as_of, (derived or {}).get(name)))
    return wh.spark.createDataFrame(done, OUTCOME)


def policies_not_applied(policies: DataFrame, tables) -> DataFrame:
    """Policies in force whose table maintenance does not know."""
    return policies_in_force(policies).filter(~F.col("target_table").isin(*tables))


def retention_maintenance(spark: SparkSession, raw_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Archive and purge old rows in copies of all tables that have a policy; the given tables stay as they are.

    Policies for other tables are stored as ``not_applied``.
    """
    wh = Warehouse.for_run(spark, "retention", data_version(spark, raw_dir), as_of)
    with locked():
        if not wh.has_table("outcome"):
            policies, tables = read_table(spark, raw_dir, "retention_policies"), maintained_tables(spark, raw_dir)
            wh.write(policies_not_applied(policies, tables), "not_applied")
            wh.write(maintain(wh, policies, tables, as_of, derived_columns()), "outcome")
        return wh.read("outcome")
