"""Corrections of transactions that the gold facts already hold.

Loads only add to the transaction fact, so it keeps the first version of each
transaction. A restatement replaces the rows whose silver transaction has since
changed, and rebuilds positions and the team bridge. All three tables lie by
month: only months that lose or gain a corrected row are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.hashing import row_hash
from tidewater.plans import gold as g
from tidewater.plans.store import Warehouse
from tidewater.session import broadcast_if_small, fits_broadcast

FACT, KEY = "position_transactions_fact", "position_transaction_fact_key"
CORRECTIONS = "restatement/corrections"


def _current_rows(gold: g.GoldRun) -> DataFrame:
    """Silver transactions with surrogate keys and ``_resolved``, as the gold tables stand."""
    dims = {step: gold.table(step) for _, step, _, _ in g.FACT_PARENTS}
    return g.with_parents(gold.silver.table("position_transaction"), g.FACT_PARENTS, dims, gold._rows(dims))


def corrections(gold: g.GoldRun, wh: Warehouse) -> DataFrame:
    """Fact rows as they should be, where they differ from what the fact holds, and their month in the fact.

    Only keys and half of each row's hash, packed to 16 bytes, are joined to find the
    keys that differ. These are written to ``wh`` and pick the whole rows.
    """
    now = g.transaction_rows(_current_rows(gold).filter("_resolved"))
    packed = F.unhex(F.substring(row_hash(*now.columns), 1, 32))
    held = gold.table(FACT)
    differ = wh.write(now.select(KEY, packed.alias("_now")).join(held.select(KEY, packed.alias("_held")), KEY)
                      .filter(F.col("_now") != F.col("_held")).select(KEY), "restatement/keys")
    keys = broadcast_if_small(gold.spark, differ, differ.count())
    held = held.select(KEY, "created_date", "created_by", F.col(g.MONTH).alias("_month_before"))
    return now.join(keys, KEY, "left_semi").join(held.join(keys, KEY, "left_semi"), KEY)


def unresolved_corrections(gold: g.GoldRun) -> DataFrame:
    """Transactions of the fact that can't be restated, as a parent of their silver row doesn't resolve."""
    lost = _current_rows(gold).filter("not _resolved").select(
        F.col("stm_transaction_id").alias(KEY), *[ek for _, _, ek, _ in g.FACT_PARENTS],
        *[F.col(sk).isNull().alias(f"{sk}_missing") for *_, sk in g.FACT_PARENTS])
    return lost.join(gold.table(FACT).select(KEY), KEY, "left_semi")


def monthly_usd(fact: DataFrame, name: str) -> DataFrame:
    return fact.groupBy(g.MONTH).agg(F.coalesce(F.sum("transaction_amount_usd"), F.lit(0)).cast("decimal(38,4)").alias(name))


def restate(before: g.GoldRun, after: g.GoldRun) -> DataFrame | None:
    """Write the restated facts of ``before`` as the tables of ``after``, and report each month.

    Returns None, and leaves ``after`` empty, when nothing needs correction.
    Tables that don't change are taken over without copying. A restatement that
    was stopped goes on with the tables it had not finished.
    """
    wh, spark = after.wh, after.spark
    if not wh.has_table(CORRECTIONS):
        wh.write(corrections(before, wh), CORRECTIONS)
    changed = wh.read(CORRECTIONS)
    counts = (g.by_month(changed).groupBy(g.MONTH, "_month_before").count()).collect()     # at most one row a pair of months
    if not counts:
        return None
    months = {r[0] for r in counts} | {r[1] for r in counts}
    touched = F.col(g.MONTH).isin(*months)

    def replace(step: str, rows: DataFrame | None, placed: DataFrame | None = None, derived: dict | None = None) -> None:
        if wh.step_done(step) is None:
            earlier = before.ensure(step)["rows_total"] - before.table(step).filter(touched).count()
            written = wh.grow(rows and g.by_month(rows), f"gold/{step}", f"{after.facts}/{step}", [g.MONTH], before.wh, months,
                              placed=placed and g.by_month(placed), derived=derived)
            wh.mark_done(step, {**before.ensure(step), "rows_total": earlier + written.filter(touched).count()})

    for step in g.GOLD_STEPS:
        if step not in (FACT, "position_fact", "position_team_bridge") and wh.step_done(step) is None:
            wh.adopt(f"gold/{step}", before.wh)
            wh.mark_done(step, before.ensure(step))
    old = before.table(FACT)
    keys, number = changed.select(KEY), sum(r[2] for r in counts)
    stay = old.filter(touched).join(broadcast_if_small(spark, keys, number), KEY, "left_anti").drop(g.MONTH)
    corrected = changed.drop("_month_before")
    if fits_broadcast(spark, keys, number):
        replace(FACT, corrected, placed=stay)
    else:
        replace(FACT, stay.unionByName(corrected))
    replace("position_fact", g.position_rows(after.table(FACT).filter(touched)), derived=g.position_derived())
    securities, number = after.table("security_dimension"), after.ensure("security_dimension").get("rows_total")
    bridge = g.team_bridge_rows(after.table("position_fact").filter(touched).drop(g.MONTH), securities, number)
    if fits_broadcast(spark, g.teams_of(securities), number):
        replace("position_team_bridge", None, placed=bridge)
    else:
        replace("position_team_bridge", bridge)

    corrected = g.by_month(changed).groupBy(g.MONTH).agg(F.count(F.lit(1)).alias("corrected_count"))
    usd_after = monthly_usd(after.table(FACT).filter(touched), "usd_after")
    return _report(monthly_usd(old, "usd_before").join(usd_after, g.MONTH, "full").join(corrected, g.MONTH, "left")
                   .withColumn("usd_after", F.when(touched, F.col("usd_after")).otherwise(F.col("usd_before"))))


def unchanged_months(gold: g.GoldRun) -> DataFrame:
    """The report of a restatement that found nothing to correct."""
    return _report(monthly_usd(gold.table(FACT), "usd_before").withColumns(
        {"usd_after": F.col("usd_before"), "corrected_count": F.lit(0)}))


def _report(months: DataFrame) -> DataFrame:
    return months.select(
        F.to_date(F.concat(g.MONTH, F.lit("-01"))).alias("month"),
        F.coalesce("corrected_count", F.lit(0)).cast("long").alias("corrected_count"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(c) for c in ("usd_before", "usd_after")])
