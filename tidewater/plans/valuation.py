"""Valuation of holdings at vendor prices, and the performance of funds."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.clean import blank_to_null
from tidewater.functions.finance import internal_rate
from tidewater.operators.asof import latest_on, running_sum_on
from tidewater.operators.lots import first_in_first_out
from tidewater.operators.match import IDENTIFIERS, cascade_match
from tidewater.plans.runs import gold_run, silver_run
from tidewater.plans.silver import SilverRun
from tidewater.plans.store import Warehouse
from tidewater.session import broadcast_if_small

PRICES = "gold/security_price_fact"
OPEN_LOTS, REALIZED_GAINS = "gold/open_lots", "gold/realized_gain_fact"


def month_ends(first: date, last: date) -> list[date]:
    """The last day of each month from that of ``first`` to that of ``last``."""
    months = range(12 * first.year + first.month - 1, 12 * last.year + last.month)
    return [date(m // 12, m % 12 + 1, monthrange(m // 12, m % 12 + 1)[1]) for m in months]


def matched_securities(silver: SilverRun) -> DataFrame:
    """The market security that each matched security was matched to.

    Matching goes by the identifiers as delivered, since the silver table
    has the gaps filled from the match itself.
    """
    own = silver.raw("security_raw").select(F.col("_record_id").alias("_bronze_record_id"),
                                            *[blank_to_null(c).alias(c) for c in IDENTIFIERS])
    matched = silver.table("security").filter("_wso_match_status = 'MATCHED'").select(
        "security_enterprise_key", "security_type", "_bronze_record_id").join(own, "_bronze_record_id")
    return cascade_match(matched, silver.table("ws_online_security")).select(
        "security_enterprise_key", F.col("_match")["id"].alias("wso_security_id"))


def security_prices(silver: SilverRun) -> DataFrame:
    """One row per matched security and day with a closing price."""
    matches = broadcast_if_small(silver.spark, matched_securities(silver), silver.ensure("security")["rows_total"])
    return (silver.table("ws_online_pricing").filter("price_close is not null")
            .select("wso_security_id", "price_date", "price_close", "currency")
            .join(matches, "wso_security_id")
            .select("security_enterprise_key", "price_date", "wso_security_id", "price_close", "currency"))


def value_holdings(transactions: DataFrame, prices: DataFrame, days: list[date]) -> DataFrame:
    """Market value per portfolio, day and price currency of what each portfolio holds.

    A holding is what was bought less what was sold up to the day, cancelled
    transactions left out; its price is the latest on or before the day.
    """
    signed = (F.when(F.col("transaction_type") == "BUY", F.col("quantity"))
              .when(F.col("transaction_type") == "SELL", -F.col("quantity")))
    holdings = running_sum_on(transactions.filter("transaction_status != 'CANCELLED'"),
                              ["portfolio_enterprise_key", "security_enterprise_key"], "as_of_date", signed, days)
    priced = latest_on(prices, ["security_enterprise_key"], "price_date", ["price_close", "currency"], days)
    value = F.col("total").cast("decimal(19,6)") * F.col("price_close")       # 38 digits hold the product exactly
    return (holdings.filter("total != 0").withColumnRenamed("as_of_date", "month_end")
            .join(priced.withColumnRenamed("price_date", "month_end"), ["security_enterprise_key", "month_end"], "left")
            .groupBy("portfolio_enterprise_key", "month_end", "currency")
            .agg(F.count(F.lit(1)).alias("holdings"), F.count("price_close").alias("priced_holdings"),
                 F.round(F.sum(value), 2).cast("decimal(38,2)").alias("market_value")))


def mark_to_market(spark: SparkSession, raw_dir: str, first: date = date(2024, 1, 31), last: date = date(2025, 12, 31)) -> DataFrame:
    """Each portfolio's security holdings at every month end, valued at vendor prices.

    The prices of matched securities are written as a gold table.
    """
    silver, wh = silver_run(spark, raw_dir), gold_run(spark, raw_dir).wh
    if not wh.has_table(PRICES):
        wh.write(security_prices(silver), PRICES)
    return value_holdings(silver.table("position_transaction"), wh.read(PRICES), month_ends(first, last))


# ------------------------------------------------------------------------ gains
def realized_gains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What every sale gained over the purchases it came from, first in, first out.

    Cancelled trades and those without a quantity or USD amount don't count. A
    sale beyond the holding gains on the covered part only. The lots that are still
    open are written as a gold table beside the gains.
    """
    wh = gold_run(spark, raw_dir).wh
    if not wh.has_table(REALIZED_GAINS):
        holding = ["portfolio_enterprise_key", "security_enterprise_key"]
        trades = silver_run(spark, raw_dir).table("position_transaction").filter(
            "transaction_type in ('BUY', 'SELL') and transaction_status != 'CANCELLED' and quantity > 0 and transaction_amount_usd is not null")
        sales, lots = first_in_first_out(trades.select(
            *holding, F.col("stm_transaction_id").alias("id"), F.col("as_of_date").alias("day"), F.col("transaction_type").alias("kind"),
            "quantity", F.col("transaction_amount_usd").alias("amount")), holding, Warehouse.scratch(spark, "lots").write)
        names = [F.col("id").alias("stm_transaction_id"), *holding, F.col("day").alias("as_of_date"), "quantity"]
        proceeds = -F.col("amount").cast("double") * F.col("matched").cast("double") / F.col("quantity").cast("double")
        wh.write(lots.select(*names, F.col("left").alias("quantity_left"), F.col("cost").alias("cost_usd")), OPEN_LOTS)
        wh.write(sales.select(*names, F.col("matched").alias("matched_quantity"), (proceeds + 0.0).alias("proceeds_usd"),
                              F.col("cost").alias("cost_usd"), (proceeds - F.col("cost")).alias("gain_usd")), REALIZED_GAINS)
    return wh.read(REALIZED_GAINS)


# ------------------------------------------------------------------------ funds
def fund_returns(transactions: DataFrame, portfolios: DataFrame, as_of: date,
                 portfolio_rows: int | None = None) -> DataFrame:
    """Paid-in capital, distributions, net asset value, multiples and internal rate of return per fund.

    Amounts are first summed per fund and day, so a fund's flows are as many as its days.
    """
    funds = broadcast_if_small(transactions.sparkSession, portfolios.select(
        "portfolio_enterprise_key", "portfolio_group_enterprise_key"), portfolio_rows)
    usd, kind = F.col("transaction_amount_usd"), F.col("transaction_type")
    days = (transactions.filter((F.col("transaction_status") != "CANCELLED") & usd.isNotNull() & (F.col("as_of_date") <= F.lit(as_of)))
            .join(funds, "portfolio_enterprise_key").groupBy("portfolio_group_enterprise_key", "as_of_date")
            .agg(F.sum(F.when(kind == "BUY", usd)).alias("bought"), F.sum(F.when(kind == "SELL", usd)).alias("sold"), F.sum(usd).alias("all")))
    none = F.lit(0)
    moved = F.coalesce("bought", none) + F.coalesce("sold", none)
    traded = F.col("bought").isNotNull() | F.col("sold").isNotNull()
    flow = F.when(traded, F.struct(F.col("as_of_date").alias("day"), (-moved).cast("double").alias("amount")))
    totals = days.groupBy("portfolio_group_enterprise_key").agg(
        F.coalesce(F.sum("bought"), none).cast("decimal(38,4)").alias("paid_in"),
        (-F.coalesce(F.sum("sold"), none)).cast("decimal(38,4)").alias("distributed"),
        F.sum("all").cast("decimal(38,4)").alias("nav"),
        F.min(F.when(traded, F.col("as_of_date"))).alias("_first"), F.collect_list(flow).alias("_flows"))
    last = F.struct(F.lit(as_of).alias("day"), F.col("nav").cast("double").alias("amount"))
    flows = F.transform(F.concat("_flows", F.array(last)), lambda f: F.struct(
        (F.datediff(f["day"], F.col("_first")) / 365).alias("years"), f["amount"].alias("amount")))
    paid_in, distributed, nav = (F.col(c).cast("double") for c in ("paid_in", "distributed", "nav"))
    paid = F.col("paid_in") > 0
    spread = int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))      # few rows, but much work on each
    return (totals.withColumn("_flows", flows).repartition(spread, "portfolio_group_enterprise_key").select(
        "portfolio_group_enterprise_key", "paid_in", "distributed", "nav",
        F.when(paid, F.round(distributed / paid_in, 6)).alias("dpi"),
        F.when(paid, F.round((distributed + nav) / paid_in, 6)).alias("tvpi"),
        F.when(F.col("_first").isNotNull(), F.round(internal_rate(F.col("_flows")), 6)).alias("irr")))


def fund_performance(spark: SparkSession, raw_dir: str, as_of: date = date(2025, 12, 31)) -> DataFrame:
    """Performance of every fund from its first transaction to ``as_of``."""
    silver = silver_run(spark, raw_dir)
    return fund_returns(silver.table("position_transaction"), silver.table("portfolio"), as_of, silver.ensure("portfolio")["rows_total"])
