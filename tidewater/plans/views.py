"""Reporting views over the gold star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-06-30"


def current_rows(df: DataFrame, as_of: str) -> DataFrame:
    """Stakes with no end date or ending after ``as_of`` (start date ignored)."""
    return df.filter(F.col("end_date").isNull() | (F.col("end_date") > F.lit(as_of).cast("date")))


def investment_hierarchy(team: DataFrame, fund: DataFrame, portfolio: DataFrame,
                         entity: DataFrame, bridge: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Team > fund > portfolio with each portfolio's current entity stakes.

    Portfolios without a current stake keep one row with NULL stake columns.
    """
    stakes = current_rows(bridge, as_of).select("portfolio_key", "entity_key", "ownership_pct",
                                                "effective_date", "end_date")
    ents = entity.select("entity_key", "entity_name", "entity_type", "entity_status")
    return (portfolio.select("portfolio_key", "portfolio_name", "portfolio_group_key")
            .join(fund.select("portfolio_group_key", "portfolio_group_name", "vintage_year",
                              "strategy", "fund_status", "investment_team_key"),
                  "portfolio_group_key")
            .join(team.select("investment_team_key", "investment_team_name"),
                  "investment_team_key")
            .join(stakes, "portfolio_key", "left")
            .join(ents, "entity_key", "left")
            .select("investment_team_key", "investment_team_name", "portfolio_group_key",
                    "portfolio_group_name", "vintage_year", "strategy", "fund_status",
                    "portfolio_key", "portfolio_name", "entity_key", "ownership_pct",
                    "effective_date", "end_date", "entity_name", "entity_type",
                    "entity_status"))


def entity_asset_hierarchy(entity: DataFrame, asset: DataFrame, bridge: DataFrame,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every entity with its current asset stakes and the assets' latest valuations."""
    stakes = current_rows(bridge, as_of).select("entity_key", "asset_key", "ownership_pct",
                                                "effective_date", "end_date")
    assets = asset.select("asset_key", "asset_name", "asset_type", "asset_subtype",
                          "asset_status", "location_country", "last_valuation_amount",
                          "last_valuation_currency")
    return (entity.select("entity_key", "entity_name", "entity_type")
            .join(stakes, "entity_key", "left")
            .join(assets, "asset_key", "left")
            .select("entity_key", "entity_name", "entity_type", "asset_key", "ownership_pct",
                    "effective_date", "end_date", "asset_name", "asset_type", "asset_subtype",
                    "asset_status", "location_country", "last_valuation_amount",
                    "last_valuation_currency"))


def position_detail(positions: DataFrame, portfolio: DataFrame, fund: DataFrame,
                    entity: DataFrame, security: DataFrame, asset: DataFrame,
                    team: DataFrame) -> DataFrame:
    """Positions with all six dimensions; team and asset come through the security."""
    return (positions
            .join(portfolio.select("portfolio_key", "portfolio_name", "portfolio_enterprise_key",
                                   "portfolio_group_key"), "portfolio_key")
            .join(fund.select("portfolio_group_key", "portfolio_group_name", "vintage_year"),
                  "portfolio_group_key")
            .join(entity.select("entity_key", "entity_name", "entity_type"), "entity_key")
            .join(security.select("security_key", "security_type", "security_group",
                                  "security_name", "bank_loan_id", "cusip",
                                  F.col("asset_key").alias("_sec_asset_key"),
                                  F.col("investment_team_key").alias("_sec_team_key")),
                  "security_key")
            .join(asset.select(F.col("asset_key").alias("_sec_asset_key"), "asset_name",
                               "asset_type"), "_sec_asset_key")
            .join(team.select(F.col("investment_team_key").alias("_sec_team_key"),
                              "investment_team_name"), "_sec_team_key")
            .select("position_fact_key", "as_of_date", "position_type", "transaction_type",
                    "transaction_amount_usd", "transaction_amount_local",
                    "transaction_amount_portfolio", "portfolio_name", "portfolio_enterprise_key",
                    "portfolio_group_name", "vintage_year", "entity_name", "entity_type",
                    "security_type", "security_group", "security_name", "bank_loan_id", "cusip",
                    "asset_name", "asset_type", "investment_team_name"))


def position_by_team(positions: DataFrame, bridge: DataFrame, team: DataFrame,
                     approximate: bool = False) -> DataFrame:
    """Allocation-weighted and total USD flow and position count per team name and date."""
    joined = (positions.select("position_fact_key", "as_of_date", "transaction_amount_usd")
              .join(bridge.select("position_fact_key", "investment_team_key", "allocation_pct"),
                    "position_fact_key")
              .join(team.select("investment_team_key", "investment_team_name"),
                    "investment_team_key"))
    total = F.sum("transaction_amount_usd").cast("decimal(38,4)").alias("total_exposure_usd")
    if approximate:
        return (joined.groupBy("investment_team_name", "as_of_date")
                .agg(total, F.approx_count_distinct("position_fact_key", 0.01)
                     .cast("double").alias("approx_position_count")))
    return (joined.groupBy("investment_team_name", "as_of_date")
            .agg(F.sum(F.col("transaction_amount_usd") * F.col("allocation_pct"))
                 .cast("decimal(38,8)").alias("weighted_amount_usd"),
                 total,
                 F.count_distinct("position_fact_key").alias("position_count")))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Count, earliest and latest quarantine time per table, rule and status."""
    return (quarantine.groupBy("source_table", "failed_rule", "resolution_status")
            .agg(F.count(F.lit(1)).alias("failure_count"),
                 F.min("quarantined_at").alias("first_quarantined"),
                 F.max("quarantined_at").alias("last_quarantined")))
