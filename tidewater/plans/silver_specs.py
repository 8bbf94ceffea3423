"""Declarative specs of the eleven silver conform steps.

Each spec names the raw feed and record kind, the merge key, how every silver
column is derived from raw text, the parent tables whose keys must exist, and
the validation rules. One generic step (``tidewater.plans.silver``) runs them.

Cleaning notation in the docstrings: T trims spaces, N trims and turns blank
into NULL, U trims and upper-cases.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.clean import (
    blank_to_null, strict_bigint, strict_date, strict_decimal, strict_int, strict_timestamp,
    translate_key, trim_text, upper_text,
)
from tidewater.operators.rules import Rule

# Security types a silver security may have.
SECURITY_TYPES = ["EQUITY", "SENIOR_DEBT", "MEZZANINE", "SUBORDINATED_DEBT", "CONVERTIBLE",
                  "PREFERRED", "DERIVATIVE", "WARRANT", "OPTION"]

LINEAGE_COLUMNS = ["_source_system_id", "_bronze_record_id", "_source_modified_at",
                   "_conformed_at", "_row_hash"]


@dataclass(frozen=True)
class Parent:
    """A parent silver table whose keys a column must reference."""
    flag: str
    column: str
    step: str
    parent_key: str


@dataclass
class ConformSpec:
    step: str                     # short name, also the silver folder name
    table: str                    # silver table name used in reports and quarantine
    feed: str                     # raw table
    record_type: str | None       # value of _record_type, or None for single-kind feeds
    keys: list[str]               # merge key of the silver table
    columns: list[tuple[str, Column]]   # business columns, in output order
    sources: list[tuple[str, Column]]   # src_* lineage columns
    source_system_id: int
    rules: Callable[[], list[Rule]]
    parents: list[Parent] = field(default_factory=list)
    raw_columns: list[str] = field(default_factory=list)   # payload of quarantine rows
    null_key_rule: str | None = "NOT_NULL_EK"
    extra_hash: list[str] = field(default_factory=list)

    @property
    def business(self) -> list[str]:
        return [name for name, _ in self.columns]


def _c(name: str) -> Column:
    return F.col(name)


def _blank(name: str) -> Column:
    return _c(name).isNull() | (F.trim(_c(name)) == "")


def _present(name: str) -> Column:
    return _c(name).isNotNull() & (F.trim(_c(name)) != "")


def _too_long(limits: dict[str, int]) -> Column:
    cond = None
    for name, limit in limits.items():
        part = F.coalesce(F.length(_c(name)) > limit, F.lit(False))
        cond = part if cond is None else cond | part
    return cond


def _keyed(key: str) -> Column:
    return _c(key).isNotNull()


def team() -> ConformSpec:
    k = "investment_team_enterprise_key"
    return ConformSpec(
        step="investment_team", table="silver.investment_team", feed="enterprise_raw",
        record_type="investment_team", keys=[k],
        columns=[(k, translate_key("investment_team_id", "ENT-IT-", "IT-")),
                 ("investment_team_name", trim_text("team_name")),
                 ("investment_team_short_name", blank_to_null("team_short_name")),
                 ("start_date", strict_date("start_date")),
                 ("stop_date", strict_date("stop_date"))],
        sources=[("src_investment_team_id", trim_text("investment_team_id"))],
        source_system_id=1,
        rules=lambda: [
            Rule("START_DATE_VALID", _c("start_date").isNull(),
                 "start_date is missing or not a valid yyyy-MM-dd date", _keyed(k)),
            Rule("TEAM_NAME_NOT_EMPTY", _blank("investment_team_name"),
                 "investment_team_name is NULL or blank", _keyed(k)),
        ],
        raw_columns=["investment_team_id", "team_name", "team_short_name", "start_date",
                     "stop_date"])


def portfolio_group() -> ConformSpec:
    k = "portfolio_group_enterprise_key"
    return ConformSpec(
        step="portfolio_group", table="silver.portfolio_group", feed="enterprise_raw",
        record_type="portfolio_group", keys=[k],
        columns=[(k, translate_key("portfolio_group_id", "ENT-PG-", "PG-")),
                 ("portfolio_group_name", trim_text("pg_name")),
                 ("portfolio_group_short_name", blank_to_null("pg_short_name")),
                 ("portfolio_group_description", _c("pg_description")),
                 ("investment_team_enterprise_key", translate_key("pg_team_ref", "ENT-IT-", "IT-")),
                 ("vintage_year", strict_int("vintage_year")),
                 ("strategy", trim_text("strategy")),
                 ("committed_capital", strict_decimal("committed_capital", 18, 2)),
                 ("committed_capital_currency", upper_text("committed_capital_ccy")),
                 ("fund_status", upper_text("fund_status"))],
        sources=[("src_portfolio_group_id", trim_text("portfolio_group_id"))],
        source_system_id=1,
        parents=[Parent("_team_known", "investment_team_enterprise_key", "investment_team",
                        "investment_team_enterprise_key")],
        rules=lambda: [
            Rule("PG_TEAM_EXISTS", ~F.coalesce(_c("_team_known"), F.lit(False)),
                 "investment team key is NULL or not a loaded team", _keyed(k)),
            Rule("PG_NAME_NOT_EMPTY", _blank("portfolio_group_name"),
                 "portfolio_group_name is NULL or blank", _keyed(k)),
            Rule("VALUE_TOO_LONG", _too_long({"committed_capital_currency": 3}),
                 "committed_capital_currency longer than 3 characters", _keyed(k)),
        ],
        raw_columns=["portfolio_group_id", "pg_name", "pg_short_name", "pg_description",
                     "pg_team_ref", "vintage_year", "strategy", "committed_capital",
                     "committed_capital_ccy", "fund_status"])


def portfolio() -> ConformSpec:
    k = "portfolio_enterprise_key"
    return ConformSpec(
        step="portfolio", table="silver.portfolio", feed="enterprise_raw",
        record_type="portfolio", keys=[k],
        columns=[(k, translate_key("portfolio_id", "ENT-P-", "P-")),
                 ("portfolio_name", trim_text("port_name")),
                 ("portfolio_short_name", blank_to_null("port_short_name")),
                 ("portfolio_group_enterprise_key", translate_key("port_pg_ref", "ENT-PG-", "PG-"))],
        sources=[("src_portfolio_id", trim_text("portfolio_id"))],
        source_system_id=1,
        parents=[Parent("_fund_known", "portfolio_group_enterprise_key", "portfolio_group",
                        "portfolio_group_enterprise_key")],
        rules=lambda: [
            Rule("PORT_PG_EXISTS", ~F.coalesce(_c("_fund_known"), F.lit(False)),
                 "portfolio group key is NULL or not a loaded fund", _keyed(k)),
            Rule("PORT_NAME_NOT_EMPTY", _blank("portfolio_name"),
                 "portfolio_name is NULL or blank", _keyed(k)),
        ],
        raw_columns=["portfolio_id", "port_name", "port_short_name", "port_pg_ref"])


def entity() -> ConformSpec:
    k = "entity_enterprise_key"
    return ConformSpec(
        step="entity", table="silver.entity", feed="entity_raw", record_type="entity",
        keys=[k],
        columns=[(k, translate_key("entity_id", "SEM-E-", "E-")),
                 ("entity_name", trim_text("entity_name")),
                 ("entity_short_name", blank_to_null("entity_short_name")),
                 ("entity_legal_name", blank_to_null("entity_legal_name")),
                 ("entity_type", upper_text("entity_type")),
                 ("entity_status", upper_text("entity_status")),
                 ("incorporation_jurisdiction", trim_text("incorporation_jurisdiction")),
                 ("incorporation_date", strict_date("incorporation_date"))],
        sources=[("src_entity_id", trim_text("entity_id"))],
        source_system_id=2,
        rules=lambda: [
            Rule("ENTITY_NAME_NOT_EMPTY", _blank("entity_name"), "entity_name is NULL or blank"),
        ],
        raw_columns=["entity_id", "entity_name", "entity_short_name", "entity_legal_name",
                     "entity_type", "entity_status", "incorporation_jurisdiction",
                     "incorporation_date"])


def asset() -> ConformSpec:
    k = "asset_enterprise_key"
    return ConformSpec(
        step="asset", table="silver.asset", feed="asset_raw", record_type=None, keys=[k],
        columns=[(k, translate_key("asset_id", "SAM-A-", "A-")),
                 ("asset_name", trim_text("asset_name")),
                 ("asset_short_name", blank_to_null("asset_short_name")),
                 ("asset_legal_name", blank_to_null("asset_legal_name")),
                 ("asset_type", upper_text("asset_type")),
                 ("asset_subtype", upper_text("asset_subtype")),
                 ("asset_status", upper_text("asset_status")),
                 ("location_country", trim_text("location_country")),
                 ("location_region", trim_text("location_region")),
                 ("acquisition_date", strict_date("acquisition_date")),
                 ("last_valuation_date", strict_date("last_valuation_date")),
                 ("last_valuation_amount", strict_decimal("last_valuation_amount", 18, 2)),
                 ("last_valuation_currency", upper_text("last_valuation_currency"))],
        sources=[("src_asset_id", trim_text("asset_id"))],
        source_system_id=3,
        rules=lambda: [
            Rule("ASSET_NAME_NOT_EMPTY", _blank("asset_name"), "asset_name is NULL or blank",
                 _keyed(k)),
            Rule("ASSET_TYPE_NOT_EMPTY", _blank("asset_type"), "asset_type is NULL or blank",
                 _keyed(k) & _present("asset_name")),
            Rule("VALUE_TOO_LONG", _too_long({"last_valuation_currency": 3}),
                 "last_valuation_currency longer than 3 characters", _keyed(k)),
        ],
        raw_columns=["asset_id", "asset_name", "asset_short_name", "asset_legal_name",
                     "asset_type", "asset_subtype", "asset_status", "location_country",
                     "location_region", "acquisition_date", "last_valuation_date",
                     "last_valuation_amount", "last_valuation_currency"])


MARKET_SECURITY_RAW = ["wso_security_id", "security_type", "security_name", "bank_loan_id",
                       "cusip", "isin", "ticker", "exchange", "currency", "wso_status",
                       "last_updated"]


def market_security() -> ConformSpec:
    k = "wso_security_id"
    return ConformSpec(
        step="ws_online_security", table="silver.ws_online_security", feed="market_raw",
        record_type="security", keys=[k],
        columns=[(k, blank_to_null("wso_security_id")),
                 ("security_type", upper_text("security_type")),
                 ("security_name", trim_text("security_name")),
                 ("bank_loan_id", blank_to_null("bank_loan_id")),
                 ("cusip", blank_to_null("cusip")),
                 ("isin", blank_to_null("isin")),
                 ("ticker", blank_to_null("ticker")),
                 ("exchange", trim_text("exchange")),
                 ("currency", upper_text("currency")),
                 ("status", upper_text("wso_status")),
                 ("last_updated", strict_timestamp("last_updated"))],
        sources=[], source_system_id=6,
        rules=lambda: [
            Rule("VALUE_TOO_LONG",
                 _too_long({"cusip": 9, "isin": 12, "ticker": 20, "currency": 3}),
                 "cusip over 9, isin over 12, ticker over 20 or currency over 3 characters",
                 _keyed(k)),
        ],
        raw_columns=MARKET_SECURITY_RAW)


def pricing() -> ConformSpec:
    return ConformSpec(
        step="ws_online_pricing", table="silver.ws_online_pricing", feed="market_raw",
        record_type="pricing", keys=["wso_security_id", "price_date"],
        columns=[("wso_security_id", blank_to_null("wso_security_id")),
                 ("price_date", strict_date("price_date")),
                 ("price_close", strict_decimal("price_close", 18, 6)),
                 ("price_open", strict_decimal("price_open", 18, 6)),
                 ("price_high", strict_decimal("price_high", 18, 6)),
                 ("price_low", strict_decimal("price_low", 18, 6)),
                 ("volume", strict_bigint("volume")),
                 ("currency", upper_text("currency"))],
        sources=[], source_system_id=6, null_key_rule=None,
        parents=[Parent("_security_known", "wso_security_id", "ws_online_security",
                        "wso_security_id")],
        rules=lambda: [
            Rule("PRICE_DATE_VALID", _c("price_date").isNull(),
                 "price_date is missing or not a valid yyyy-MM-dd date"),
            Rule("PRICE_WSO_SEC_EXISTS", ~F.coalesce(_c("_security_known"), F.lit(False)),
                 "wso_security_id is NULL or not a loaded market security",
                 _c("price_date").isNotNull()),
        ],
        raw_columns=["wso_security_id", "price_date", "price_close", "price_open", "price_high",
                     "price_low", "volume", "currency"])


def _stake(step: str, table: str, record_type: str, owner: tuple, owned: tuple,
           codes: tuple[str, str, str, str], owner_step: str, owned_step: str) -> ConformSpec:
    (owner_key, owner_raw, owner_src, owner_canon) = owner
    (owned_key, owned_raw, owned_src, owned_canon) = owned
    exists_owner, exists_owned, pct_code, date_code = codes
    return ConformSpec(
        step=step, table=table, feed="entity_raw", record_type=record_type,
        keys=[owner_key, owned_key, "effective_date"],
        columns=[(owner_key, translate_key(owner_raw, owner_src, owner_canon)),
                 (owned_key, translate_key(owned_raw, owned_src, owned_canon)),
                 ("ownership_pct", strict_decimal("ownership_pct", 5, 4)),
                 ("effective_date", strict_date("effective_date")),
                 ("end_date", strict_date("end_date"))],
        sources=[("src_ownership_id", trim_text("ownership_id"))],
        source_system_id=2, null_key_rule=None,
        parents=[Parent("_owner_known", owner_key, owner_step, owner_key),
                 Parent("_owned_known", owned_key, owned_step, owned_key)],
        rules=lambda: [
            Rule("NOT_NULL_FK", _c(owner_key).isNull() | _c(owned_key).isNull(),
                 f"{owner_key} or {owned_key} is NULL after key translation"),
            Rule("EFFECTIVE_DATE_VALID", _c("effective_date").isNull(),
                 "effective_date is missing or not a valid yyyy-MM-dd date"),
            Rule(exists_owner, ~F.coalesce(_c("_owner_known"), F.lit(False)),
                 f"{owner_key} is not loaded", _c(owner_key).isNotNull()),
            Rule(exists_owned, ~F.coalesce(_c("_owned_known"), F.lit(False)),
                 f"{owned_key} is not loaded",
                 _c(owned_key).isNotNull() & F.coalesce(_c("_owner_known"), F.lit(False))),
            Rule(pct_code, (_c("ownership_pct") <= 0) | (_c("ownership_pct") > 1),
                 "ownership_pct is NULL or outside (0, 1]"),
            Rule(date_code, _c("end_date") <= _c("effective_date"),
                 "end_date is not after effective_date",
                 _c("end_date").isNotNull() & _c("effective_date").isNotNull()),
        ],
        raw_columns=["ownership_id", "portfolio_ref", "entity_ref", "asset_ref",
                     "ownership_pct", "effective_date", "end_date"])


def portfolio_entity_stake() -> ConformSpec:
    return _stake("portfolio_entity_ownership", "silver.portfolio_entity_ownership",
                  "portfolio_entity_ownership",
                  ("portfolio_enterprise_key", "portfolio_ref", "SEM-P-", "P-"),
                  ("entity_enterprise_key", "entity_ref", "SEM-E-", "E-"),
                  ("PE_PORTFOLIO_EXISTS", "PE_ENTITY_EXISTS", "PE_PCT_RANGE", "PE_DATE_VALID"),
                  "portfolio", "entity")


def entity_asset_stake() -> ConformSpec:
    return _stake("entity_asset_ownership", "silver.entity_asset_ownership",
                  "entity_asset_ownership",
                  ("entity_enterprise_key", "entity_ref", "SEM-E-", "E-"),
                  ("asset_enterprise_key", "asset_ref", "SEM-A-", "A-"),
                  ("EA_ENTITY_EXISTS", "EA_ASSET_EXISTS", "EA_PCT_RANGE", "EA_DATE_VALID"),
                  "entity", "asset")


SECURITY_RAW = ["security_id", "security_type", "security_group", "security_name",
                "security_status", "team_ref", "entity_ref", "asset_ref", "bank_loan_id",
                "cusip", "isin", "ticker"]


def security() -> ConformSpec:
    k = "security_enterprise_key"
    return ConformSpec(
        step="security", table="silver.security", feed="security_raw", record_type=None,
        keys=[k],
        columns=[(k, translate_key("security_id", "SSM-SEC-", "SEC-")),
                 ("security_type", upper_text("security_type")),
                 ("security_group", trim_text("security_group")),
                 ("security_name", trim_text("security_name")),
                 ("security_status", F.coalesce(upper_text("security_status"), F.lit("ACTIVE"))),
                 ("investment_team_enterprise_key", translate_key("team_ref", "SSM-IT-", "IT-")),
                 ("entity_enterprise_key", translate_key("entity_ref", "SSM-E-", "E-")),
                 ("asset_enterprise_key", translate_key("asset_ref", "SSM-A-", "A-")),
                 ("bank_loan_id", blank_to_null("bank_loan_id")),
                 ("cusip", blank_to_null("cusip")),
                 ("isin", blank_to_null("isin")),
                 ("ticker", blank_to_null("ticker"))],
        sources=[("src_security_id", trim_text("security_id"))],
        source_system_id=4,
        extra_hash=["_wso_match_status", "_wso_match_key", "_wso_match_confidence"],
        rules=lambda: [
            Rule("SEC_TYPE_VALID", ~_c("security_type").isin(*SECURITY_TYPES),
                 "security_type is NULL or not an allowed type", _keyed(k)),
            Rule("SEC_HAS_ENTITY", _c("entity_enterprise_key").isNull(),
                 "entity_enterprise_key is NULL", _keyed(k)),
            Rule("SEC_HAS_TEAM", _c("investment_team_enterprise_key").isNull(),
                 "investment_team_enterprise_key is NULL", _keyed(k)),
            Rule("SEC_HAS_ASSET", _c("asset_enterprise_key").isNull(),
                 "asset_enterprise_key is NULL", _keyed(k)),
            Rule("VALUE_TOO_LONG", _too_long({"cusip": 9, "isin": 12, "ticker": 20}),
                 "cusip over 9, isin over 12 or ticker over 20 characters", _keyed(k)),
        ],
        raw_columns=SECURITY_RAW)


TRANSACTION_RAW = ["transaction_id", "portfolio_id", "entity_id", "security_id", "as_of_date",
                   "transaction_type", "transaction_category", "transaction_status",
                   "amount_portfolio", "amount_local", "amount_usd", "fx_rate", "quantity",
                   "order_id", "order_date", "order_status"]


def transaction_columns() -> list[tuple[str, Column]]:
    return [("stm_transaction_id", blank_to_null("transaction_id")),
            ("portfolio_enterprise_key", translate_key("portfolio_id", "STM-P-", "P-")),
            ("entity_enterprise_key", translate_key("entity_id", "STM-E-", "E-")),
            ("security_enterprise_key", translate_key("security_id", "STM-SEC-", "SEC-")),
            ("as_of_date", strict_date("as_of_date")),
            ("transaction_type", upper_text("transaction_type")),
            ("transaction_category", trim_text("transaction_category")),
            ("transaction_status", upper_text("transaction_status")),
            ("transaction_amount_portfolio", strict_decimal("amount_portfolio", 18, 4)),
            ("transaction_amount_local", strict_decimal("amount_local", 18, 4)),
            ("transaction_amount_usd", strict_decimal("amount_usd", 18, 4)),
            ("base_fx_rate", strict_decimal("fx_rate", 18, 8)),
            ("quantity", strict_decimal("quantity", 18, 6)),
            ("order_id", trim_text("order_id")),
            ("order_date", strict_date("order_date")),
            ("order_status", upper_text("order_status"))]


def transaction_rules() -> list[Rule]:
    k = "stm_transaction_id"
    keyed = _keyed(k)
    return [
        Rule("NOT_NULL_FK", _c("portfolio_enterprise_key").isNull()
             | _c("entity_enterprise_key").isNull() | _c("security_enterprise_key").isNull(),
             "a parent key is NULL after key translation", keyed),
        Rule("TXN_PORTFOLIO_EXISTS", ~F.coalesce(_c("_portfolio_known"), F.lit(False)),
             "portfolio_enterprise_key is not loaded",
             keyed & _c("portfolio_enterprise_key").isNotNull()),
        Rule("TXN_ENTITY_EXISTS", ~F.coalesce(_c("_entity_known"), F.lit(False)),
             "entity_enterprise_key is not loaded",
             keyed & _c("entity_enterprise_key").isNotNull()),
        Rule("TXN_SECURITY_EXISTS", ~F.coalesce(_c("_security_known"), F.lit(False)),
             "security_enterprise_key is not loaded",
             keyed & _c("security_enterprise_key").isNotNull()),
        Rule("TXN_AMOUNT_PRESENT",
             F.coalesce(_c("transaction_amount_portfolio"), _c("transaction_amount_local"),
                        _c("transaction_amount_usd")).isNull(),
             "all three amounts are NULL", keyed),
        Rule("TXN_DATE_VALID", _c("as_of_date").isNull(),
             "as_of_date is missing or not a valid yyyy-MM-dd date", keyed),
        Rule("TXN_TYPE_NOT_NULL", _c("transaction_type").isNull(), "transaction_type is NULL",
             keyed),
        Rule("TXN_STATUS_NOT_NULL", _c("transaction_status").isNull(),
             "transaction_status is NULL", keyed),
    ]


TRANSACTION_PARENTS = [
    Parent("_portfolio_known", "portfolio_enterprise_key", "portfolio", "portfolio_enterprise_key"),
    Parent("_entity_known", "entity_enterprise_key", "entity", "entity_enterprise_key"),
    Parent("_security_known", "security_enterprise_key", "security", "security_enterprise_key"),
]


def transaction() -> ConformSpec:
    return ConformSpec(
        step="position_transaction", table="silver.position_transaction", feed="txn_raw",
        record_type=None, keys=["stm_transaction_id"],
        columns=transaction_columns(),
        sources=[("src_portfolio_id", trim_text("portfolio_id")),
                 ("src_entity_id", trim_text("entity_id")),
                 ("src_security_id", trim_text("security_id"))],
        source_system_id=5, parents=TRANSACTION_PARENTS, rules=transaction_rules,
        raw_columns=TRANSACTION_RAW)


# Steps in dependency order, with the feed group each belongs to.
SPECS: dict[str, Callable[[], ConformSpec]] = {
    "investment_team": team,
    "portfolio_group": portfolio_group,
    "portfolio": portfolio,
    "entity": entity,
    "asset": asset,
    "ws_online_security": market_security,
    "ws_online_pricing": pricing,
    "portfolio_entity_ownership": portfolio_entity_stake,
    "entity_asset_ownership": entity_asset_stake,
    "security": security,
    "position_transaction": transaction,
}

GROUPS = {
    "enterprise": ["investment_team", "portfolio_group", "portfolio"],
    "entity": ["entity", "portfolio_entity_ownership", "entity_asset_ownership"],
    "market": ["ws_online_security", "ws_online_pricing"],
}

# Steps a step reads besides its own feed.
DEPENDS = {
    "portfolio_group": ["investment_team"],
    "portfolio": ["portfolio_group"],
    "ws_online_pricing": ["ws_online_security"],
    "portfolio_entity_ownership": ["portfolio", "entity"],
    "entity_asset_ownership": ["entity", "asset"],
    "security": ["ws_online_security"],
    "position_transaction": ["portfolio", "entity", "security"],
}
