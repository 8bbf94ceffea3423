import datetime
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions.finance import internal_rate
from tidewater.plans import valuation
from tidewater.plans.runs import silver_run

DAY = datetime.date


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_holdings_are_valued_as_a_plain_loop_does(spark, data_dir, folder):
    raw = os.path.join(data_dir, folder)
    silver = silver_run(spark, raw)
    matched = dict(map(tuple, valuation.matched_securities(silver).collect()))
    assert set(matched) == {r[0] for r in silver.table("security").filter("_wso_match_status = 'MATCHED'").collect()}
    prices = defaultdict(list)
    for p in silver.table("ws_online_pricing").filter("price_close is not null").collect():
        prices[p.wso_security_id].append((p.price_date, p.price_close, p.currency))
    trades = [t for t in silver.table("position_transaction").collect() if t.transaction_status != "CANCELLED"]
    want = defaultdict(lambda: [0, 0, None])
    ends = valuation.month_ends(DAY(2024, 1, 31), DAY(2025, 12, 31))
    assert len(ends) == 24 and ends[1] == DAY(2024, 2, 29)
    for end in ends:
        held = defaultdict(Decimal)
        for t in trades:
            if t.as_of_date <= end:
                held[t.portfolio_enterprise_key, t.security_enterprise_key] += {"BUY": 1, "SELL": -1}.get(t.transaction_type, 0) * (t.quantity or 0)
        for (portfolio, security), quantity in held.items():
            if quantity:
                price = max((p for p in prices[matched.get(security)] if p[0] <= end), default=None, key=lambda p: p[0])
                row = want[portfolio, end, price and price[2]]
                row[0] += 1
                if price:
                    row[1] += 1
                    row[2] = (row[2] or 0) + quantity * price[1]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in valuation.mark_to_market(spark, raw).collect()}
    assert got == {k: (n, m, v if v is None else v.quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, (n, m, v) in want.items()}


def flows_of_roots(*roots):
    """Made-up yearly flows whose discounted sum is zero at exactly the given rates."""
    amounts = [1.0]
    for root in roots:                       # multiply by 1 - (1 + root) / (1 + rate)
        amounts = [a - (1 + root) * b for a, b in zip([*amounts, 0.0], [0.0, *amounts])]
    return [(float(year), amount) for year, amount in enumerate(amounts)]


@pytest.mark.parametrize("flows, rate", [
    (flows_of_roots(0.1), 0.1), (flows_of_roots(-0.5), -0.5), (flows_of_roots(9.9), 9.9), (flows_of_roots(11.0), None),
    (flows_of_roots(0.25, 4.0), 0.25), (flows_of_roots(-0.3, 0.2, 2.0), 0.2), (flows_of_roots(0.3001, 0.3), 0.3), (flows_of_roots(0.0, 0.5), 0.0),
    ([(0.0, -100.0)], None), ([(0.0, 100.0), (1.0, 20.0)], None), ([(0.0, 100.0), (1.0, -210.0), (2.0, 111.0)], None), ([(0.0, 0.0)], 0.0)])
def test_rate_nearest_to_zero_among_several(spark, flows, rate):
    df = spark.createDataFrame([(flows,)], "flows array<struct<years: double, amount: double>>")
    got = df.select(internal_rate(F.col("flows"))).first()[0]
    assert got is None if rate is None else math.isclose(got, rate, abs_tol=1e-6)


def test_fund_returns_follow_from_their_transactions(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.001")
    silver, end = silver_run(spark, raw), DAY(2025, 12, 31)
    fund = {r.portfolio_enterprise_key: r.portfolio_group_enterprise_key for r in silver.table("portfolio").collect()}
    trades = defaultdict(list)
    for t in silver.table("position_transaction").collect():
        if t.transaction_amount_usd is not None and t.transaction_status != "CANCELLED" and t.as_of_date <= end:
            trades[fund[t.portfolio_enterprise_key]].append((t.as_of_date, t.transaction_type, t.transaction_amount_usd))
    rows = {r[0]: r for r in valuation.fund_performance(spark, raw).collect()}
    assert set(rows) == set(trades)
    for key, mine in trades.items():
        r = rows[key]
        assert r.paid_in == sum(a for _, kind, a in mine if kind == "BUY")
        assert r.distributed == -sum(a for _, kind, a in mine if kind == "SELL")
        assert r.nav == sum(a for *_, a in mine)
        if r.paid_in > 0:
            assert math.isclose(r.dpi, r.distributed / r.paid_in, abs_tol=1e-6)
            assert math.isclose(r.tvpi, (r.distributed + r.nav) / r.paid_in, abs_tol=1e-6)
        flows = [(day, -float(a)) for day, kind, a in mine if kind in ("BUY", "SELL")]
        start = min((day for day, _ in flows), default=None)

        def worth(rate):
            return sum(a * (1 + rate) ** (-(day - start).days / 365) for day, a in [*flows, (end, float(r.nav))])
        if r.irr is not None:
            assert worth(r.irr - 2e-6) * worth(r.irr + 2e-6) <= 0
        elif flows:
            assert len({worth(-0.98 + i / 500) > 0 for i in range(5000)}) == 1
    assert any(r.irr is not None for r in rows.values())
