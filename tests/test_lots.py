import datetime
import math
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tidewater.operators.lots import first_in_first_out
from tidewater.plans import valuation
from tidewater.plans.runs import gold_run, silver_run
from tidewater.plans.store import Warehouse


def by_loop(trades):
    """Sales (matched quantity, cost) and open lots (quantity left, cost) of one holding after another."""
    lots, sales = defaultdict(list), {}
    for key, ident, _, kind, quantity, amount in sorted(trades, key=lambda t: (t[2], t[3], t[1])):
        if kind == "BUY":
            lots[key].append([ident, quantity, quantity, amount])
            continue
        wanted, cost = quantity, 0.0
        for lot in lots[key]:
            took = min(lot[1], wanted)
            cost += float(lot[3]) * float(took) / float(lot[2])
            lot[1] -= took
            wanted -= took
        sales[ident] = quantity - wanted, cost
    return sales, {i: (left, float(amount) * float(left) / float(size)) for held in lots.values() for i, left, size, amount in held if left}


def same(got, want):
    assert set(got) == set(want)
    for key, (quantity, cost) in want.items():
        assert got[key][0] == quantity and math.isclose(got[key][1], cost, rel_tol=1e-9, abs_tol=1e-6), key


def test_sales_take_the_oldest_lots(spark):
    # Made-up trades: one holding has most of them, many fall on one day, and sales often exceed the stock.
    rnd = random.Random(2)
    trades = [(rnd.choice("aaaaaabc"), f"t{i:04}", datetime.date(2025, 1, 1) + datetime.timedelta(rnd.randrange(40)),
               rnd.choice(["BUY", "SELL"]), Decimal(rnd.randrange(1, 5000)) / 1000, Decimal(rnd.randrange(-900, 90000)) / 100) for i in range(900)]
    trades += [("d", "s1", datetime.date(2025, 1, 1), "SELL", Decimal(1), Decimal(-5)), ("d", "s2", datetime.date(2025, 1, 2), "BUY", Decimal(1), Decimal(5))]
    df = spark.createDataFrame(trades, "holding string, id string, day date, kind string, quantity decimal(18,6), amount decimal(18,4)")
    sales, lots = first_in_first_out(df, ["holding"], Warehouse.scratch(spark, "lots").write)
    want_sales, want_lots = by_loop(trades)
    same({r.id: (r.matched, r.cost) for r in sales.collect()}, want_sales)
    same({r.id: (r.left, r.cost) for r in lots.collect()}, want_lots)
    none, empty = first_in_first_out(df.limit(0), ["holding"], Warehouse.scratch(spark, "lots").write)
    assert none.count() == empty.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_realized_gains_follow_from_the_transactions(spark, data_dir, folder):
    raw = os.path.join(data_dir, folder)
    trades = {t.stm_transaction_id: t for t in silver_run(spark, raw).table("position_transaction").collect()
              if t.transaction_type in ("BUY", "SELL") and t.transaction_status not in ("CANCELLED", None)
              and (t.quantity or 0) > 0 and t.transaction_amount_usd is not None}
    sales, lots = by_loop([((t.portfolio_enterprise_key, t.security_enterprise_key), i, t.as_of_date, t.transaction_type, t.quantity, t.transaction_amount_usd)
                           for i, t in trades.items()])
    rows = {r.stm_transaction_id: r for r in valuation.realized_gains(spark, raw).collect()}
    same({i: (r.matched_quantity, r.cost_usd) for i, r in rows.items()}, sales)
    for i, r in rows.items():
        proceeds = -float(trades[i].transaction_amount_usd) * float(r.matched_quantity) / float(r.quantity)
        assert math.isclose(r.proceeds_usd, proceeds, abs_tol=1e-6) and math.isclose(r.gain_usd, proceeds - r.cost_usd, abs_tol=1e-5)
    same({r.stm_transaction_id: (r.quantity_left, r.cost_usd) for r in gold_run(spark, raw).wh.read(valuation.OPEN_LOTS).collect()}, lots)
