import datetime
import os
import random
from decimal import Decimal

from tidewater.operators.periods import periods_above
from tidewater.plans import reports

START = datetime.date(2025, 1, 1)


def by_days(rows, last=70):
    """Periods found by adding up every single day; a sum that lasts to the end never ends."""
    out = set()
    for key in {r[0] for r in rows}:
        run = []
        for day in [START + datetime.timedelta(d) for d in range(last + 1)]:
            valid = [w for k, a, b, w in rows if k == key and a <= day and (b is None or day < b)]
            if sum(valid) > 1 and day != START + datetime.timedelta(last):
                run.append((day, sum(valid), len(valid)))
            elif run:
                out.add((key, run[0][0], None if sum(valid) > 1 else day, max(r[1] for r in run), max(r[2] for r in run)))
                run = []
    return out


def test_periods_equal_a_count_day_by_day(spark):
    rng, rows = random.Random(7), []
    for key in range(60):                                    # made-up stakes in quarters, so that sums of exactly one occur
        for _ in range(rng.randint(1, 7)):
            a = rng.randint(0, 50)
            end = None if rng.random() < 0.2 else START + datetime.timedelta(a + rng.randint(1, 15))
            rows.append((key, START + datetime.timedelta(a), end, Decimal(rng.randint(1, 4)) / 4))
    df = spark.createDataFrame(rows, "k int, a date, b date, w decimal(5,4)")
    got = set(map(tuple, periods_above(df, ["k"], "a", "b", "w", 1).collect()))
    assert got == by_days(rows) and len(got) > 40 and any(r[2] is None for r in got)


def test_a_date_lies_in_a_period_exactly_when_the_check_reports_it(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.001")
    periods = reports.over_allocated_periods(spark, raw).collect()
    for as_of in ("2024-09-01", "2025-06-30"):
        day = datetime.date.fromisoformat(as_of)
        now = {tuple(p[:3]) for p in periods if p.period_start <= day and (p.period_end is None or day < p.period_end)}
        assert now == {tuple(r)[:3] for r in reports.ownership_sum_check(spark, raw, as_of).collect()} and now
