"""Money-weighted rates of return as column expressions."""

from __future__ import annotations

from math import log1p

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 60             # points of the first look on each side of zero
HALVINGS = 60


def internal_rate(flows: Column, lowest: float = -0.99, highest: float = 10.0) -> Column:
    """The yearly rate nearest to zero at which discounted flows sum to zero, or NULL.

    ``flows`` is an array of ``(years, amount)`` structs of doubles. Flows that change sign several
    times can have several rates. The sum is looked at over the whole range, also at
    the bottom of each dip towards zero, so that two close rates are told
    apart from none; each change of sign is then halved down to one rate.
    """
    def worth(x: Column) -> Column:                                # x is the logarithm of 1 + rate
        return F.aggregate(flows, F.lit(0.0), lambda total, flow: total + flow["amount"] * F.exp(-x * flow["years"]))

    def point(x: Column) -> Column:
        return F.struct(x.alias("x"), worth(x).alias("worth"))

    def dip(points: Column, i: Column) -> Column:
        """The x between a point's neighbours where the sum goes furthest towards or past zero, by ternary search."""
        side = F.signum(F.get(points, i)["worth"])
        def nearer(ends: Column, _: Column) -> Column:
            third = (ends["high"] - ends["low"]) / 3
            left, right = ends["low"] + third, ends["high"] - third
            closer = side * worth(left) < side * worth(right)
            return F.struct(F.when(closer, ends["low"]).otherwise(left).alias("low"),
                            F.when(closer, right).otherwise(ends["high"]).alias("high"))
        start = F.struct(F.get(points, i - 1)["x"].alias("low"), F.get(points, i + 1)["x"].alias("high"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, nearer, lambda ends: (ends["low"] + ends["high"]) / 2)

    def halved(points: Column, i: Column) -> Column:
        """The x between a point and the next, of another sign, where the sum is zero."""
        def half(ends: Column, _: Column) -> Column:
            middle = (ends["low"] + ends["high"]) / 2
            same = F.signum(worth(middle)) == ends["sign"]
            return F.struct(F.when(same, middle).otherwise(ends["low"]).alias("low"),
                            F.when(same, ends["high"]).otherwise(middle).alias("high"), ends["sign"].alias("sign"))
        start = F.struct(F.get(points, i)["x"].alias("low"), F.get(points, i + 1)["x"].alias("high"),
                         F.signum(F.get(points, i)["worth"]).alias("sign"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, half, lambda ends: (ends["low"] + ends["high"]) / 2)

    def places(points: Column, last: int) -> Column:
        return F.sequence(F.lit(0), F.size(points) - 1 - last)

    def with_dips(points: Column) -> Column:
        def dips(i: Column) -> Column:
            before, here, after = (F.get(points, i + k)["worth"] for k in (-1, 0, 1))
            return (i > 0) & (here * before > 0) & (here * after > 0) & (F.abs(here) <= F.abs(before)) & (F.abs(here) <= F.abs(after))
        return F.array_sort(F.concat(points, F.transform(F.filter(places(points, 1), dips), lambda i: point(dip(points, i)))))

    def rates(points: Column) -> Column:
        exact = F.transform(F.filter(points, lambda p: p["worth"] == 0), lambda p: p["x"])
        changes = F.filter(places(points, 1), lambda i: F.get(points, i)["worth"] * F.get(points, i + 1)["worth"] < 0)
        return F.transform(F.concat(exact, F.transform(changes, lambda i: halved(points, i))), lambda x: F.exp(x) - 1)

    first = F.transform(F.sequence(F.lit(-STEPS), F.lit(STEPS)), lambda i: point(
        i * F.when(i < 0, F.lit(-log1p(lowest) / STEPS)).otherwise(F.lit(log1p(highest) / STEPS))))

    def let(value: Column, use) -> Column:                         # evaluates ``value`` once for all its uses
        return F.get(F.transform(F.array(value), use), 0)
    nearest = let(let(first, with_dips), lambda points: F.array_min(
        F.transform(rates(points), lambda r: F.struct(F.abs(r).alias("size"), r.alias("rate")))))
    return nearest["rate"]
