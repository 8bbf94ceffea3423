"""Matching securities to market-data records by identifier tiers.

Every tier's market side is first reduced to one row per identifier value
(candidate count and lowest candidate), so a popular identifier never fans
out into one row per candidate: each security joins at most one row per tier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTIFIERS = ["bank_loan_id", "cusip", "isin", "ticker"]

# Match tiers in priority order: (name, columns compared, match key label,
# confidence of a single candidate).
SECURITY_TIERS = [
    ("loan", ["bank_loan_id"], "BANK_LOAN_ID", "HIGH"),
    ("cusip", ["cusip"], "CUSIP", "HIGH"),
    ("isin", ["isin"], "ISIN", "HIGH"),
    ("ticker", ["ticker", "security_type"], "TICKER_TYPE", "MEDIUM"),
]


def _all_present(cols: list[str], prefix: str = "") -> Column:
    return reduce(lambda a, b: a & b, [F.col(prefix + c).isNotNull() for c in cols])


def tier_candidates(ref: DataFrame, cols: list[str], ref_id: str, tag: str,
                    carry: list[str]) -> DataFrame:
    """One row per identifier value: candidate count and the lowest candidate."""
    return (ref.filter(_all_present(cols))
            .groupBy(*[F.col(c).alias(f"{tag}_{c}") for c in cols])
            .agg(F.count(F.lit(1)).alias(f"{tag}_n"),
                 F.min(F.struct(F.col(ref_id).alias("id"), *[F.col(c) for c in carry]))
                 .alias(f"{tag}_best")))


def attach_tiers(left: DataFrame, ref: DataFrame, tiers, ref_id: str,
                 carry: list[str]) -> DataFrame:
    """Left-join every tier's per-value candidates onto ``left``.

    NULL identifiers never match because equi-joins do not match NULL.
    """
    out = left
    for tag, cols, _, _ in tiers:
        cand = tier_candidates(ref, cols, ref_id, tag, carry)
        cond = reduce(lambda a, b: a & b, [out[c] == cand[f"{tag}_{c}"] for c in cols])
        out = out.join(cand, cond, "left").drop(*[f"{tag}_{c}" for c in cols])
    return out


def cascade_match(left: DataFrame, ref: DataFrame, ref_id: str = "wso_security_id",
                  tiers=SECURITY_TIERS, ambiguous_tier: str = "cusip") -> DataFrame:
    """First tier with any candidate wins; adds status, key, confidence and candidate.

    In ``ambiguous_tier`` several candidates give AMBIGUOUS (no fall-through);
    elsewhere the lowest candidate id is taken. ``_match`` holds the chosen
    candidate (id and identifiers) or NULL.
    """
    df = attach_tiers(left, ref, tiers, ref_id, IDENTIFIERS)
    status = key = conf = best = None
    for tag, _, label, confidence in tiers:
        hit = F.col(f"{tag}_n").isNotNull()
        if tag == ambiguous_tier:
            many = F.col(f"{tag}_n") > 1
            s_val = F.when(many, F.lit("AMBIGUOUS")).otherwise(F.lit("MATCHED"))
            k_val = F.when(many, F.lit(f"{label}_AMBIGUOUS")).otherwise(F.lit(label))
            c_val = F.when(many, F.lit("LOW")).otherwise(F.lit(confidence))
        else:
            s_val, k_val, c_val = F.lit("MATCHED"), F.lit(label), F.lit(confidence)
        b_val = F.col(f"{tag}_best")
        if status is None:
            status, key = F.when(hit, s_val), F.when(hit, k_val)
            conf, best = F.when(hit, c_val), F.when(hit, b_val)
        else:
            status, key = status.when(hit, s_val), key.when(hit, k_val)
            conf, best = conf.when(hit, c_val), best.when(hit, b_val)
    drop = [c for t in tiers for c in (f"{t[0]}_n", f"{t[0]}_best")]
    return (df.withColumn("_wso_match_status", status.otherwise(F.lit("UNMATCHED")))
            .withColumn("_wso_match_key", key.otherwise(F.lit(None).cast("string")))
            .withColumn("_wso_match_confidence", conf.otherwise(F.lit(None).cast("string")))
            .withColumn("_match", best)
            .drop(*drop))


def _shared_identifiers(tiers) -> Column:
    """For every set of tiers a struct of its number and the row's values for it; NULL if one is missing."""
    sets = []
    for number in range(1, 1 << len(tiers)):
        cols = list(dict.fromkeys(c for i, tier in enumerate(tiers) if number >> i & 1 for c in tier[1]))
        sets.append(F.when(_all_present(cols), F.struct(F.lit(number).alias("tiers"), F.array(*cols).alias("values"))))
    return F.array(*sets)


def cascade_match_strict(left: DataFrame, ref: DataFrame, key: str,
                         ref_id: str = "wso_security_id", tiers=SECURITY_TIERS) -> DataFrame:
    """Strict matching: several distinct candidates on any identifier is AMBIGUOUS.

    ``key`` tells the rows of ``left`` apart. Every record is listed once for
    each set of tiers whose identifiers it has, and market records are counted
    per listed value. One join with these counts gives the number of distinct
    candidates by inclusion and exclusion, so no security is ever paired with
    its individual candidates, however many share an identifier.
    """
    counts = (ref.select(ref_id, *IDENTIFIERS, F.explode(_shared_identifiers(tiers)).alias("_shared"))
              .filter("_shared is not null").groupBy("_shared")
              .agg(F.count_distinct(ref_id).alias("_n"),
                   F.min(F.struct(F.col(ref_id).alias("id"), *IDENTIFIERS)).alias("_lowest")))
    listed = (left.select(key, F.struct(*left.columns).alias("_row"), F.posexplode(_shared_identifiers(tiers)).alias("_at", "_shared"))
              .filter("_at = 0 or _shared is not null"))                  # the first one keeps rows without identifiers
    number = F.col("_shared.tiers")
    sign = F.when(F.bit_count(number) % 2 == 1, 1).otherwise(-1)
    single_tier = F.when((F.bit_count(number) == 1) & F.col("_n").isNotNull(), F.struct(number.alias("tier"), "_lowest"))
    found = (listed.join(counts, "_shared", "left").groupBy(key)
             .agg(F.any_value("_row").alias("_row"), F.coalesce(F.sum(sign * F.col("_n")), F.lit(0)).alias("candidate_count"),
                  F.min(single_tier).alias("_best")))
    one, some = F.col("candidate_count") == 1, F.col("candidate_count") > 0
    label = F.element_at(F.create_map(*[F.lit(v) for i, tier in enumerate(tiers) for v in (1 << i, tier[2])]), F.col("_best.tier"))
    own = [F.when(one, F.coalesce(F.col(f"_best._lowest.{c}"), F.col(f"_row.{c}"))).otherwise(F.col(f"_row.{c}")).alias(c)
           if c in IDENTIFIERS else F.col(f"_row.{c}") for c in left.columns]
    return found.select(
        *own, "candidate_count",
        F.when(one, "MATCHED").when(some, "AMBIGUOUS").otherwise("UNMATCHED").alias("_wso_match_status"),
        F.when(some, label).alias("_wso_match_key"), F.when(one, "EXACT").alias("_wso_match_confidence"))


def identifier_ambiguity(ref: DataFrame, ref_id: str = "wso_security_id",
                         identifiers=tuple(IDENTIFIERS)) -> DataFrame:
    """Identifier values held by more than one market record."""
    parts = []
    for kind in identifiers:
        parts.append(ref.filter(F.col(kind).isNotNull())
                     .groupBy(F.lit(kind).alias("identifier_kind"),
                              F.col(kind).alias("identifier_value"))
                     .agg(F.count(F.lit(1)).alias("record_count"),
                          F.min(ref_id).alias("min_wso_security_id"))
                     .filter(F.col("record_count") > 1))
    return reduce(DataFrame.unionByName, parts)
