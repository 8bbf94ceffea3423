"""Merges that return the new state of a keyed table.

Parquet tables are not updated in place: a merge is a join of the current
state with the incoming rows that yields the whole new state plus an action
per key, which the caller writes to a fresh folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, UNCHANGED, KEEP, IGNORED = "INSERT", "UPDATE", "UNCHANGED", "KEEP", "IGNORED"


def _pack(df: DataFrame, keys: list[str], columns: list[str], alias: str) -> DataFrame:
    return df.select(*keys, F.struct(*[F.col(c) for c in columns]).alias(alias))


def merge_rows(target: DataFrame | None, source: DataFrame, keys: list[str],
               changed: Column, ignore: Column | None = None,
               on_unchanged: dict[str, Column] | None = None,
               on_update: dict[str, Column] | None = None) -> DataFrame:
    """Full-outer merge of ``source`` into ``target`` on ``keys``.

    ``changed`` compares ``_t`` (target row) and ``_s`` (source row) structs.
    New keys are inserted, changed ones take the source row, unchanged ones
    keep the target row (optionally with ``on_unchanged`` column overrides),
    target-only keys are kept and nothing is deleted. Rows where ``ignore`` is
    true keep the target row. Returns the new state with an ``_action`` column.
    """
    columns = source.columns
    if target is None:
        return source.withColumn("_action", F.lit(INSERT))
    t = _pack(target.select(*columns), keys, columns, "_t")
    s = _pack(source, keys, columns, "_s")
    joined = t.join(s, keys, "full_outer")
    action = (F.when(F.col("_t").isNull(), F.lit(INSERT))
              .when(F.col("_s").isNull(), F.lit(KEEP)))
    if ignore is not None:
        action = action.when(ignore, F.lit(IGNORED))
    action = action.when(changed, F.lit(UPDATE)).otherwise(F.lit(UNCHANGED))
    joined = joined.withColumn("_action", action)
    out = []
    for c in columns:
        src_val, tgt_val = F.col("_s")[c], F.col("_t")[c]
        if on_unchanged and c in on_unchanged:
            tgt_val = F.when(F.col("_action") == UNCHANGED, on_unchanged[c]).otherwise(tgt_val)
        if on_update and c in on_update:
            src_val = F.when(F.col("_action") == UPDATE, on_update[c]).otherwise(src_val)
        out.append(F.when(F.col("_action").isin(INSERT, UPDATE), src_val)
                   .otherwise(tgt_val).alias(c))
    return joined.select(*out, "_action")


def merge_on_hash(target: DataFrame | None, source: DataFrame, keys: list[str],
                  hash_col: str = "_row_hash", **kwargs) -> DataFrame:
    """Insert new keys, update keys whose row hash differs, keep the rest."""
    changed = ~F.col("_t")[hash_col].eqNullSafe(F.col("_s")[hash_col])
    return merge_rows(target, source, keys, changed, **kwargs)


def merge_newer(state: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Merge rows carrying ``_last_seen_at``; versions older than the key's last-seen are ignored.

    An unchanged version still advances the key's last-seen time.
    """
    seen_t, seen_s = F.col("_t")["_last_seen_at"], F.col("_s")["_last_seen_at"]
    return merge_rows(state, incoming, keys,
                      changed=~F.col("_t")["_row_hash"].eqNullSafe(F.col("_s")["_row_hash"]),
                      ignore=seen_s < seen_t,
                      on_unchanged={"_last_seen_at": F.greatest(seen_t, seen_s)})


def merge_on_columns(target: DataFrame | None, source: DataFrame, keys: list[str],
                     compare: list[str], **kwargs) -> DataFrame:
    """Insert new keys, update keys where a compared column differs (NULL equals NULL)."""
    if not compare:
        changed = F.lit(False)
    else:
        changed = reduce(lambda a, b: a | b,
                         [~F.col("_t")[c].eqNullSafe(F.col("_s")[c]) for c in compare])
    return merge_rows(target, source, keys, changed, **kwargs)


def append_new(target: DataFrame | None, source: DataFrame, key: list[str]) -> DataFrame:
    """Append source rows whose key is not yet in the target; later versions are ignored."""
    if target is None:
        return source.withColumn("_action", F.lit(INSERT))
    fresh = source.join(target.select(*key), key, "left_anti").withColumn("_action", F.lit(INSERT))
    return target.select(*source.columns).withColumn("_action", F.lit(KEEP)).unionByName(fresh)


def action_counts(df: DataFrame) -> dict:
    """Count rows per merge action (one small aggregate)."""
    row = df.agg(*[F.count_if(F.col("_action") == a).alias(a) for a in
                   (INSERT, UPDATE, UNCHANGED, KEEP, IGNORED)]).first()
    return row.asDict()


def merge_into_large(target: DataFrame | None, source: DataFrame, keys: list[str],
                     merge, source_rows: int | None) -> DataFrame:
    """Merge a small ``source`` into a large ``target`` without shuffling the target.

    When the source's row count is known and within the broadcast bound, its
    keys are broadcast: target rows with other keys pass through a broadcast
    anti join untouched (action KEEP), and only the touched rows take part in
    ``merge``. Otherwise ``merge`` runs on the whole target.
    """
    from tidewater.session import broadcast_if_small
    if target is None:
        return merge(None, source)
    spark = source.sparkSession
    key_set = source.select(*keys).distinct()
    hinted = broadcast_if_small(spark, key_set, source_rows)
    if hinted is key_set:
        return merge(target, source)
    touched = target.join(hinted, keys, "left_semi")
    untouched = target.join(hinted, keys, "left_anti").withColumn("_action", F.lit(KEEP))
    return untouched.unionByName(merge(touched, source).select(*untouched.columns))
