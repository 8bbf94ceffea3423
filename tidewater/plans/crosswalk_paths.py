"""The stored table of multi-hop paths between registry keys, kept current as edges change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.graph import active_edges
from tidewater.operators.keys import number_new_keys
from tidewater.plans.store import Warehouse

RELIABILITY = ["EXACT", "HIGH", "MEDIUM", "LOW"]     # mapping confidences, strongest first
PATHS, EDGES = "meta/key_crosswalk_paths", "meta/key_crosswalk_edges"
PAIR = ["from_key_id", "to_key_id", "hop_count"]


def usable_edges(registry: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Active edges between active keys, with the rank of their confidence; unknown ones rank lowest."""
    rank = F.array_position(F.array(*map(F.lit, RELIABILITY)), F.col("mapping_confidence"))
    ranks = crosswalk.select("crosswalk_id", F.when(rank > 0, rank).otherwise(len(RELIABILITY)).cast("int").alias("rank"))
    return active_edges(crosswalk, registry, active_keys_only=True).join(ranks, "crosswalk_id")


def best_paths(edges: DataFrame, starts: DataFrame, max_hops: int) -> DataFrame:
    """The best cycle-free path per pair of keys and number of edges, from the given keys only.

    A path is as reliable as its weakest edge; of equally reliable ones the
    smallest list of edge ids wins.
    """
    step = edges.select(F.col("from_key_id").alias("_from"), F.col("to_key_id").alias("_to"), "crosswalk_id", "rank")
    open_paths = starts.select("from_key_id", F.col("from_key_id").alias("last"), F.array("from_key_id").alias("visited"),
                               F.array().cast("array<bigint>").alias("path"), F.lit(0).alias("weakest"))
    levels = []
    for hop in range(1, max_hops + 1):
        open_paths = (open_paths.join(step, F.col("last") == F.col("_from")).filter(~F.array_contains("visited", F.col("_to")))
                      .select("from_key_id", F.col("_to").alias("last"), F.array_append("visited", F.col("_to")).alias("visited"),
                              F.array_append("path", F.col("crosswalk_id")).alias("path"), F.greatest("weakest", "rank").alias("weakest")))
        levels.append(open_paths.groupBy("from_key_id", F.col("last").alias("to_key_id"), F.lit(hop).alias("hop_count"))
                      .agg(F.min(F.struct("weakest", "path")).alias("_best")))
    return reduce(DataFrame.unionByName, levels).select(
        *PAIR, F.col("_best.path").alias("path_crosswalk_ids"),
        F.element_at(F.array(*map(F.lit, RELIABILITY)), F.col("_best.weakest")).alias("path_reliability"))


def affected_starts(paths: DataFrame, gone: DataFrame, new: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Keys whose best paths may differ once ``gone`` edges have left and ``new`` ones have come.

    These are the starts of stored paths over an edge that is gone, and all keys
    from which a new edge can be reached in time.
    """
    lost = (paths.filter("is_active").select("from_key_id", F.explode("path_crosswalk_ids").alias("crosswalk_id"))
            .join(gone, "crosswalk_id", "left_semi").select("from_key_id"))
    back = edges.select("from_key_id", "to_key_id").distinct()
    reached = new.select("from_key_id").distinct()
    levels = [lost, reached]
    for _ in range(1, max_hops):
        reached = (back.join(reached.withColumnRenamed("from_key_id", "to_key_id"), "to_key_id", "left_semi")
                   .select("from_key_id").distinct())
        levels.append(reached)
    return reduce(DataFrame.union, levels).distinct()


def maintain_paths(wh: Warehouse, registry: DataFrame, crosswalk: DataFrame, now: str, max_hops: int = 5) -> DataFrame:
    """Bring the stored path table of ``wh`` up to date with the crosswalk and return it.

    The edges that the table was last built from are stored beside it, so only
    paths from keys that a changed edge can affect are searched again. Rows whose
    path stays the same keep every value. Other rows keep ``path_id`` and
    ``created_at``; a row without a path any more keeps its last one and becomes
    inactive. The first call builds the table. A stopped call can be repeated: the edges
    are stored last, and a repeated search changes no row.
    """
    work = Warehouse.scratch(wh.spark, "crosswalk-paths")
    edges = work.write(usable_edges(registry, crosswalk), "edges")
    stamp = F.lit(now).cast("timestamp_ntz")
    if wh.has_table(PATHS):
        stored = wh.read(PATHS)
        known = wh.read(EDGES) if wh.has_table(EDGES) else edges.limit(0)
    else:
        known = edges.limit(0)
        stored = wh.spark.createDataFrame([], "path_id bigint, from_key_id bigint, to_key_id bigint, hop_count int, "
                                              "path_crosswalk_ids array<bigint>, path_reliability string, is_active boolean, "
                                              "created_at timestamp_ntz, updated_at timestamp_ntz")
    starts = work.write(affected_starts(stored, known.exceptAll(edges), edges.exceptAll(known), edges, max_hops), "starts")
    fresh = best_paths(edges, starts, max_hops).select(
        *PAIR, F.struct("path_crosswalk_ids", "path_reliability").alias("_new"))
    merged = work.write(stored.join(starts, "from_key_id", "left_semi").join(fresh, PAIR, "full"), "merged")

    old = F.struct("path_crosswalk_ids", "path_reliability")
    lives = F.col("_new").isNotNull()
    same = F.when(lives, F.col("is_active") & old.eqNullSafe(F.col("_new"))).otherwise(~F.col("is_active"))
    path = F.coalesce("_new", old)
    updated = merged.filter("path_id is not null").select(
        "path_id", *PAIR, path["path_crosswalk_ids"].alias("path_crosswalk_ids"), path["path_reliability"].alias("path_reliability"),
        lives.alias("is_active"), "created_at", F.when(same, F.col("updated_at")).otherwise(stamp).alias("updated_at"))
    top = stored.agg(F.coalesce(F.max("path_id"), F.lit(0))).first()[0]
    added = number_new_keys(merged.filter("path_id is null").select(*PAIR, "_new.*", F.struct(*PAIR).alias("_pair")), "_pair", "path_id",
                            top, work.write, int(wh.spark.conf.get("spark.sql.shuffle.partitions")))
    added = added.select("path_id", *PAIR, "path_crosswalk_ids", "path_reliability", F.lit(True).alias("is_active"),
                         stamp.alias("created_at"), stamp.alias("updated_at"))
    wh.write(stored.join(starts, "from_key_id", "left_anti").select(*updated.columns).unionByName(updated).unionByName(added), PATHS)
    wh.write(edges, EDGES)
    return wh.read(PATHS)
