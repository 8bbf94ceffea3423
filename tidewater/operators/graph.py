"""Walks, paths, components and cycles over the key crosswalk graph.

Keys are vertices and crosswalk rows directed edges. Every search extends a
frontier by one edge per round with an equi-join, so each round is a
distributed join rather than a driver-side loop over rows; rounds are bounded
by the hop limit or by the number of vertices.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW = " → "


def active_edges(crosswalk: DataFrame, registry: DataFrame, active_keys_only: bool = False) -> DataFrame:
    """Active crosswalk edges whose two ends are registry keys (optionally active ones)."""
    keys = registry.filter("is_active") if active_keys_only else registry
    ids = keys.select("key_id")
    return (crosswalk.filter("is_active")
            .join(ids.withColumnRenamed("key_id", "from_key_id"), "from_key_id", "left_semi")
            .join(ids.withColumnRenamed("key_id", "to_key_id"), "to_key_id", "left_semi")
            .select("crosswalk_id", "from_key_id", "to_key_id"))


def walks(registry: DataFrame, crosswalk: DataFrame, max_hops: int = 5) -> DataFrame:
    """Every directed walk of 1..max_hops edges from each key name, without cycle guard."""
    names = registry.select("key_id", "key_name")
    edges = (active_edges(crosswalk, registry)
             .join(names.withColumnRenamed("key_id", "to_key_id")
                   .withColumnRenamed("key_name", "to_name"), "to_key_id"))
    frontier = (edges.join(names.withColumnRenamed("key_id", "from_key_id"), "from_key_id")
                .select(F.col("key_name").alias("source_key_name"),
                        F.concat(F.col("key_name"), F.lit(ARROW), F.col("to_name")).alias("path"),
                        F.col("to_key_id").alias("last"), F.lit(1).alias("hop")))
    levels = [frontier]
    for hop in range(2, max_hops + 1):
        frontier = (frontier.join(edges, F.col("last") == F.col("from_key_id"))
                    .select("source_key_name",
                            F.concat(F.col("path"), F.lit(ARROW), F.col("to_name")).alias("path"),
                            F.col("to_key_id").alias("last"), F.lit(hop).alias("hop")))
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels).select("source_key_name", "path", "hop")


def simple_paths(registry: DataFrame, crosswalk: DataFrame, max_hops: int = 5) -> DataFrame:
    """All simple paths of 1..max_hops edges between distinct active keys."""
    edges = active_edges(crosswalk, registry.filter("is_active"))
    frontier = edges.select(F.col("from_key_id"), F.col("to_key_id").alias("last"),
                            F.array("from_key_id", "to_key_id").alias("visited"),
                            F.array("crosswalk_id").alias("path_crosswalk_ids"))
    frontier = frontier.filter(F.col("from_key_id") != F.col("last"))
    levels = [frontier]
    step = edges.select(F.col("from_key_id").alias("_from"), F.col("to_key_id").alias("_to"),
                        F.col("crosswalk_id").alias("_edge"))
    for _ in range(2, max_hops + 1):
        frontier = (frontier.join(step, F.col("last") == F.col("_from"))
                    .filter(~F.array_contains("visited", F.col("_to")))
                    .select("from_key_id", F.col("_to").alias("last"),
                            F.array_append("visited", F.col("_to")).alias("visited"),
                            F.array_append("path_crosswalk_ids", F.col("_edge"))
                            .alias("path_crosswalk_ids")))
        levels.append(frontier)
    return (reduce(DataFrame.unionByName, levels)
            .select("from_key_id", F.col("last").alias("to_key_id"), "path_crosswalk_ids",
                    F.size("path_crosswalk_ids").alias("hop_count")))


def reachable(starts: DataFrame, edges: DataFrame,
              materialise: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every vertex reachable from each start, itself included, over any number of edges.

    ``starts`` has one column ``start``; ``edges`` has ``source`` and ``target``.
    Each round follows the edges out of the newly reached pairs only, so cycles
    end; rounds stop when nothing new is reached.
    """
    found = frontier = materialise(
        starts.select("start", F.col("start").alias("reached")).distinct(), "reached_0")
    for step in count(1):
        onward = (frontier.join(edges, F.col("reached") == F.col("source"))
                  .select("start", F.col("target").alias("reached")).distinct())
        frontier = materialise(onward.join(found, ["start", "reached"], "left_anti"), f"reached_{step}")
        if frontier.isEmpty():
            return found
        found = found.unionByName(frontier)


def connected_components(vertices: DataFrame, edges: DataFrame,
                         materialise: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Smallest vertex id of each vertex's undirected component, by label propagation.

    Each round every vertex takes the smallest label among itself and its
    neighbours; rounds stop when no label changes. Labels are written after
    every round (``materialise``) so the plan does not grow with the rounds.
    """
    undirected = (edges.select(F.col("from_key_id").alias("a"), F.col("to_key_id").alias("b"))
                  .unionByName(edges.select(F.col("to_key_id").alias("a"),
                                            F.col("from_key_id").alias("b")))
                  .filter(F.col("a") != F.col("b")).distinct())
    labels = materialise(vertices.select("key_id", F.col("key_id").alias("label")), 0)
    for round_no in count(1):
        offers = (undirected.join(labels.withColumnRenamed("key_id", "b"), "b")
                  .groupBy(F.col("a").alias("key_id")).agg(F.min("label").alias("offer")))
        updated = (labels.join(offers, "key_id", "left")
                   .select("key_id", F.least("label", F.coalesce("offer", "label")).alias("label"),
                           (F.coalesce(F.col("offer"), F.col("label")) < F.col("label"))
                           .alias("_changed")))
        updated = materialise(updated, round_no)
        if updated.filter("_changed").isEmpty():
            labels = updated.drop("_changed")
            break
        labels = updated.drop("_changed")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("key_id", F.col("label").alias("component_id"), "component_size"))


def directed_cycles(edges: DataFrame, materialise: Callable[[DataFrame, str], DataFrame],
                    max_length: int) -> DataFrame:
    """Simple directed cycles, each listed once starting from its smallest vertex.

    A cycle is grown from its smallest vertex through larger vertices only,
    so rotations are never produced twice; parallel edges count once. Open
    paths are written after every round and the search stops when none is
    left, or after ``max_length`` edges (the number of vertices suffices).
    """
    pairs = edges.select("from_key_id", "to_key_id").distinct()
    loops = (pairs.filter(F.col("from_key_id") == F.col("to_key_id"))
             .select(F.array("from_key_id").alias("cycle_key_ids"),
                     F.lit(1).alias("cycle_length")))
    step = (pairs.filter(F.col("from_key_id") != F.col("to_key_id"))
            .select(F.col("from_key_id").alias("_from"), F.col("to_key_id").alias("_to")))
    frontier = materialise(step.filter(F.col("_to") > F.col("_from"))
                           .select(F.col("_from").alias("start"), F.col("_to").alias("last"),
                                   F.array("_from", "_to").alias("visited")), "open_1")
    found = [loops]
    for length in range(2, max_length + 1):
        if frontier.isEmpty():
            break
        nxt = frontier.join(step, F.col("last") == F.col("_from"))
        found.append(materialise(
            nxt.filter(F.col("_to") == F.col("start"))
            .select(F.col("visited").alias("cycle_key_ids"), F.lit(length).alias("cycle_length")),
            f"closed_{length}"))
        frontier = materialise(
            nxt.filter((F.col("_to") > F.col("start")) & ~F.array_contains("visited", F.col("_to")))
            .select("start", F.col("_to").alias("last"),
                    F.array_append("visited", F.col("_to")).alias("visited")), f"open_{length}")
    return reduce(DataFrame.unionByName, found)
