import random

from tidewater.plans.crosswalk_paths import RELIABILITY, maintain_paths
from tidewater.plans.store import Warehouse

KEYS = range(1, 9)


def best_by_loop(edges, active):
    """The best path per pair and length, found by trying every cycle-free path."""
    rank = {c: i for i, c in enumerate(RELIABILITY)}
    best = {}

    def go(start, visited, path, weakest):
        for edge, (a, b, confidence, on) in edges.items():
            if on and a == visited[-1] and b not in visited and a in active and b in active:
                here = max(weakest, rank.get(confidence, 3)), (*path, edge)
                at = start, b, len(here[1])
                best[at] = min(best.get(at, here), here)
                if len(here[1]) < 5:
                    go(start, (*visited, b), here[1], here[0])
    for key in active:
        go(key, (key,), (), 0)
    return {at: (path, RELIABILITY[weakest]) for at, (weakest, path) in best.items()}


def test_table_equals_a_full_search_after_random_edits(spark):
    # Made-up crosswalk: random edges that come, go and change their confidence, and keys that are switched off.
    rnd, wh = random.Random(5), Warehouse.scratch(spark, "paths")
    confidence = [*RELIABILITY, "guessed", None]
    edges = {i: (rnd.choice(KEYS), rnd.choice(KEYS), rnd.choice(confidence), True) for i in range(1, 11)}
    active, before = set(KEYS), {}
    for edit in range(5):
        registry = spark.createDataFrame([(k, k in active) for k in KEYS], "key_id bigint, is_active boolean")
        crosswalk = spark.createDataFrame([(i, *e) for i, e in edges.items()],
                                          "crosswalk_id bigint, from_key_id bigint, to_key_id bigint, mapping_confidence string, is_active boolean")
        now = f"2025-01-0{edit + 1} 00:00:00"
        table = maintain_paths(wh, registry, crosswalk, now).collect()
        rows = {(r.from_key_id, r.to_key_id, r.hop_count): r for r in table}
        assert len(rows) == len(table) == len({r.path_id for r in table})
        best = best_by_loop(edges, active)
        assert {at: (tuple(r.path_crosswalk_ids), r.path_reliability) for at, r in rows.items() if r.is_active} == best
        assert set(rows) == set(before) | set(best)
        for at, old in before.items():
            row = rows[at]
            assert (row.path_id, row.created_at) == (old.path_id, old.created_at)
            if at not in best:
                assert row.path_crosswalk_ids == old.path_crosswalk_ids and row.path_reliability == old.path_reliability
            unchanged = row[:7] == old[:7]
            assert str(row.updated_at) == (str(old.updated_at) if unchanged else now)
        before = rows
        for i in rnd.sample(sorted(edges), 3):
            a, b, c, on = edges[i]
            edges[i] = rnd.choice([(a, b, c, not on), (a, b, rnd.choice(confidence), on), (b, a, c, True)])
        edges[len(edges) + 1] = rnd.choice(KEYS), rnd.choice(KEYS), "HIGH", True
        active = set(KEYS) - {rnd.choice(KEYS)} if edit % 2 else set(KEYS)
