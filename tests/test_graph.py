import itertools

from tidewater.operators import graph
from tidewater.plans.store import Warehouse

REG = "key_id bigint, key_name string, is_active boolean"
XW = "crosswalk_id bigint, from_key_id bigint, to_key_id bigint, is_active boolean"


def _graph(spark):
    # Made-up keys and edges: a chain, a 3-cycle, parallel edges, a self-loop,
    # an inactive edge, an edge to an unknown key and an inactive key.
    keys = [(1, "a", True), (2, "b", True), (3, "c", True), (4, "d", True), (5, "e", False),
            (6, "f", True), (7, "b", True)]
    edges = [(10, 1, 2, True), (11, 2, 3, True), (12, 3, 1, True), (13, 3, 4, True),
             (14, 3, 4, True), (15, 4, 4, True), (16, 4, 5, True), (17, 5, 6, False),
             (18, 6, 99, True), (19, 7, 1, True)]
    return spark.createDataFrame(keys, REG), spark.createDataFrame(edges, XW)


def _walks_brute(keys, edges, hops):
    name = {k: n for k, n, _ in keys}
    act = [(f, t) for _, f, t, a in edges if a and f in name and t in name]
    out = []
    frontier = [(name[f], [name[f], name[t]], t) for f, t in act]
    for h in range(1, hops + 1):
        out += [(s, " → ".join(p), h) for s, p, _ in frontier]
        frontier = [(s, p + [name[t]], t) for s, p, last in frontier for f, t in act if f == last]
    return sorted(out)


def test_walks_match_brute_force(spark):
    reg, xw = _graph(spark)
    got = sorted(tuple(r) for r in graph.walks(reg, xw, 5).collect())
    assert got == _walks_brute(reg.collect(), xw.collect(), 5)


def test_simple_paths_match_brute_force(spark):
    reg, xw = _graph(spark)
    got = sorted((r.from_key_id, r.to_key_id, tuple(r.path_crosswalk_ids), r.hop_count)
                 for r in graph.simple_paths(reg, xw, 5).collect())
    active = {k for k, _, a in reg.collect() if a}
    edges = [(e, f, t) for e, f, t, a in xw.collect() if a and f in active and t in active]
    want = []
    for n in range(1, 6):
        for combo in itertools.product(edges, repeat=n):
            nodes = [combo[0][1]] + [c[2] for c in combo]
            if all(combo[i][2] == combo[i + 1][1] for i in range(n - 1)) \
                    and len(set(nodes)) == len(nodes):
                want.append((nodes[0], nodes[-1], tuple(c[0] for c in combo), n))
    assert got == sorted(want)


def test_components_and_cycles(spark):
    reg, xw = _graph(spark)
    edges = graph.active_edges(xw, reg)
    wh = Warehouse.scratch(spark, "graph")
    comp = {r.key_id: (r.component_id, r.component_size) for r in graph.connected_components(
        reg.select("key_id"), edges, lambda d, i: wh.write(d, f"c{i}")).collect()}
    assert comp == {1: (1, 6), 2: (1, 6), 3: (1, 6), 4: (1, 6), 5: (1, 6), 7: (1, 6), 6: (6, 1)}
    cycles = sorted((tuple(r.cycle_key_ids), r.cycle_length) for r in graph.directed_cycles(
        edges, lambda d, n: wh.write(d, f"y{n}"), 7).collect())
    assert cycles == [((1, 2, 3), 3), ((4,), 1)]
