from collections import defaultdict

import pytest

from tidewater.llm import prefix_trie as pt
from tidewater.llm.prefix_trie import prefix_trie


def by_loops(conversations):
    """Nodes and ends of the trie of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[p] for p in children[path])
    nodes = {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p]) for p, m in members.items()}
    return nodes, {(c, members[tuple(t)][0], len(t)) for c, t in conversations.items()}


def built(spark, conversations):
    rows = [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int, depth string")
    return prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


def same(trie, want):
    nodes, ends = list(map(tuple, trie.nodes.collect())), list(map(tuple, trie.ends.collect()))
    assert len(nodes) == len(set(nodes)) and len(ends) == len(set(ends))
    assert (set(nodes), set(ends)) == want


# Made-up chats: a common opening, copies, one that ends inside another, turns that differ only where role and text meet.
CHATS = {9: [("system", "Be brief."), ("user", "é?")], 4: [("system", "Be brief."), ("user", "é?"), ("assistant", "ü" * 9)],
         7: [("system", "Be brief."), ("user", "é?"), ("assistant", "ü" * 9)], 5: [("system", "Be brief.")], 1: [("user", "a")], 2: [("use", "ra")],
         3: [("", "")], 8: [("", ""), ("", "")], 11: [], 0: [],
         **{c: [("system", "Be brief."), *[("user", f"{c % 3} {i}") for i in range(c % 7)]] for c in range(20, 90)},
         100: [("user", "again")] * 300, 101: [("user", "again")] * 299}


@pytest.mark.parametrize("cells", [pt.MOST_CELLS, 1 << 15])
def test_nodes_and_ends_equal_plain_loops(spark, monkeypatch, cells):
    monkeypatch.setattr(pt, "MOST_CELLS", cells)
    monkeypatch.setattr(pt, "BLOCK", 1 << 6 if cells < pt.BLOCK else pt.BLOCK)
    same(built(spark, CHATS), by_loops(CHATS))


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    def full(prefixes):
        sketch = sketched(prefixes)
        sketch[::2] = 2                    # as if other prefixes had used half of the counters
        return sketch
    sketched = pt.prefix_sketch
    monkeypatch.setattr(pt, "prefix_sketch", full)
    same(built(spark, CHATS), by_loops(CHATS))


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 2, "b", None), (1, None, None, "a"), (2, 0, "", "a"), (2, 5, "b", ""), (None, 1, "user", "x"), (3, 1, "u", "s"), (3, 1, "u", "s")]
    same(prefix_trie(spark.createDataFrame(rows, schema)), by_loops({1: [("", "a"), ("b", "")], 2: [("", "a"), ("b", "")], 3: [("u", "s")] * 2}))
    empty = prefix_trie(spark.createDataFrame([], schema))
    assert empty.nodes.count() == empty.ends.count() == 0
