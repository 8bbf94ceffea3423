import numpy as np
import pytest

from tidewater.llm import near_vectors
from tidewater.llm.near_vectors import near_duplicate_vectors

NAN, INF = float("nan"), float("inf")


def by_brute_force(rows, threshold=0.93):
    """(id, links, component, kept) of each row, comparing every pair."""
    units = [None if label is None or vec_id is None or not v or None in v or not np.isfinite(v).all() or not np.any(v)
             else np.array(v) / np.abs(v).max() for vec_id, v, label in rows]
    links = [[j for j, u in enumerate(units) if j != i and units[i] is not None and u is not None and rows[i][2] == rows[j][2]
              and len(u) == len(units[i]) and units[i] @ u / np.sqrt((units[i] @ units[i]) * (u @ u)) >= threshold] for i in range(len(rows))]
    root = [r[0] for r in rows]
    while (new := [min([root[i]] + [root[j] for j in links[i]]) if links[i] else root[i] for i in range(len(rows))]) != root:
        root = new
    return sorted(((r[0], len(links[i]), root[i], r[0] == root[i]) for i, r in enumerate(rows)), key=str)


def linked(spark, rows):
    """Made-up vectors, with extra columns whose names the operator uses itself."""
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, links int, twin string")
    return sorted(map(tuple, near_duplicate_vectors(df).collect()), key=str)


def groups(rng, count, members, noise, size=16):
    """Made-up groups of vectors around random centres."""
    centres = rng.standard_normal((count, 1, size))
    return (centres + noise * rng.standard_normal((count, members, size))).reshape(-1, size)


def test_odd_vectors_link_as_brute_force_says(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0], [3.0, 4.0], [3.0, 4.0], [6.0, 8.0], [3.0, 4.1], [3e300, 4e300],
           [-3.0, -4.0], [1.0], [2.0], [-1.0], [3.0, 4.0, 0.0], [0.0, 1.0], [-0.0, 1.0]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(50, [3.0, 4.0], 2), (51, [3.0, 4.0], None), (None, [3.0, 4.0], 1)]
    assert linked(spark, rows) == by_brute_force(rows)
    assert linked(spark, []) == []


@pytest.mark.parametrize("bucket, part", [(1024, 2048), (40, 2048), (10_000, 70)])
def test_buckets_and_their_parts_find_all_links(spark, monkeypatch, bucket, part):
    monkeypatch.setattr(near_vectors, "BUCKET", bucket)
    monkeypatch.setattr(near_vectors, "PART", part)
    rng = np.random.default_rng(5)
    vectors = np.vstack([groups(rng, 60, 5, 0.2), groups(rng, 1, 150, 0.1), groups(rng, 20, 3, 0.3)])
    rows = [(int(i), v.tolist(), int(i) % 2) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    assert linked(spark, rows) == by_brute_force(rows)
