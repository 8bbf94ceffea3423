import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import whitening
from tidewater.llm.whitening import fit_whitening, identity_error, whitened


def table(spark, rows, kind="double"):
    return spark.createDataFrame([(i, r, 0) for i, r in enumerate(rows)], f"vec_id long, vector array<{kind}>, n int")


def dense(rows, components):
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    return centred @ vectors[:, ::-1][:, :components] / np.sqrt(values[::-1][:components]), values[::-1]


def coordinates(df, model):
    return np.array([r[0] for r in df.withColumn("w", whitened(model)).orderBy("vec_id").select("w").collect() if r[0] is not None])


def test_components_equal_a_dense_solver_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    rows = np.floor(rng.standard_normal((700, 40)) * np.linspace(90, 60, 40)).astype(int) + 10 ** 9
    df = table(spark, rows.tolist(), "long")
    model = fit_whitening(df, components=4)
    want, values = dense(rows.astype(float), 4)
    got = coordinates(df, model)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)
    assert model.sums.tolist() == rows.sum(axis=0).tolist()
    assert np.isclose(model.total_variance, values.sum())
    assert identity_error(df, model) < 1e-9


def test_a_block_that_is_not_certified_grows(spark, monkeypatch):
    monkeypatch.setattr(whitening, "PATIENCE", 1)
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((300, 24))
    model = fit_whitening(table(spark, rows.tolist()), components=2)
    assert np.allclose(model.variances, dense(rows, 2)[1][:2], rtol=1e-12)


def test_odd_vectors_are_left_out_and_flat_directions_too(spark):
    good = [[1.0, 2.0, 5.0], [2.0, 1.0, 5.0], [4.0, 4.0, 5.0], [4.0, 4.0, 5.0]]
    odd = [None, [], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0, 2.0]]
    df = table(spark, odd + good)
    model = fit_whitening(df)
    assert model.n == 4 and len(model.variances) == 2
    got = df.withColumn("w", whitened(model)).orderBy("vec_id").select("w").collect()
    assert [r[0] is None for r in got] == [True] * 6 + [False] * 4
    assert identity_error(df, model) < 1e-12


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        df = table(spark, rows)
        model = fit_whitening(df)
        assert len(model.variances) == 0 and identity_error(df, model) == 0
        assert df.withColumn("w", whitened(model)).filter(F.size("w") > 0).count() == 0
