"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import glob
import os
from decimal import Decimal

import duckdb


def duck(sf_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, con, sql: str):
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    res = con.execute(sql)
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    cols = [d[0] for d in res.description]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
