"""Parent-key checks as semi and anti joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fk_valid(child: DataFrame, parents: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Child rows whose every (column, parent table, parent key) reference exists."""
    out = child
    for col, parent, key in parents:
        keys = parent.select(F.col(key).alias(col)).distinct()
        out = out.join(keys, col, "left_semi")
    return out


def fk_orphans(child: DataFrame, parent: DataFrame, column: str, key: str) -> DataFrame:
    """Child rows whose reference is missing from the parent (NULL references included)."""
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    return child.join(keys, child[column] == keys["_parent_key"], "left_anti")
