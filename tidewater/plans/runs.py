"""Shared silver and gold runs per raw folder, so queries in one process reuse tables."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

from tidewater.plans.gold import GoldRun
from tidewater.plans.silver import DEFAULT_NOW, SilverRun
from tidewater.sources.raw import RAW_FEEDS, data_version

_RUNS: dict = {}
_GUARD = threading.Lock()


def silver_run(spark: SparkSession, raw_dir: str, now: str = DEFAULT_NOW, **kwargs) -> SilverRun:
    key = ("silver", id(spark), data_version(spark, raw_dir, RAW_FEEDS), now, tuple(sorted(kwargs.items())))
    with _GUARD:
        if key not in _RUNS:
            _RUNS[key] = SilverRun(spark, raw_dir, now=now, **kwargs)
        return _RUNS[key]


def gold_run(spark: SparkSession, raw_dir: str, now: str = DEFAULT_NOW,
             actor: str = "loader") -> GoldRun:
    silver = silver_run(spark, raw_dir, now)
    key = ("gold", id(spark), silver.wh.root, now, actor)
    with _GUARD:
        if key not in _RUNS:
            _RUNS[key] = GoldRun(silver, now=now, actor=actor)
        return _RUNS[key]
