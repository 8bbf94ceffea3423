import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.operators.rules import failed_rules
from tidewater.plans import silver_specs as specs
from tidewater.plans.history import HISTORIES, load_dimension_history, load_history
from tidewater.plans.silver import all_rules, clean
from tidewater.plans.store import Warehouse
from tidewater.sources.raw import SCHEMAS, read_table


def by_loops(spec, raw):
    """Versions of every key, from its cleaned valid records in order of landing."""
    records = defaultdict(dict)
    for r in clean(spec, raw, payload=False).withColumn("_failed", failed_rules(all_rules(spec))).collect():
        if not r._failed:
            known = records[r[spec.keys[0]]].get(r._ingested_at)
            if known is None or r._record_id > known._record_id:
                records[r[spec.keys[0]]][r._ingested_at] = r
    out = set()
    for key, mine in records.items():
        versions = []
        for _, r in sorted(mine.items()):
            if not versions or any(r[c] != versions[-1][c] for c in spec.business):
                versions.append(r)
        ends = [v._ingested_at for v in versions[1:]] + [None]
        out |= {(*(v[c] for c in spec.business), i + 1, v._ingested_at, end, end is None, v._record_id)
                for i, (v, end) in enumerate(zip(versions, ends))}
    return out


def versions(spec, history):
    return set(map(tuple, history.select(*spec.business, "version", "effective_from", "effective_to", "is_current", "_bronze_record_id").collect()))


@pytest.mark.parametrize("folder, dimension", [("sf0.001", "entity"), ("odd", "entity"), ("odd", "security")])
def test_loads_in_steps_equal_one_load_and_only_add(spark, data_dir, folder, dimension):
    spec = specs.SPECS[dimension]()
    raw = read_table(spark, os.path.join(data_dir, folder), spec.feed)
    want = by_loops(spec, raw)
    assert versions(spec, load_history(Warehouse.scratch(spark, "history"), dimension, raw)) == want
    wh, closed = Warehouse.scratch(spark, "history"), set()
    for until in ("2024-02-01", "2024-06-15", "2025-03-01", "2030-01-01"):
        landed = raw.filter(F.col("_ingested_at") < F.lit(until).cast("timestamp_ntz"))
        history = load_history(wh, dimension, landed)
        now = {f for f in history.inputFiles() if "is_current=false" in f}
        assert closed <= now
        closed = now
    assert versions(spec, history) == want
    files = set(history.inputFiles())
    assert set(load_history(wh, dimension, raw).inputFiles()) == files


def test_a_value_that_comes_back_starts_a_third_version(spark):
    names = ["A", "A", "B", "", "A"]                     # made-up deliveries; the fourth fails a rule
    rows = [dict.fromkeys(SCHEMAS["entity_raw"].names) | {"_record_id": str(i), "_batch_id": "b", "_record_type": "entity",
            "entity_id": "SEM-E-1", "entity_name": name} for i, name in enumerate(names)]
    raw = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMAS["entity_raw"]).withColumn(
        "_ingested_at", F.concat(F.lit("2025-0"), F.col("_record_id").cast("int") + 1, F.lit("-01 00:00:00")).cast("timestamp_ntz"))
    history = load_history(Warehouse.scratch(spark, "history"), "entity", raw).orderBy("version")
    got = [(r.version, r.entity_name, r._bronze_record_id, r.effective_from.month, r.effective_to and r.effective_to.month, r.is_current) for r in history.collect()]
    assert got == [(1, "A", "0", 1, 3, False), (2, "B", "2", 3, 5, False), (3, "A", "4", 5, None, True)]


def test_both_dimensions_are_listed(spark, data_dir):
    out = load_dimension_history(spark, os.path.join(data_dir, "sf0.001"))
    assert {r[0] for r in out.select("dimension").distinct().collect()} == set(HISTORIES)
    assert out.groupBy("dimension", "enterprise_key").agg(F.count_if("is_current").alias("n")).filter("n != 1").count() == 0
