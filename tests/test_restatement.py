import os
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from tests.test_daily import copy_raw
from tidewater.plans.daily import DailyWarehouse
from tidewater.plans.gold import AMOUNTS, FACT_PARENTS, MONTH, POSITION_GRAIN
from tidewater.sources.raw import read_table, table_path

FACT = "position_transactions_fact"
COPIED = ["as_of_date", "transaction_type", "transaction_category", "transaction_status", *AMOUNTS,
          "base_fx_rate", "quantity", "order_id", "order_date", "order_status"]


def files(gold, step):
    return set(gold.table(step).inputFiles())


def test_corrections_replace_their_months_only(spark, data_dir, tmp_path):
    source, raw = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    copy_raw(spark, source, raw, F.lit(True))
    warehouse = DailyWarehouse(spark, uuid.uuid4().hex)
    warehouse.load(raw)
    # Made-up corrections of transactions of two months: new amounts, and one in three moves to another month.
    late = (read_table(spark, source, "txn_raw").filter("as_of_date like '2024-03-%' or as_of_date like '2025-02-%'")
            .withColumns({"_batch_id": F.lit("STM-20260102"), "_ingested_at": F.lit("2026-01-02 03:00:00").cast("timestamp_ntz"),
                          "_record_id": F.concat(F.lit("late-"), "_record_id"), "amount_usd": F.lit("12.5"),
                          "as_of_date": F.when(F.crc32("transaction_id") % 3 == 0, F.lit("2024-05-07")).otherwise(F.col("as_of_date"))}))
    late.write.mode("append").parquet(table_path(raw, "txn_raw"))
    warehouse.load(raw)
    silver, before = warehouse.current(raw)
    old = {r[0]: r for r in before.table(FACT).collect()}

    # What a plain loop over silver says the fact should hold.
    keys = [{r[ek]: r[sk] for r in before.table(dim).collect()} for _, dim, ek, sk in FACT_PARENTS]
    want, changed = {}, set()
    for t in silver.table("position_transaction").collect():
        row = old.get(t.stm_transaction_id)
        parents = tuple(known.get(t[col]) for known, (col, *_) in zip(keys, FACT_PARENTS))
        if row is not None:
            now = (*parents, *(t[c] for c in COPIED))
            held = (*(row[sk] for *_, sk in FACT_PARENTS), *(row[c] for c in COPIED))
            want[t.stm_transaction_id] = held if None in parents else now
            if want[t.stm_transaction_id] != held:
                changed.add(t.stm_transaction_id)
    assert len(changed) > 20

    report = {r.month.strftime("%Y-%m"): r for r in warehouse.restate(raw).collect()}
    after = warehouse.current(raw)[1]
    new = {r[0]: r for r in after.table(FACT).collect()}
    assert {k: (*(r[sk] for *_, sk in FACT_PARENTS), *(r[c] for c in COPIED)) for k, r in new.items()} == want
    assert after.table(FACT).count() == len(old)

    months = {old[k][MONTH] for k in changed} | {new[k][MONTH] for k in changed}
    counts, usd = defaultdict(int), {"usd_before": defaultdict(int), "usd_after": defaultdict(int)}
    for k in changed:
        counts[new[k][MONTH]] += 1
    for name, rows in (("usd_before", old), ("usd_after", new)):
        for r in rows.values():
            usd[name][r[MONTH]] += r.transaction_amount_usd or 0
    assert set(report) == {r[MONTH] for rows in (old, new) for r in rows.values()}
    for month, r in report.items():
        assert (r.corrected_count, r.usd_before, r.usd_after) == (counts[month], usd["usd_before"][month], usd["usd_after"][month])

    for step in (FACT, "position_fact", "position_team_bridge"):
        rewritten = files(before, step) - files(after, step)
        assert rewritten and all(any(f"{MONTH}={m}" in f for m in months) for f in rewritten)
    positions = {tuple(r[c] for c in POSITION_GRAIN): r.transaction_amount_usd for r in after.table("position_fact").collect()}
    grains = defaultdict(list)
    for r in new.values():
        grains[tuple(r[c] for c in POSITION_GRAIN)].append(r.transaction_amount_usd)
    assert positions == {k: sum(a for a in v if a is not None) if any(a is not None for a in v) else None for k, v in grains.items()}
    assert after.table("position_team_bridge").count() == len(positions)

    kept = files(after, FACT)
    again = warehouse.restate(raw).collect()
    assert all(r.corrected_count == 0 and r.usd_before == r.usd_after == report[r.month.strftime("%Y-%m")].usd_after for r in again)
    assert files(warehouse.current(raw)[1], FACT) == kept
    assert warehouse.unresolved_corrections(raw).count() == sum(
        None in tuple(known.get(t[col]) for known, (col, *_) in zip(keys, FACT_PARENTS))
        for t in silver.table("position_transaction").collect() if t.stm_transaction_id in old)
    assert warehouse.load(raw).filter("rows_inserted > 0").count() == 0
