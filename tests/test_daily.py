import os
import uuid

from pyspark.sql import functions as F

from tidewater.plans import jobs
from tidewater.plans.daily import DailyWarehouse
from tidewater.sources.raw import RAW_FEEDS, data_version, read_table, table_path


def copy_raw(spark, source, target, keep):
    """A raw folder with the rows of each feed that ``keep`` selects, added to what is there."""
    for feed in RAW_FEEDS:
        read_table(spark, source, feed).filter(keep).write.mode("append").parquet(table_path(target, feed))


def test_new_batches_merge_into_the_warehouse_and_keys_stay(spark, data_dir, tmp_path):
    source, raw = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    early = F.col("_ingested_at") < F.lit("2025-07-01").cast("timestamp_ntz")
    copy_raw(spark, source, raw, early)
    warehouse = DailyWarehouse(spark, uuid.uuid4().hex)
    first = {r.target_table: r for r in warehouse.load(raw).collect()}
    assert len(first) == 22 and all(r.rows_updated == 0 for r in first.values())
    keys = {r.entity_enterprise_key: r.entity_key for r in warehouse.current(raw)[1].table("entity_dimension").collect()}
    fact = set(warehouse.current(raw)[1].table("position_transactions_fact").inputFiles())

    copy_raw(spark, source, raw, ~early)
    second = {r.target_table: r for r in warehouse.load(raw).collect()}
    assert second["silver.position_transaction"].rows_inserted > 0
    for name, row in second.items():
        if "position_fact" not in name and "team_bridge" not in name:
            assert row.row_count == first[name].row_count + row.rows_inserted, name
    gold = warehouse.current(raw)[1]
    now = {r.entity_enterprise_key: r.entity_key for r in gold.table("entity_dimension").collect()}
    assert keys.items() <= now.items() and len(now) == second["gold.entity_dimension"].row_count
    facts = gold.table("position_transactions_fact")
    assert fact < set(facts.inputFiles())                      # earlier files stay, new ones come
    assert facts.count() == facts.select("position_transaction_fact_key").distinct().count() == second[
        "gold.position_transactions_fact"].row_count
    again = warehouse.load(raw).collect()
    assert [(r.rows_inserted, r.rows_updated, r.row_count) for r in again] == [(0, 0, r.row_count) for r in second.values()]


def test_rows_landed_in_the_same_folder_are_seen(spark, data_dir, tmp_path):
    source, raw = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    copy_raw(spark, source, raw, F.lit(True))
    before, version = jobs.conform_team(spark, raw).count(), data_version(spark, raw)
    team = read_table(spark, raw, "enterprise_raw").filter("_record_type = 'investment_team' and investment_team_id is not null").limit(1)
    (team.withColumn("_record_id", F.lit("new")).withColumn("investment_team_id", F.lit("ENT-IT-999999"))
     .withColumn("team_name", F.lit("New Team")).withColumn("team_short_name", F.lit("NT"))
     .withColumn("start_date", F.lit("2024-01-01")).withColumn("stop_date", F.lit(None).cast("string"))
     .write.mode("append").parquet(table_path(raw, "enterprise_raw")))
    assert data_version(spark, raw) != version
    assert jobs.conform_team(spark, raw).count() == before + 1


def test_a_small_batch_leaves_most_files_as_they_were(spark, data_dir, tmp_path):
    source, raw = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    copy_raw(spark, source, raw, F.lit(True))
    warehouse = DailyWarehouse(spark, uuid.uuid4().hex)
    warehouse.load(raw)
    before = warehouse.current(raw)[0].table("position_transaction")
    old, files = {r.stm_transaction_id: r for r in before.collect()}, set(before.inputFiles())
    # Made-up deliveries: one month's transactions with a new amount, and copies of another month's under new ids.
    txn = read_table(spark, source, "txn_raw").withColumns(
        {"_batch_id": F.lit("STM-20260102"), "_ingested_at": F.lit("2026-01-02 03:00:00").cast("timestamp_ntz"), "_record_id": F.concat(F.lit("late-"), "_record_id")})
    txn.filter("as_of_date like '2025-03-%'").withColumn("amount_usd", F.lit("7")).write.mode("append").parquet(table_path(raw, "txn_raw"))
    (txn.filter("as_of_date like '2024-08-%'").withColumn("transaction_id", F.concat("transaction_id", F.lit("-new")))
     .write.mode("append").parquet(table_path(raw, "txn_raw")))
    counts = {r.target_table: r for r in warehouse.load(raw).collect()}["silver.position_transaction"]
    after = warehouse.current(raw)[0].table("position_transaction")
    new = {r.stm_transaction_id: r for r in after.collect()}
    assert after.count() == len(new) == counts.row_count == len(old) + counts.rows_inserted
    changed = {k for k in old if new[k]._row_hash != old[k]._row_hash}
    assert len(changed) == counts.rows_updated > 0 and all(new[k].transaction_amount_usd == 7 for k in changed)
    assert counts.rows_inserted == sum(k.endswith("-new") for k in new) > 0
    gone = files - set(after.inputFiles())
    months = {old[k].as_of_month for k in old if old[k]._last_seen_at != new[k]._last_seen_at}
    assert gone and {f.split("as_of_month=")[1][:7] for f in gone} == months and len(months) < 4 < len(files) / 4
