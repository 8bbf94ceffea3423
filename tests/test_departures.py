import os
from datetime import date

from pyspark.sql import functions as F

from tidewater.functions.clean import strict_date, strict_decimal, strict_int
from tidewater.plans import audit, quality, reports


def test_numbers_and_dates_with_a_line_break_are_not_valid(spark):
    row = spark.range(1).select(strict_int(F.lit("2019\n")), strict_decimal(F.lit("1.5\n"), 9, 2), strict_date(F.lit("2024-01-01\n")),
                                strict_int(F.lit(" 2019 "))).first()
    assert tuple(row) == (None, None, None, 2019)


def test_execution_log_takes_each_run_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = audit.log_executions(spark, folder)
    rows = sorted(map(str, first.collect()))
    assert rows == sorted(map(str, audit.log_executions(spark, folder).collect()))
    assert len(rows) == first.select("execution_id").distinct().count() > 0


def test_report_names_and_key_formats(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert "market security" in {r[0] for r in reports.redelivery_report(spark, folder).collect()}
    checked = {(r.silver_table, r.rule_code): (r.checked_rows, r.failed_rows) for r in quality.extended_rules(spark, folder, str(date(2025, 6, 30))).collect()}
    formats = {table.split(".")[-1] for table, rule in checked if rule == "VALID_EK_FORMAT"}
    assert {"portfolio_entity_ownership", "entity_asset_ownership", "team", "entity"} & formats >= {"portfolio_entity_ownership", "entity_asset_ownership", "entity"}
    assert all(failed == 0 for (_, rule), (_, failed) in checked.items() if rule in ("VALID_EK_FORMAT", "ROW_HASH_NOT_NULL", "NO_DUPLICATE_EK"))
