"""Plan checks: date filters reach the scan, only needed columns are read,
and no Python UDF or cartesian product appears in any job."""

import re

import pytest

from storepulse import jobs
from tests.compare import data_dir, plan_text

PLAIN_JOBS = [
    "sales_extract", "product_sales_extract", "employee_master", "username_employee_codes",
    "report_calendar", "store_daily_sales", "store_daily_product_quantities", "unified_targets",
    "store_day_facts", "store_period_totals", "store_daily_kpis", "daily_store_scorecard",
    "store_month_totals", "employee_daily_sales", "employee_period_totals",
    "employee_daily_kpis", "employee_month_totals", "store_scorecard_display",
    "employee_scorecard_display", "store_card_keys", "employee_card_keys",
    "store_scorecard_lines", "employee_scorecard_lines", "store_report_cards",
    "employee_report_cards", "recipient_directory", "sales_input_audit", "product_input_audit",
    "duplicate_target_days", "employee_master_conflicts", "stores_missing_from_master",
    "employees_missing_from_master", "product_name_variants", "unmatched_store_days",
    "late_sales_restatement", "employee_scorecard_as_of", "area_manager_scorecard",
    "store_achievement_ranking",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"
    # Rows are only shuffled by aggregations and joins, never by an explicit
    # repartition that would move a hot key's raw rows into one task.
    assert "REPARTITION_BY_COL" not in plan, name


def test_scorecard_scans_are_pruned_and_filtered(spark):
    plan = plan_text(jobs.daily_store_scorecard(spark, data_dir("sf0.01"), "2026-12-15"))
    sales_scan = plan[plan.index("sales_details.parquet"):]
    pushed = sales_scan[sales_scan.index("PushedFilters"):].splitlines()[0]
    assert "GreaterThanOrEqual(billdate,2026-11-01)" in pushed
    assert "LessThanOrEqual(billdate,2026-12-15)" in pushed
    schema = sales_scan[sales_scan.index("ReadSchema"):].splitlines()[0]
    assert "username" not in schema and "synced_at" not in schema and "genqty" not in schema
    products = plan[plan.index("offer_otc_sale.parquet"):]
    pushed = products[products.index("PushedFilters"):].splitlines()[0]
    assert "In(productcode, [19233,19343,19344,19345,19346])" in pushed


def test_as_of_pushes_the_load_time(spark):
    plan = plan_text(jobs.employee_scorecard_as_of(spark, data_dir("sf0.01"), "2026-12-15"))
    assert "LessThanOrEqual(synced_at," in plan


def test_targets_are_shuffled_twice(spark):
    plan = plan_text(jobs.unified_targets(spark, data_dir("sf0.01"), "2026-12-15"))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 2


def test_outbox_scans_the_sales_rows_once(spark):
    plan = plan_text(jobs.delivery_outbox(spark, data_dir("sf0.01"), "2026-12-15", publish=False))
    assert "sales_details.parquet" not in plan  # both scorecards read the sums kept from one scan
