"""Each query against its DuckDB statement over the shared test tables.

The statements restate each result in plain SQL (periods as separate
slices), so agreement checks the fused Spark plans.
"""

import pytest

from storepulse import jobs
from storepulse.plans import (
    audits_sql, corrections_sql, daily_totals_sql, employee_report_sql,
    extracts_sql, history_sql, intake_sql, manager_report_sql,
    presentation_sql, products_sql, reconciliation_sql, store_report_sql,
)
from tests.compare import data_dir, differences, duckdb_over

CASES = {
    "store_card_corrections": corrections_sql.STORE_CARD_CORRECTIONS_SQL,
    "incremental_daily_totals": daily_totals_sql.INCREMENTAL_DAILY_TOTALS_SQL,
    "sales_reconciliation": reconciliation_sql.SALES_RECONCILIATION_SQL,
    "login_alias_suggestions": reconciliation_sql.LOGIN_ALIAS_SUGGESTIONS_SQL,
    "warehouse_intake": intake_sql.WAREHOUSE_INTAKE_SQL,
    "product_scorecard": products_sql.PRODUCT_SCORECARD_SQL,
    "sales_extract": extracts_sql.SALES_EXTRACT_SQL,
    "product_sales_extract": extracts_sql.PRODUCT_SALES_EXTRACT_SQL,
    "employee_master": extracts_sql.EMPLOYEE_MASTER_SQL,
    "username_employee_codes": extracts_sql.USERNAME_EMPLOYEE_CODES_SQL,
    "report_calendar": extracts_sql.REPORT_CALENDAR_SQL,
    "store_daily_sales": store_report_sql.STORE_DAILY_SALES_SQL,
    "store_daily_product_quantities": store_report_sql.STORE_DAILY_PRODUCT_QUANTITIES_SQL,
    "unified_targets": store_report_sql.UNIFIED_TARGETS_SQL,
    "store_day_facts": store_report_sql.STORE_DAY_FACTS_SQL,
    "store_period_totals": store_report_sql.STORE_PERIOD_TOTALS_SQL,
    "store_daily_kpis": store_report_sql.STORE_DAILY_KPIS_SQL,
    "daily_store_scorecard": store_report_sql.DAILY_STORE_SCORECARD_SQL,
    "store_month_totals": store_report_sql.STORE_MONTH_TOTALS_SQL,
    "employee_daily_sales": employee_report_sql.EMPLOYEE_DAILY_SALES_SQL,
    "employee_period_totals": employee_report_sql.EMPLOYEE_PERIOD_TOTALS_SQL,
    "employee_daily_kpis": employee_report_sql.EMPLOYEE_DAILY_KPIS_SQL,
    "daily_employee_scorecard": employee_report_sql.DAILY_EMPLOYEE_SCORECARD_SQL,
    "employee_month_totals": employee_report_sql.EMPLOYEE_MONTH_TOTALS_SQL,
    "store_scorecard_display": presentation_sql.STORE_SCORECARD_DISPLAY_SQL,
    "employee_scorecard_display": presentation_sql.EMPLOYEE_SCORECARD_DISPLAY_SQL,
    "store_card_keys": presentation_sql.STORE_CARD_KEYS_SQL,
    "employee_card_keys": presentation_sql.EMPLOYEE_CARD_KEYS_SQL,
    "store_scorecard_lines": presentation_sql.STORE_SCORECARD_LINES_SQL,
    "employee_scorecard_lines": presentation_sql.EMPLOYEE_SCORECARD_LINES_SQL,
    "recipient_directory": presentation_sql.RECIPIENT_DIRECTORY_SQL,
    "delivery_outbox": presentation_sql.DELIVERY_OUTBOX_SQL,
    "daily_report_run": presentation_sql.DAILY_REPORT_RUN_SQL,
    "sales_input_audit": audits_sql.SALES_INPUT_AUDIT_SQL,
    "product_input_audit": audits_sql.PRODUCT_INPUT_AUDIT_SQL,
    "duplicate_target_days": audits_sql.DUPLICATE_TARGET_DAYS_SQL,
    "employee_master_conflicts": audits_sql.EMPLOYEE_MASTER_CONFLICTS_SQL,
    "stores_missing_from_master": audits_sql.STORES_MISSING_FROM_MASTER_SQL,
    "employees_missing_from_master": audits_sql.EMPLOYEES_MISSING_FROM_MASTER_SQL,
    "product_name_variants": audits_sql.PRODUCT_NAME_VARIANTS_SQL,
    "unmatched_store_days": audits_sql.UNMATCHED_STORE_DAYS_SQL,
    "late_sales_restatement": history_sql.LATE_SALES_RESTATEMENT_SQL,
    "employee_scorecard_as_of": history_sql.EMPLOYEE_SCORECARD_AS_OF_SQL,
    "employee_scorecard_backfill": history_sql.EMPLOYEE_SCORECARD_BACKFILL_SQL,
    "store_daily_sales_stream": store_report_sql.STORE_DAILY_SALES_SQL,
    "employee_daily_sales_stream": employee_report_sql.EMPLOYEE_DAILY_SALES_SQL,
    "live_employee_scorecard": employee_report_sql.DAILY_EMPLOYEE_SCORECARD_SQL,
    "area_manager_scorecard": manager_report_sql.AREA_MANAGER_SCORECARD_SQL,
    "store_achievement_ranking": manager_report_sql.STORE_ACHIEVEMENT_RANKING_SQL,
    "store_scorecard_backfill": history_sql.STORE_SCORECARD_BACKFILL_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    root = data_dir(request.param)
    return root, duckdb_over(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, source, name):
    root, con = source
    result = getattr(jobs, name)(spark, root)
    assert differences(result, con, CASES[name]) == []
