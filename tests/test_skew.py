"""A hot key holding a third of all rows: one bill copied many times.

The copies are made for the test from the shared test tables.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.plans import audits_sql, employee_report_sql, store_report_sql
from storepulse.schemas import TABLES
from storepulse.sources.warehouse import Warehouse
from tests.compare import data_dir, differences, duckdb_over


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    source = Warehouse(spark, data_dir("sf0.01"))
    root = str(tmp_path_factory.mktemp("skewed"))
    sales = source.sales_details
    hot = (sales.where((F.col("alternatestorecode") == 7) & (F.col("billdate") == dt.date(2026, 12, 31))
                       & F.col("username").isNotNull()).limit(1))
    copies = hot.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(30000)))).drop("copy")
    for name in TABLES:
        df = sales.unionByName(copies) if name == "sales_details" else source.table(name)
        df.write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name,sql", [
    ("sales_input_audit", audits_sql.SALES_INPUT_AUDIT_SQL),
    ("store_daily_sales", store_report_sql.STORE_DAILY_SALES_SQL),
    ("daily_store_scorecard", store_report_sql.DAILY_STORE_SCORECARD_SQL),
    ("daily_employee_scorecard", employee_report_sql.DAILY_EMPLOYEE_SCORECARD_SQL),
])
def test_hot_key_results_match_sql(spark, skewed, name, sql):
    assert differences(getattr(jobs, name)(spark, skewed), duckdb_over(skewed), sql) == []


def test_hot_copies_are_counted(spark, skewed):
    repeated = [r for r in jobs.sales_input_audit(spark, skewed).collect()
                if r.issue == "repeated_row" and r.billdate == dt.date(2026, 12, 31)]
    assert repeated and repeated[0].rows >= 30000
