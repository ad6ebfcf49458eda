"""Totals, manager reports, late sales and audits with results worked out by hand.

The report date is 2023-03-30, so MTD is 1-30 March and LMTD 1-28 February.
Names, logins and phones are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from storepulse import jobs
from tests.builders import sale, write_tables

D = dt.date(2023, 3, 30)
FEB, MARCH = dt.date(2023, 2, 1), dt.date(2023, 3, 1)


def day(number, month=3):
    return dt.date(2023, month, number)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    twice = sale("2023-03-30", 1, "21_a", 100.9, 4, 1)
    sales = [
        twice, twice,
        sale("2023-03-29", 1, "21_a", 50, 5, 2, synced_at=dt.datetime(2023, 4, 2, 8)),  # late
        sale("2023-03-30", 2, "admin", 30, 1, 1),      # no employee code
        sale("2023-03-30", 2, None, 20, None, 1),      # no login, no quantity
        sale("2023-03-30", None, "21_a", 10, 1, 1),    # no store
        sale("2023-03-05", 9, "99_x", 70, 7, 1),       # store and employee in no master
        sale("2023-03-31", 1, "21_a", 5, 1, 1),        # after the report date
        sale("2023-02-10", 1, "21_a", 40, 2, 1),
    ]
    targets = [(day(30), 1, 100), (day(29), 1, 100), (day(31), 1, 10), (day(10, 2), 1, 100), (day(30), 2, 60),
               (day(28), 1, 100),                      # a day without sales
               (day(27), 3, 5), (day(27), 3, 5), (day(26), 3, 5), (day(26), 3, 6)]
    lines = [("", 19233, "A", 1), ("2023-03-30", 19233, "a ", None), ("2023-03-30", 19233, None, 2.5),
             ("2023-03-30", 5, "X", 3), ("2023-03-30", 5, "X", 3)]
    employees = [("E107", "Same", 5550000107), ("21", "Other", None), ("107", "Same", None)]
    return write_tables(spark, str(tmp_path_factory.mktemp("worked")), {
        "sales_details": sales,
        "target_till_dec": [{"date": d, "store": s, "daytargetmultiplier": t} for d, s, t in targets],
        "offer_otc_sale": [{"billdate": d, "alternatestorecode": 1, "productcode": c, "productname": n, "quantity": q}
                           for d, c, n, q in lines],
        "store_master": [{"storecode": s, "branch": f"B{s}", "asms": "Asha", "row_seq": s} for s in (1, 2)],
        "employeedata": [{"empcode": c, "empname": n, "wtspnumber": p, "row_seq": i}
                         for i, (c, n, p) in enumerate(employees)]})


def rows(df, *columns):
    """All rows as tuples, each as often as it occurs."""
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def expect(*want):
    return sorted(want, key=repr)


def test_store_totals(spark, shop):
    sums = ("daytargetmultiplier", "amount", "billnumber")
    assert rows(jobs.store_period_totals(spark, shop, D), "store", "period", *sums) == expect(
        (1, "mtd", 200, 250, 4), (1, "lmtd", 100, 40, 1), (2, "mtd", 60, 50, 2))
    assert rows(jobs.store_month_totals(spark, shop), "month", "store", *sums, "achievement") == expect(
        (MARCH, 1, 210, 255, 5, 121.43), (FEB, 1, 100, 40, 1, 40.0), (MARCH, 2, 60, 50, 2, 83.33))


def test_employee_totals(spark, shop):
    sums = ("amount", "quantity", "billnumber")
    assert rows(jobs.employee_period_totals(spark, shop, D), "empcode", "period", *sums) == expect(
        (21, "mtd", 250, 13, 4), (21, "lmtd", 40, 2, 1), (99, "mtd", 70, 7, 1))
    assert rows(jobs.employee_month_totals(spark, shop), "month", "empcode", *sums, "aov", "asp", "basket_size") == expect(
        (MARCH, 21, 255, 14, 5, 51.0, 18.21, 2.8), (FEB, 21, 40, 2, 1, 40.0, 20.0, 2.0), (MARCH, 99, 70, 7, 1, 70.0, 10.0, 7.0))


def test_manager_reports(spark, shop):
    assert rows(jobs.area_manager_scorecard(spark, shop, D)) == [
        (D, "Asha", 2, 260, 300, 115.38, 100, 40, 40.0, 650.0)]
    assert rows(jobs.store_achievement_ranking(spark, shop, D)) == expect(
        (D, "Asha", 1, 1, "B1", 125.0, 250, 200), (D, "Asha", 2, 2, "B2", 83.33, 50, 60))


def test_late_sales(spark, shop):
    assert rows(jobs.late_sales_restatement(spark, shop, report_date=D)) == [(day(29), 1, 1, 50, 2)]
    then = jobs.employee_scorecard_as_of(spark, shop, D)
    now = jobs.employee_scorecard_as_of(spark, shop, D, as_of="2023-04-03 00:00:00")
    assert rows(then, "store", "empcode", "amount", "amount_mtd") == [(1, 21, 200, 200)]
    assert rows(now, "store", "empcode", "amount", "amount_mtd") == [(1, 21, 200, 250)]


def test_input_audits(spark, shop):
    assert rows(jobs.sales_input_audit(spark, shop), "billdate", "issue", "rows", "amount") == expect(
        (D, "store_missing", 1, 10), (D, "username_missing", 1, 20), (D, "code_unusable", 1, 30),
        (D, "measure_missing", 1, 20), (D, "repeated_row", 1, 100))
    assert rows(jobs.product_input_audit(spark, shop), "store", "issue", "rows", "quantity") == expect(
        (1, "date_unparsed", 1, Decimal("1.00")), (1, "quantity_missing", 1, Decimal("0.00")),
        (1, "name_missing", 1, Decimal("2.50")), (1, "repeated_row", 1, Decimal("3.00")))
    assert rows(jobs.product_name_variants(spark, shop)) == [(19233, 2, 3, 1, True)]


def test_master_and_target_audits(spark, shop):
    assert rows(jobs.duplicate_target_days(spark, shop), "date", "store", "rows", "distinct_rows") == expect(
        (day(27), 3, 2, 1), (day(26), 3, 2, 2))
    assert rows(jobs.employee_master_conflicts(spark, shop)) == [(107, 2, 1, 1, 0, 2)]
    assert rows(jobs.stores_missing_from_master(spark, shop)) == expect(
        (9, 1, 70, day(5), day(5), False), (3, 0, 0, None, None, True))
    assert rows(jobs.employees_missing_from_master(spark, shop)) == [(99, 1, 70, 1, day(5), day(5))]
    assert rows(jobs.unmatched_store_days(spark, shop), "date", "store", "side") == expect(
        (day(28), 1, "target_only"), (day(27), 3, "target_only"), (day(26), 3, "target_only"), (day(5), 9, "sales_only"))
