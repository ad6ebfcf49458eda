"""The worked nine-row case: store and employee scorecards with known values.

The report date is 2023-03-30, so MTD is 1-30 March and LMTD 1-28 February.
Names, logins and phones are made up for the test.
"""

import datetime as dt

import pytest

from storepulse import jobs
from storepulse.plans.common_sql import with_report_date
from storepulse.plans.employee_report_sql import DAILY_EMPLOYEE_SCORECARD_SQL
from storepulse.plans.store_report_sql import DAILY_STORE_SCORECARD_SQL
from tests.builders import sale, write_tables
from tests.compare import differences, duckdb_over

D = dt.date(2023, 3, 30)


def _target(day, store, value):
    return {"date": dt.date.fromisoformat(day), "store": store, "daytargetmultiplier": value}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    sales = [
        sale("2023-03-30", 1, "11_a", 100.9, 4, 1),   # truncated before summing
        sale("2023-03-30", 1, "107_b", 51.9, 4, 1),   # employee with no LMTD
        sale("2023-03-01", 1, "11_a", 99.0, 8, 2),    # two rounding ties
        sale("2023-03-02", 1, "11_a", 500.0, 5, 1),   # no target that day
        sale("2023-02-28", 1, "11_a", 80.0, 2, 1),    # clamped end of LMTD
        sale("2023-01-31", 1, "11_a", 999.0, 9, 1),   # before every period
        sale("2023-03-31", 1, "11_a", 40.0, 1, 1),    # after D
        sale("2023-03-30", 2, "11_a", -20.7, -1, 1),  # negative day; second store
        sale("2023-03-30", 101, "12_c", 60.0, 3, 2),  # franchise; zero target
    ]
    targets = [_target(d, 1, 100.0) for d in
               ("2023-01-31", "2023-02-28", "2023-03-01", "2023-03-03", "2023-03-31")]
    targets += [_target("2023-03-30", 1, 200.7), _target("2023-03-30", 2, 100.0)]
    fofo = [{"date": D, "store": 101, "sale_ext": 0.0, "offer_ext": 0.0, "otc_ext": 0.0}]
    masters = [{"storecode": s, "branch": f"BRANCH_{s}", "asms": "ASM", "phonenumber": None,
                "row_seq": s} for s in (1, 2, 101)]
    emps = [{"empcode": "11", "empname": "Eleven", "wtspnumber": 5551000011.0, "row_seq": 1},
            {"empcode": "E107", "empname": "Hundred Seven", "wtspnumber": None, "row_seq": 2}]
    write_tables(spark, root, {"sales_details": sales, "target_till_dec": targets,
                               "fofo_targets": fofo, "store_master": masters,
                               "employeedata": emps})
    return root


def _by_store(rows, key="store"):
    return {r[key]: r for r in rows}


def test_store_scorecard_values(spark, golden):
    rows = _by_store(jobs.daily_store_scorecard(spark, golden, D).collect())
    assert set(rows) == {1, 101}
    s1 = rows[1]
    assert (s1.daytargetmultiplier, s1.amount, s1.quantity, s1.billnumber) == (200, 151, 8, 2)
    assert (s1.aov, s1.achievement, s1.sales_delta, s1.asp, s1.basket_size) == (
        75.0, 75.5, 49, 18.88, 4.0)
    assert (s1.daytargetmultiplier_mtd, s1.amount_mtd, s1.quantity_mtd, s1.billnumber_mtd) == (
        300, 250, 16, 4)
    assert (s1.aov_mtd, s1.achievement_mtd, s1.sales_delta_mtd, s1.asp_mtd,
            s1.basket_size_mtd) == (62.0, 83.33, 50, 15.62, 4.0)
    assert (s1.daytargetmultiplier_lmtd, s1.amount_lmtd, s1.aov_lmtd, s1.achievement_lmtd,
            s1.sales_delta_lmtd, s1.asp_lmtd, s1.basket_size_lmtd) == (
        100, 80, 80.0, 80.0, 20, 40.0, 2.0)
    f = rows[101]
    assert (f.amount, f.aov, f.achievement, f.sales_delta, f.asp, f.basket_size) == (
        60, 30.0, None, -60, 20.0, 1.5)
    assert f.achievement_mtd is None
    assert (f.amount_lmtd, f.aov_lmtd, f.achievement_lmtd, f.asp_lmtd) == (0, 0.0, 0.0, 0.0)


def test_employee_scorecard_values(spark, golden):
    rows = jobs.daily_employee_scorecard(spark, golden, D, publish=False).collect()
    got = sorted((r.store, r.empcode, r.amount, r.billnumber, r.amount_mtd, r.billnumber_mtd,
                  r.amount_lmtd, r.billnumber_lmtd) for r in rows)
    assert got == [(1, 11, 100, 1, 679, 5, 80, 1), (1, 107, 51, 1, 51, 1, 0, 0),
                   (2, 11, -20, 1, 679, 5, 80, 1)]
    names = {(r.store, r.empcode): r.empname for r in rows}
    assert names[(1, 107)] == "Hundred Seven"


def test_employee_card_drawn_from_highest_store(spark, golden):
    keys = {r.card_key: r for r in jobs.employee_card_keys(spark, golden, D).collect()}
    assert (keys["11"].store, keys["11"].stores) == (2, 2)
    cards = {r.card_key: r for r in jobs.employee_report_cards(spark, golden, D).collect()}
    assert set(cards) == {"11", "107"} and cards["11"].store == 2


@pytest.mark.parametrize("sql,job", [
    (DAILY_STORE_SCORECARD_SQL, "daily_store_scorecard"),
    (DAILY_EMPLOYEE_SCORECARD_SQL, "daily_employee_scorecard"),
])
def test_golden_case_matches_sql(spark, golden, sql, job):
    assert differences(getattr(jobs, job)(spark, golden, D), duckdb_over(golden),
                       with_report_date(sql, D)) == []
