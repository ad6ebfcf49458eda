"""Properties: results ignore row order and partitioning, rows outside the
periods change nothing, and daily sums equal a brute-force count.

Rows are generated; stores, logins and amounts are made up for the test.
"""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings, strategies as st

from storepulse.operators.daily import store_daily_sales
from storepulse.operators.extracts import sales_rows
from storepulse.plans.employee_report import employee_scorecard
from storepulse.operators.daily import employee_rows
from storepulse.schemas import EMPLOYEEDATA, SALES_DETAILS, SALES_MEASURES, STORE_MASTER
from storepulse.functions.dates import period_bounds

D = dt.date(2023, 3, 30)
DAYS = [dt.date(2023, 1, 28) + dt.timedelta(days=i) for i in range(70)]

money = st.one_of(st.none(), st.floats(min_value=-500, max_value=5000, allow_nan=False).map(
    lambda x: round(x, 2)))
rows = st.lists(st.tuples(
    st.sampled_from(DAYS), st.one_of(st.none(), st.sampled_from([1, 2, 3, 150])),
    st.one_of(st.none(), st.sampled_from(["11_a", "12_b", "E107_c", "admin", " 13_d", "14"])),
    money, money, money), min_size=0, max_size=40)


def _df(spark, data):
    full = []
    for day, store, user, amount, qty, bills in data:
        vals = {"amount": amount, "quantity": qty, "billnumber": bills}
        full.append((day, store, user, *[vals.get(m, 0.0) for m in SALES_MEASURES],
                     dt.datetime(2023, 4, 1)))
    return spark.createDataFrame(full, SALES_DETAILS)


def _trunc(x):
    return 0 if x is None else int(x)


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_store_daily_sums_match_brute_force(spark, data):
    got = {(r.billdate, r.store): (r.amount, r.quantity, r.billnumber)
           for r in store_daily_sales(sales_rows(_df(spark, data))).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for day, store, _, amount, qty, bills in data:
        if store is None:
            continue
        acc = want[(day, store)]
        acc[0] += _trunc(amount)
        acc[1] += _trunc(qty)
        acc[2] += _trunc(bills)
    assert got == {k: tuple(v) for k, v in want.items()}


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=5))
def test_employee_scorecard_ignores_order_partitioning_and_outside_rows(spark, data, parts):
    masters = spark.createDataFrame(
        [(s, f"S{s}", "A", None, s) for s in (1, 2, 3)], STORE_MASTER)
    emps = spark.createDataFrame([("11", "Eleven", 5551000011.0, 1)], EMPLOYEEDATA)
    aliases = {"E107": "107"}

    def card(df):
        coded = employee_rows(sales_rows(df), aliases, 100)
        return sorted(tuple(r) for r in employee_scorecard(coded, emps, masters, D, aliases).collect())

    base = card(_df(spark, data))
    shuffled = _df(spark, list(reversed(data))).repartition(parts)
    assert card(shuffled) == base
    b = period_bounds(D)
    outside = [r for r in data if b.lmtd_end < r[0] < b.mtd_start or r[0] > D or r[0] < b.lmtd_start]
    inside = [r for r in data if r not in outside]
    assert card(_df(spark, inside)) == base


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**7, 10**7), st.integers(-10**4, 10**4)),
                min_size=1, max_size=60))
def test_ratio_rounds_like_numpy(spark, pairs):
    import numpy as np
    from pyspark.sql import functions as F

    from storepulse.functions.numbers import ratio

    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(ratio("n", "d", 2).alias("r"), ratio("n", "d", 2, percent=True).alias("p"),
                    ratio("n", "d", 0).alias("w"), F.col("n"), F.col("d")).collect()
    for row in got:
        n, d = row.n, row.d
        if d == 0:
            assert (row.r, row.p, row.w) == ((0.0,) * 3 if n == 0 else (None,) * 3)
            continue
        q = np.float64(n) / np.float64(d)
        assert row.r == float(np.rint(q * 100) / 100) + 0.0
        assert row.p == float(np.rint((q * 100) * 100) / 100) + 0.0
        assert row.w == float(np.rint(q)) + 0.0
