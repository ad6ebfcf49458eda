"""Column helpers on small rows the test builds, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.functions.dates import bill_date_from_text, period_bounds, period_bounds_columns
from storepulse.functions.numbers import ratio, whole
from storepulse.functions.text import (
    employee_code_from_login, html_escape, money_text, normalized_code, phone_text,
    whole_number_text,
)

ALIASES = {"E107": "107"}


@pytest.mark.parametrize("d,lmtd_end", [
    ("2024-03-31", "2024-02-29"), ("2023-03-30", "2023-02-28"), ("2023-02-28", "2023-01-28"),
    ("2023-01-15", "2022-12-15"), ("2024-02-29", "2024-01-29"),
])
def test_period_bounds(spark, d, lmtd_end):
    day = dt.date.fromisoformat(d)
    b = period_bounds(day)
    assert b.lmtd_end == dt.date.fromisoformat(lmtd_end)
    assert b.mtd_start == day.replace(day=1)
    assert b.lmtd_start == b.lmtd_end.replace(day=1)
    cols = period_bounds_columns(F.col("d"))
    row = spark.createDataFrame([(day,)], "d date").select(
        *[c.alias(n) for n, c in cols.items()]).first()
    assert (row.mtd_start, row.lmtd_start, row.lmtd_end, row.next_month_start) == (
        b.mtd_start, b.lmtd_start, b.lmtd_end, b.next_month_start)


def test_ratio_rounding_and_division_by_zero(spark):
    df = spark.createDataFrame(
        [(203, 200), (151, 8), (250, 16), (0, 0), (5, 0), (-1, 500), (125, 2)], "n long, d long")
    got = [r[0] for r in df.select(ratio("n", "d", 2)).collect()]
    assert got == [1.01, 18.88, 15.62, 0.0, None, 0.0, 62.5]
    assert str(got[5]) == "0.0"  # no negative zero
    whole_aov = [r[0] for r in df.select(ratio("n", "d", 0)).collect()]
    assert whole_aov[6] == 62.0 and whole_aov[0] == 1.0
    truncated = [r[0] for r in df.select(ratio("n", "d", None)).collect()]
    assert truncated[1] == 18.0 and truncated[4] is None
    pct = [r[0] for r in df.select(ratio("n", "d", 2, percent=True)).collect()]
    assert pct[0] == 101.5 and pct[3] == 0.0


def test_whole_truncates_toward_zero_and_counts_null_as_zero(spark):
    df = spark.createDataFrame([(100.9,), (-20.7,), (None,), (0.4,)], "x double")
    assert [r[0] for r in df.select(whole("x")).collect()] == [100, -20, 0, 0]


def test_bill_date_text(spark):
    texts = ["2026-10-05", "2026-10-05 00:00:00", " 2026-10-05", "05-10-2026", "", None,
             "2026-02-30", "2026-1-05", "\t2026-12-31\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(bill_date_from_text(F.col("t"))).collect()]
    d = dt.date
    assert got == [d(2026, 10, 5), d(2026, 10, 5), d(2026, 10, 5), None, None, None, None, None,
                   d(2026, 12, 31)]


def test_employee_codes_from_logins(spark):
    # Logins made up for the test, with the odd forms seen at tills.
    logins = ["984_pos1", "984", " 984_pos1", "E107_pos2", "admin", "_pos2", "e107_counter",
              "0107_x", "99999999999999999999_pos1", "NA", "12 _pos"]
    df = spark.createDataFrame([(u,) for u in logins], "u string")
    got = [r[0] for r in df.select(employee_code_from_login(F.col("u"), ALIASES)).collect()]
    assert got == [984, 984, 984, 107, None, None, None, 107, None, None, 12]


def test_master_codes(spark):
    df = spark.createDataFrame([("E107",), (" 4483",), ("E108",), ("12a",)], "c string")
    got = [r[0] for r in df.select(normalized_code(F.col("c"), ALIASES)).collect()]
    assert got == [107, 4483, None, None]


def test_phone_text(spark):
    df = spark.createDataFrame([(5550000001.0,), (None,)], "p double")
    assert [r[0] for r in df.select(phone_text(F.col("p"), "5559999999")).collect()] == [
        "5550000001", "5559999999"]
    text = spark.createDataFrame([("5550000001.0",), (None,)], "p string")
    assert [r[0] for r in text.select(phone_text(F.col("p"))).collect()] == ["5550000001", None]


def test_display_text(spark):
    df = spark.createDataFrame([(-1234567, 42.44), (0, -0.5), (1000, None)], "m long, r double")
    got = df.select(money_text(F.col("m")), whole_number_text(F.col("r"))).collect()
    assert [tuple(r) for r in got] == [("-1,234,567", "42"), ("0", "0"), ("1,000", "n/a")]


def test_html_escape(spark):
    df = spark.createDataFrame([("A&B <1>",), ('say "hi"',), (None,)], "t string")
    got = [r[0] for r in df.select(html_escape(F.col("t"))).collect()]
    assert got == ["A&amp;B &lt;1&gt;", "say &quot;hi&quot;", ""]


def test_truncate_numeric_columns_and_fill_zero(spark):
    from storepulse.operators.cleaning import fill_zero, truncate_numeric_columns

    df = spark.createDataFrame([(42.44, "x", 7), (float("nan"), None, None)],
                               "r double, t string, n long")
    filled = fill_zero(df)
    assert [tuple(r) for r in filled.collect()] == [(42.44, "x", 7), (0.0, None, 0)]
    cut = truncate_numeric_columns(filled, exclude=["n"])
    assert [tuple(r) for r in cut.collect()] == [(42, "x", 7), (0, None, 0)]
    assert dict(cut.dtypes)["r"] == "bigint"
