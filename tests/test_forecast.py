"""The sales forecast against days that the table holds, and on hand-worked rows."""

import datetime as dt

import pytest

from storepulse import jobs
from tests.builders import sale, write_tables
from tests.compare import data_dir


@pytest.mark.parametrize("day", ["2026-10-15", "2026-11-04", "2026-12-10"])
def test_the_forecast_beats_the_average_of_four_weeks(spark, day):
    root, last = data_dir("sf0.1"), dt.date.fromisoformat(day)
    sold = {(r.billdate, r.store): r.amount for r in jobs.store_daily_sales(spark, root).collect()}
    rows = jobs.store_sales_forecast(spark, root, day).collect()
    recent = [last - dt.timedelta(days=i) for i in range(28)]
    stores = {store for date, store in sold if date in recent}
    end = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    assert {(r.date, r.store) for r in rows} == {
        (last + dt.timedelta(days=i), s) for i in range(1, (end - last).days) for s in stores}
    average = {s: sum(sold.get((d, s), 0) for d in recent) / 28 for s in stores}
    actual = [sold.get((r.date, r.store), 0) for r in rows]
    off = sum(abs(r.forecast - a) for r, a in zip(rows, actual))
    assert off < 0.98 * sum(abs(average[r.store] - a) for r, a in zip(rows, actual))


def test_weekdays_shape_the_forecast_and_large_bills_do_not(spark, tmp_path):
    days = [dt.date(2023, 3, 1) + dt.timedelta(days=i) for i in range(28)]  # four whole weeks
    sales = [sale(d.isoformat(), 1, "21_a", 200.0 if d.weekday() == 5 else 100.0) for d in days if d.weekday() != 6]
    sales += [sale("2023-03-29", 1, "21_a", 900.0)]  # after the report date
    root = write_tables(spark, str(tmp_path), {"sales_details": sales, "target_till_dec": [
        {"date": dt.date(2023, 3, 29), "store": 1, "daytargetmultiplier": 70.0}]})
    rows = {r.date.day: r for r in jobs.store_sales_forecast(spark, root, "2023-03-28").collect()}
    assert {d: round(r.forecast) for d, r in rows.items()} == {29: 100, 30: 100, 31: 100}
    assert [rows[d].daytargetmultiplier for d in (29, 30)] == [70, None]
    assert jobs.store_sales_forecast(spark, root, "2023-03-31").count() == 0
    assert jobs.store_sales_forecast(spark, root, "2022-03-20").count() == 0
