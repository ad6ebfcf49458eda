"""Expected store sales for the rest of a month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from storepulse.functions.dates import PeriodBounds
from storepulse.functions.sqltext import date_literal

#: Whole weeks of past sales that a forecast learns from.
WEEKS = 4


def learning_range(report_date: dt.date) -> tuple[dt.date, dt.date]:
    """The bill dates a forecast made on ``report_date`` learns from."""
    return report_date - dt.timedelta(days=7 * WEEKS - 1), report_date


def store_sales_forecast(daily: DataFrame, targets: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Expected sales per store and remaining day of the month: (date, store, daytargetmultiplier, forecast).

    All stores together show how much each weekday sells compared with an average day.  A store's
    own level is its median day once each day is divided by its weekday's share, so a few
    unusually large bills don't raise it; days without sales count as 0.  ``daily`` holds the
    store days of :func:`learning_range`.  On the last day of a month nothing remains.
    """
    first, last = learning_range(bounds.report_date)
    weekdays = daily.groupBy(F.weekday("billdate").alias("weekday")).agg(F.sum("amount").alias("sold"))
    all_days = F.broadcast(daily.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday")))
    shares = all_days.join(weekdays, "weekday", "left").select("weekday", F.expr(
        "CASE WHEN sum(sold) OVER () > 0 THEN greatest(coalesce(sold, 0), 0) * 7D / sum(sold) OVER () ELSE 1D END AS share"))
    shares = F.broadcast(shares)  # seven rows
    stores = daily.select("store").distinct()
    past = stores.select("store", F.expr(
        f"explode(sequence({date_literal(first)}, {date_literal(last)}))").alias("billdate"))
    level = (past.join(daily.select("store", "billdate", "amount"), ["store", "billdate"], "left")
             .withColumn("weekday", F.weekday("billdate")).join(shares, "weekday")
             .groupBy("store").agg(F.median(F.expr("if(share > 0, coalesce(amount, 0) / share, NULL)")).alias("level")))
    left = (bounds.month_end - bounds.report_date).days
    ahead = level.select("store", "level", F.explode(F.expr(
        f"transform(slice(sequence(0, {left}), 2, {max(left, 1)}), i -> date_add({date_literal(last)}, i))")).alias("date"))
    expected = ahead.withColumn("weekday", F.weekday("date")).join(shares, "weekday")
    return expected.join(targets.select("date", "store", "daytargetmultiplier"), ["date", "store"], "left").select(
        "date", "store", "daytargetmultiplier", F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)).alias("forecast"))
