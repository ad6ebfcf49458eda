"""One target table for company and franchise stores.

Company stores take their sales target from ``target_till_dec`` and their
category targets from ``offer_otc_target``; franchise stores take all three
from ``fofo_targets``.  Within each table identical rows count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from storepulse.functions.dates import PeriodBounds
from storepulse.functions.numbers import decimal_cents, ratio, whole

TARGET_COLUMNS = ("daytargetmultiplier", "offertarget", "otctarget", "hdtarget", "generictarget")


def _in_dates(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


def _tagged(df: DataFrame, source: str, columns: Mapping[str, str]) -> DataFrame:
    """Rows of one table under the common column names, absent ones NULL."""
    return df.select(F.lit(source).alias("source"), "date", "store", *[
        (F.col(columns[c]) if c in columns else F.lit(None)).cast("double").alias(c) for c in TARGET_COLUMNS])


def unified_targets(target_till_dec: DataFrame, offer_otc_target: DataFrame,
                    fofo_targets: DataFrame, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """One target row per (date, store) for dates in ``[start, end]``.

    Company targets are truncated; franchise offer and OTC targets count to
    the cent.  Category rows without a sales target are lost.  A (date, store)
    in both the company and franchise tables gets their values added.
    """
    # One tagged union needs one de-duplication and one sum, each partial
    # before its shuffle, so copies of a row collapse in their own task.
    rows = (_tagged(target_till_dec, "company", {"daytargetmultiplier": "daytargetmultiplier"})
            .unionByName(_tagged(offer_otc_target, "category", {c: c for c in TARGET_COLUMNS[1:]}))
            .unionByName(_tagged(fofo_targets, "franchise", {
                "daytargetmultiplier": "sale_ext", "offertarget": "offer_ext", "otctarget": "otc_ext"})))
    rows = _in_dates(rows, start, end).dropDuplicates()

    def total(source: str, value: Column) -> Column:
        return F.sum(F.when(F.col("source") == source, value))

    sums = rows.groupBy("date", "store").agg(
        F.count_if(F.col("source") == "company").alias("company_rows"),
        F.count_if(F.col("source") == "franchise").alias("franchise_rows"),
        F.sum(F.when(F.col("source") != "category", whole("daytargetmultiplier"))).alias("daytargetmultiplier"),
        *[total("category", whole(c)).alias(c) for c in TARGET_COLUMNS[1:]],
        *[total("franchise", decimal_cents(c)).alias("franchise_" + c) for c in ("offertarget", "otctarget")])

    def category(c: str) -> Column:
        return F.when(F.col("company_rows") > 0, F.coalesce(F.col(c), F.lit(0))).otherwise(0)

    return sums.where("company_rows > 0 OR franchise_rows > 0").select(
        "date", "store", "daytargetmultiplier",
        *[(category(c) + F.coalesce(F.col("franchise_" + c), F.lit(0))).cast("decimal(18,2)").alias(c)
          for c in ("offertarget", "otctarget")],
        *[category(c).cast("long").alias(c) for c in ("hdtarget", "generictarget")])


def target_run_rate(targets: DataFrame, daily: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Per store, what is left of the month's sales target and what that means per day.

    ``targets`` holds the whole month, ``daily`` the store days sold so far.  A
    beaten target needs 0 a day; an open one after the last day gives NULL.
    """
    sold = daily.groupBy("store").agg(F.sum("amount").alias("amount"))
    month = targets.groupBy("store").agg(F.sum("daytargetmultiplier").alias("month_target"))
    rows = month.join(sold, "store", "left").select(
        "store", "month_target", F.coalesce("amount", F.lit(0)).cast("long").alias("amount"),
        F.lit((bounds.month_end - bounds.report_date).days).alias("days_left"),
        F.lit(bounds.report_date.day).alias("days_gone"))
    rows = rows.withColumn("remaining", F.col("month_target") - F.col("amount"))
    return rows.select(
        "store", "month_target", "amount", "remaining", "days_left",
        ratio("amount", "days_gone").alias("sold_per_day"),
        F.when(F.col("remaining") <= 0, 0.0).otherwise(ratio("remaining", "days_left")).alias("needed_per_day"))
