"""Scorecards over time: as of a load time, restated by late rows, backfilled.

A backfill over a range of report dates is one plan, not one run per date:
employee sums per day are turned into running month-to-date sums with a
window over each employee's month, the MTD of a date is the running sum on
that date, and the LMTD is the running sum of the previous month as of the
LMTD end -- found by sorting lookup rows among the data rows of the same
(employee, month) and taking the last value seen.  Every window partition
holds at most two months of one employee's days, so a busy employee cannot
overload a task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from storepulse.config import CODE_ALIASES, STORE_CUTOFF, TRACKED_PRODUCTS
from storepulse.functions.dates import period_bounds, period_bounds_columns
from storepulse.functions.numbers import whole
from storepulse.operators.daily import employee_rows
from storepulse.operators.extracts import sales_in_ranges
from storepulse.operators.kpis import employee_kpis, store_kpis
from storepulse.operators.masters import employee_master, store_names
from storepulse.plans import store_report
from storepulse.plans.employee_report import SUFFIXES, daily_employee_scorecard, scorecard_columns
from storepulse.schemas import EMPLOYEE_MEASURES
from storepulse.session import shared_dir
from storepulse.sources.warehouse import Warehouse


def loaded_by(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sales rows that had reached the warehouse by ``as_of`` (UTC)."""
    return sales.where(F.col("synced_at") <= F.lit(as_of))


def employee_scorecard_as_of(wh: Warehouse, report_date: dt.date, as_of: dt.datetime,
                             aliases: Mapping[str, str] = CODE_ALIASES,
                             store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """The employee scorecard of ``report_date`` counting rows loaded by ``as_of``."""
    return daily_employee_scorecard(wh, report_date, aliases, store_cutoff,
                                    sales=loaded_by(wh.sales_details, as_of))


def late_sales_restatement(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per store day: rows loaded after ``as_of`` for bills dated before its UTC date."""
    late = sales.where(F.col("alternatestorecode").isNotNull()
                       & (F.col("synced_at") > F.lit(as_of))
                       & (F.col("billdate") < F.lit(as_of.date())))
    return late.groupBy("billdate", F.col("alternatestorecode").alias("store")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum(whole("amount")).alias("amount"),
        F.sum(whole("billnumber")).alias("billnumber"))


def running_period_sums(per_day: DataFrame, key: str, cols: Sequence[str],
                        wanted: DataFrame) -> DataFrame:
    """MTD and LMTD sums of ``cols`` for each (``key``, ``date``) of ``wanted``.

    ``per_day`` holds one row per (``key``, ``billdate``), and every wanted
    pair has a row on its date.  The MTD of a date is the running sum of its
    month on that date; the LMTD is the previous month's running sum as of
    the LMTD end, found by sorting the lookups among the data rows of the
    same (key, month) and taking the last value seen.  Each window partition
    holds one key's days of one month.  Returns ``key``, ``date`` and
    ``<col>_mtd``, ``<col>_lmtd`` (NULL where a period has no rows).
    """
    month = F.trunc("billdate", "month")
    running = Window.partitionBy(key, "month").orderBy("billdate").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = per_day.withColumn("month", month).select(
        key, "month", "billdate", *[F.sum(c).over(running).alias(c) for c in cols])
    mtd = cum.select(key, F.col("billdate").alias("date"), *[F.col(c).alias(c + "_mtd") for c in cols])
    types = {f.name: f.dataType for f in cum.schema.fields}
    bounds = period_bounds_columns(F.col("date"))
    lookups = wanted.select(
        key, bounds["lmtd_start"].alias("month"), bounds["lmtd_end"].alias("at"),
        F.lit(1).alias("tag"), "date", *[F.lit(None).cast(types[c]).alias(c) for c in cols])
    data = cum.select(key, "month", F.col("billdate").alias("at"), F.lit(0).alias("tag"),
                      F.lit(None).cast("date").alias("date"), *cols)
    ordered = Window.partitionBy(key, "month").orderBy("at", "tag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    as_of = lookups.unionByName(data).select(
        key, "tag", "date", *[F.last(c, ignorenulls=True).over(ordered).alias(c + "_lmtd") for c in cols])
    lmtd = as_of.where(F.col("tag") == 1).drop("tag")
    return wanted.join(mtd, [key, "date"], "left").join(lmtd, [key, "date"], "left")


def employee_scorecard_backfill(wh: Warehouse, start: dt.date, end: dt.date,
                                aliases: Mapping[str, str] = CODE_ALIASES,
                                store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Employee scorecards of every report date from ``start`` to ``end``, as
    separate daily runs would give them; ``date`` is the report date."""
    first = period_bounds(start).lmtd_start
    typed = sales_in_ranges(wh.sales_details, [(first, end)])
    rows = employee_rows(typed, aliases, store_cutoff)
    sums = [F.sum(m).alias(m) for m in EMPLOYEE_MEASURES]
    # One aggregate feeds every branch below.  It is checkpointed to the shared
    # folder, so the sales rows are scanned once, the branches read the small
    # aggregate, and a lost executor never forces a rescan.
    shared_dir(wh.spark)
    daily = rows.groupBy("billdate", "store", "empcode").agg(*sums).checkpoint()

    # Day rows: one per (report date, store, employee) with sales on that date.
    day = (daily.where(F.col("billdate").between(F.lit(start), F.lit(end)))
           .withColumnRenamed("billdate", "date"))
    # Period sums of each employee across stores.
    per_day = daily.groupBy("empcode", "billdate").agg(*sums)
    periods = running_period_sums(per_day, "empcode", EMPLOYEE_MEASURES,
                                  day.select("empcode", "date").distinct())

    zero = F.lit(0).cast("long")
    joined = day.join(periods, ["empcode", "date"], "left")
    totals = joined.select(
        "date", "store", "empcode", *EMPLOYEE_MEASURES,
        *[F.coalesce(F.col(m + s), zero).cast("long").alias(m + s)
          for s in ("_mtd", "_lmtd") for m in EMPLOYEE_MEASURES])
    with_kpis = totals.select("*", *[k for s in SUFFIXES.values() for k in employee_kpis(s)])
    master = employee_master(wh.employeedata, aliases).select("empcode", "empname", "wtspnumber")
    named = (with_kpis.join(master, "empcode", "left")
             .join(store_names(wh.store_master), "store", "inner"))
    return named.select(*scorecard_columns())


def store_scorecard_backfill(wh: Warehouse, start: dt.date, end: dt.date,
                             products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Store scorecards of every report date from ``start`` to ``end``, as
    separate daily runs would give them; ``date`` is the report date."""
    first = period_bounds(start).lmtd_start
    # Store day facts of the whole range, checkpointed: one scan of each table.
    shared_dir(wh.spark)
    facts = store_report.day_facts_between(wh, first, end, products).checkpoint()
    cols = store_report.period_columns(products)

    day = facts.where(F.col("date").between(F.lit(start), F.lit(end))
                      & (F.col("amount") > 0))
    periods = running_period_sums(facts.withColumnRenamed("date", "billdate"), "store", cols,
                                  day.select("store", "date"))
    joined = day.join(periods, ["store", "date"], "left")
    zero = F.lit(0).cast("long")
    sums = joined.select(
        "date", "store", *[F.col(c).cast("long").alias(c) for c in store_report.DAY_ONLY_TARGETS],
        *[F.col(c).cast("long").alias(c) for c in cols],
        *[F.coalesce(F.col(c + s).cast("long"), zero).alias(c + s)
          for s in ("_mtd", "_lmtd") for c in cols])
    with_kpis = sums.select("*", *store_kpis("", truncate_aov=True), *store_kpis("_mtd"),
                             *store_kpis("_lmtd"))
    named = with_kpis.join(store_names(wh.store_master), "store", "left")
    return named.select(*store_report.scorecard_columns(products))
