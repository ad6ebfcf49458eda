"""The employee report: employee day sums, period totals and the scorecard.

Plan of the scorecard of a date ``D``: the sales rows of the LMTD and MTD
ranges of company stores with a usable login are summed once by (store,
employee) with one conditional sum per period -- partial aggregation before
the shuffle keeps a busy store or employee to one row per task.  Period
totals across stores are a window sum over each employee's few (store,
employee) rows, so no second aggregate or self-join is needed.  Rows with
sales on ``D`` keep their store's day sums; names come from the employee
master and branches from the store master.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from storepulse.config import CODE_ALIASES, STORE_CUTOFF
from storepulse.functions.dates import PeriodBounds, in_period, period_bounds
from storepulse.functions.sqltext import between_sql, date_literal, ident
from storepulse.operators.daily import employee_rows
from storepulse.operators.extracts import report_ranges, sales_in_ranges
from storepulse.operators.kpis import EMPLOYEE_KPIS, employee_kpis
from storepulse.operators.masters import employee_master, store_names
from storepulse.schemas import EMPLOYEE_MEASURES
from storepulse.sources.warehouse import Warehouse

SUFFIXES: dict[str, str] = {"day": "", "mtd": "_mtd", "lmtd": "_lmtd"}


def scorecard_columns() -> list[str]:
    """The 40 columns of the employee scorecard, in order."""
    block = [*EMPLOYEE_MEASURES, *EMPLOYEE_KPIS]
    return (["date", "store", "empcode"] + [c + s for s in SUFFIXES.values() for c in block]
            + ["empname", "wtspnumber", "branch", "asms"])


def employee_period_totals(daily: DataFrame, report_date: dt.date) -> DataFrame:
    """MTD and LMTD sums per employee across stores, one row per (empcode, period).

    One aggregate computes both periods; each employee's row is then
    unstacked into its period rows.
    """
    b = period_bounds(report_date)
    aggs: list[Column] = []
    for p in ("mtd", "lmtd"):
        lo, hi = b.periods()[p]
        cond = between_sql("billdate", lo, hi)
        aggs.append(F.expr(f"max({cond})").alias(f"in_{p}"))
        aggs.extend(F.expr(f"sum(CASE WHEN {cond} THEN {ident(m)} END)").alias(f"{m}_{p}")
                    for m in EMPLOYEE_MEASURES)
    in_any = in_period(F.col("billdate"), b, "mtd") | in_period(F.col("billdate"), b, "lmtd")
    sums = daily.where(in_any).groupBy("empcode").agg(*aggs)
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"in_{p}").alias("present"),
                 *[F.col(f"{m}_{p}").cast("long").alias(m) for m in EMPLOYEE_MEASURES])
        for p in ("mtd", "lmtd")])
    rows = sums.select("empcode", F.inline(periods))
    return rows.where(F.col("present")).drop("present")


def _store_employee_sums(rows: DataFrame, bounds: PeriodBounds) -> DataFrame:
    aggs: list[Column] = [F.expr(f"max(billdate = {date_literal(bounds.report_date)})").alias("in_day")]
    for p, s in SUFFIXES.items():
        lo, hi = bounds.periods()[p]
        cond = between_sql("billdate", lo, hi)
        aggs.extend(F.expr(f"sum(CASE WHEN {cond} THEN {ident(m)} END)").alias(m + s)
                    for m in EMPLOYEE_MEASURES)
    return rows.groupBy("store", "empcode").agg(*aggs)


def employee_scorecard(rows: DataFrame, employeedata: DataFrame, store_master: DataFrame,
                       report_date: dt.date,
                       aliases: Mapping[str, str] = CODE_ALIASES) -> DataFrame:
    """The employee scorecard of ``report_date`` from coded employee sales rows.

    ``rows`` are typed sales rows of company stores with ``empcode`` (see
    :func:`storepulse.operators.daily.employee_rows`); rows outside the
    periods of ``report_date`` change nothing.
    """
    b = period_bounds(report_date)
    in_any = in_period(F.col("billdate"), b, "mtd") | in_period(F.col("billdate"), b, "lmtd")
    sums = _store_employee_sums(rows.where(in_any), b)
    totals = sums.select(
        "store", "empcode", "in_day", *[F.col(m) for m in EMPLOYEE_MEASURES],
        *[F.expr(f"coalesce(CAST(sum({ident(m + s)}) OVER (PARTITION BY empcode) AS BIGINT), 0L)")
          .alias(m + s) for s in ("_mtd", "_lmtd") for m in EMPLOYEE_MEASURES])
    day = totals.where(F.col("in_day"))
    with_kpis = day.select("*", *[k for s in SUFFIXES.values() for k in employee_kpis(s)])
    master = employee_master(employeedata, aliases).select("empcode", "empname", "wtspnumber")
    named = (with_kpis.join(master, "empcode", "left")
             .join(store_names(store_master), "store", "inner"))
    return named.withColumn("date", F.lit(report_date).cast("date")).select(*scorecard_columns())


def daily_employee_scorecard(wh: Warehouse, report_date: dt.date,
                             aliases: Mapping[str, str] = CODE_ALIASES,
                             store_cutoff: int = STORE_CUTOFF,
                             sales: DataFrame | None = None) -> DataFrame:
    """The employee scorecard of ``report_date``, reading only its periods' dates.

    ``sales`` replaces the sales table, for instance by the rows loaded up
    to some time.
    """
    b = period_bounds(report_date)
    typed = sales_in_ranges(wh.sales_details if sales is None else sales, report_ranges(b))
    rows = employee_rows(typed, aliases, store_cutoff)
    return employee_scorecard(rows, wh.employeedata, wh.store_master, report_date, aliases)


def employee_daily_kpis(daily: DataFrame) -> DataFrame:
    """Average bill value, selling price and basket size of each employee day."""
    return daily.select("billdate", "store", "empcode", *employee_kpis(""))


def employee_month_totals(daily: DataFrame) -> DataFrame:
    """Whole-month sums per employee across company stores, with KPIs."""
    sums = daily.groupBy(F.trunc("billdate", "month").alias("month"), "empcode").agg(
        *[F.sum(m).alias(m) for m in EMPLOYEE_MEASURES])
    return sums.select("month", "empcode", *EMPLOYEE_MEASURES, *employee_kpis(""))
