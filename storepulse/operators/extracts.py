"""Typed row extracts of the two fact tables, as every report reads them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from storepulse.functions.dates import (
    PeriodBounds, bill_date_from_text, bill_text_prefilter, period_bounds,
)
from storepulse.functions.numbers import whole
from storepulse.schemas import SALES_MEASURES


def date_ranges(c: Column, ranges: Iterable[tuple[dt.date, dt.date]]) -> Column:
    """True when ``c`` lies in one of the closed ``(first, last)`` ranges."""
    cond: Column = F.lit(False)
    for lo, hi in ranges:
        cond = cond | c.between(F.lit(lo), F.lit(hi))
    return cond


def report_ranges(bounds: PeriodBounds) -> list[tuple[dt.date, dt.date]]:
    """The dates any period of a report reads: LMTD and MTD (which holds D)."""
    return [(bounds.lmtd_start, bounds.lmtd_end), (bounds.mtd_start, bounds.report_date)]


def sales_rows(sales: DataFrame) -> DataFrame:
    """Sales rows with a store, every measure truncated toward zero, NULL as 0.

    Repeated rows stay: nothing tells them from two equal bills.
    """
    return sales.where(F.col("alternatestorecode").isNotNull()).select(
        "billdate", F.col("alternatestorecode").alias("store"), "username",
        *[whole(m).alias(m) for m in SALES_MEASURES], "synced_at")


def sales_in_ranges(sales: DataFrame, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """:func:`sales_rows` restricted to bill dates in the given ranges.

    The date test reaches the Parquet scan as pushed filters.
    """
    return sales_rows(sales.where(date_ranges(F.col("billdate"), ranges)))


def sales_extract(sales: DataFrame, report_date: dt.date) -> DataFrame:
    """Typed sales rows from the first of the previous month through ``report_date``."""
    b = period_bounds(report_date)
    return sales_in_ranges(sales, [(b.lmtd_start, b.report_date)])


def _has_real_dates(products: DataFrame) -> bool:
    """Whether bill dates are dates, as in loaded tables, and not text."""
    return products.schema["billdate"].dataType == T.DateType()


def product_lines(products: DataFrame) -> DataFrame:
    """Product lines with a readable bill date, quantity NULL as 0."""
    date = F.col("billdate") if _has_real_dates(products) else bill_date_from_text(F.col("billdate"))
    return (products
            .select(date.alias("billdate"),
                    F.col("alternatestorecode").alias("store"), "productcode", "productname",
                    F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"))
            .where(F.col("billdate").isNotNull()))


def product_lines_in_ranges(products: DataFrame,
                            ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """:func:`product_lines` dated in the given ranges.

    Where bill dates are text, a superset test on the raw text is pushed to
    the scan and the exact test runs on the parsed date.
    """
    ranges = list(ranges)
    if _has_real_dates(products):
        return product_lines(products.where(date_ranges(F.col("billdate"), ranges)))
    lo, hi = min(r[0] for r in ranges), max(r[1] for r in ranges)
    pre = products.where(bill_text_prefilter(F.col("billdate"), lo, hi))
    lines = product_lines(pre)
    return lines.where(date_ranges(F.col("billdate"), ranges))


def product_sales_extract(products: DataFrame, report_date: dt.date) -> DataFrame:
    """Typed product lines from the first of the previous month through ``report_date``."""
    b = period_bounds(report_date)
    return product_lines_in_ranges(products, [(b.lmtd_start, b.report_date)])
