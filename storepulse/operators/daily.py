"""Daily aggregates: store days, employee days and tracked-product quantities.

Each is one grouped sum; Spark aggregates partially before the shuffle, so
a store or employee holding a large share of the rows sends one partial row
per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from storepulse.functions.numbers import decimal_cents
from storepulse.operators.cleaning import keep_products, keep_stores_below
from storepulse.functions.text import employee_code_from_login
from storepulse.schemas import EMPLOYEE_MEASURES, STORE_MEASURES


def store_daily_sales(rows: DataFrame) -> DataFrame:
    """Sums the ten store measures by (billdate, store) of typed sales rows."""
    return rows.groupBy("billdate", "store").agg(
        *[F.sum(m).alias(m) for m in STORE_MEASURES])


def login_daily_sales(rows: DataFrame) -> DataFrame:
    """Sums the ten store measures by (billdate, store, username).

    Both reports can be derived from this one aggregate -- the store sums by
    adding over logins, the employee sums by reading each login's code --
    so a run that builds both scans the sales rows once.
    """
    return rows.groupBy("billdate", "store", "username").agg(
        *[F.sum(m).alias(m) for m in STORE_MEASURES])


def product_column(code: int) -> str:
    return f"prod_{code}"


def tracked_product_quantities(lines: DataFrame, products: Sequence[int],
                               truncate: bool = True) -> DataFrame:
    """Quantities of the tracked products by (billdate, store), one column each.

    Each column is the exact decimal sum of that code's quantities, 0 when
    it did not sell; truncated toward zero to a whole number, or kept as
    ``decimal(18,2)``.  Products are told apart by code, never by name.
    """
    tracked = keep_products(lines, products)
    zero = F.lit(0).cast("decimal(18,2)")
    sums = [
        F.sum(F.when(F.col("productcode") == F.lit(c), decimal_cents("quantity")).otherwise(zero))
        for c in products
    ]
    out_type = "long" if truncate else "decimal(18,2)"
    return tracked.groupBy("billdate", "store").agg(
        *[s.cast(out_type).alias(product_column(c)) for s, c in zip(sums, products)])


def with_employee_code(rows: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Adds ``empcode``, the code a row's login bills for (NULL when unusable)."""
    return rows.withColumn("empcode", employee_code_from_login(F.col("username"), aliases))


def employee_rows(rows: DataFrame, aliases: Mapping[str, str], store_cutoff: int) -> DataFrame:
    """Typed sales rows of company stores with a usable employee code."""
    return (with_employee_code(keep_stores_below(rows, store_cutoff), aliases)
            .where(F.col("empcode").isNotNull()))


def employee_daily_sales(rows: DataFrame, aliases: Mapping[str, str],
                         store_cutoff: int) -> DataFrame:
    """Sums the eight employee measures by (billdate, store, empcode)."""
    return employee_rows(rows, aliases, store_cutoff).groupBy("billdate", "store", "empcode").agg(
        *[F.sum(m).alias(m) for m in EMPLOYEE_MEASURES])
