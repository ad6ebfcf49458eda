"""Small row and column repairs the reports apply, each named for what it does."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T


def truncate_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Casts every numeric column to a whole number, truncating toward zero.

    Each value is cast on its own, so the result never depends on other rows.
    """
    skip = set(exclude)
    return df.select([
        F.col(f.name).cast("long").alias(f.name)
        if isinstance(f.dataType, T.NumericType) and f.name not in skip else F.col(f.name)
        for f in df.schema.fields
    ])


def fill_zero(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turns missing numbers into 0 (NULL and NaN); text columns are left alone."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.fillna(0, subset=list(cols))


def keep_products(lines: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Product lines of the given product codes."""
    return lines.where(F.col("productcode").isin(list(codes)))


def keep_positive_sales(df: DataFrame, col: str = "amount") -> DataFrame:
    """Rows whose sales exceed 0; applied to store days after summing."""
    return df.where(F.col(col) > 0)


def keep_stores_below(df: DataFrame, cutoff: int, col: str = "store") -> DataFrame:
    """Rows of stores whose code is below ``cutoff`` (company stores)."""
    return df.where(F.col(col) < F.lit(cutoff))
