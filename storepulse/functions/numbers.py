"""Numeric column helpers: whole-number truncation, exact cents and ratios."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from storepulse.functions.sqltext import ratio_sql, whole_sql

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole(c: ColumnLike) -> Column:
    """Truncates toward zero to a whole number, a missing value counting as 0.

    This is how every sales measure and target enters a sum.
    """
    if isinstance(c, str):
        return F.expr(whole_sql(c))
    return F.coalesce(_col(c).cast("long"), F.lit(0).cast("long"))


def decimal_cents(c: ColumnLike) -> Column:
    """A money or quantity double as an exact ``decimal(18,2)``, NULL as 0.

    Sums of these do not depend on the order of addition, unlike sums of
    doubles.
    """
    return F.coalesce(_col(c).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def ratio(num: ColumnLike, den: ColumnLike, places: int | None = 2,
          percent: bool = False) -> Column:
    """``num / den`` rounded half to even on the double result.

    ``percent`` multiplies by 100 before rounding.  ``places=None`` truncates
    toward zero instead of rounding.  0/0 gives 0; any other division by zero
    gives NULL, never infinity or an error.  Negative zero is written as 0.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(ratio_sql(num, den, places, percent))
    n, d = _col(num), _col(den)
    q = F.try_divide(n.cast("double"), d.cast("double"))
    if percent:
        q = q * F.lit(100.0)
    if places is None:
        r = q.cast("long").cast("double")
    else:
        scale = float(10 ** places)
        r = F.rint(q * F.lit(scale)) / F.lit(scale)
    return (
        F.when((n == 0) & (d == 0), F.lit(0.0))
        .when(d == 0, F.lit(None).cast("double"))
        .otherwise(r + F.lit(0.0))
    )
