"""Spark SQL expression text for wide projections.

A report row carries dozens of sums and ratios.  Building each one from
Column objects costs a round trip to the JVM per function call; writing the
same expressions as SQL text hands each one to Catalyst's parser in a single
call.  The plans are identical either way.
"""

from __future__ import annotations

import datetime as dt


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_literal(d: dt.date) -> str:
    return f"DATE'{d.isoformat()}'"


def whole_sql(name: str) -> str:
    """A measure truncated toward zero, NULL as 0."""
    return f"coalesce(CAST({ident(name)} AS BIGINT), 0L)"


def ratio_sql(num: str, den: str, places: int | None = 2, percent: bool = False) -> str:
    """``num / den`` of two columns, rounded half to even on the double result.

    ``percent`` multiplies by 100 before rounding; ``places=None`` truncates
    toward zero.  0/0 gives 0, any other division by zero NULL, and -0.0 is
    written 0.
    """
    n, d = ident(num), ident(den)
    q = f"try_divide(CAST({n} AS DOUBLE), CAST({d} AS DOUBLE))"
    if percent:
        q = f"({q} * 100.0D)"
    if places is None:
        r = f"CAST(CAST({q} AS BIGINT) AS DOUBLE)"
    else:
        scale = f"{float(10 ** places)}D"
        r = f"(rint({q} * {scale}) / {scale})"
    return (f"CASE WHEN {n} = 0 AND {d} = 0 THEN 0.0D WHEN {d} = 0 THEN CAST(NULL AS DOUBLE) "
            f"ELSE {r} + 0.0D END")


def between_sql(col: str, lo: dt.date, hi: dt.date) -> str:
    return f"{ident(col)} BETWEEN {date_literal(lo)} AND {date_literal(hi)}"
