"""Report periods and bill-date parsing.

For a report date ``D`` the periods are closed date ranges:

* day: ``D`` alone;
* month to date (MTD): the first of ``D``'s month through ``D``;
* last month to date (LMTD): the first of the previous month through the
  date one month before ``D``, its day clamped to that month's end, so
  2024-03-31 gives 2024-02-29.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, functions as F


@dataclass(frozen=True)
class PeriodBounds:
    """The period bounds of one report date, as Python dates."""

    report_date: dt.date
    mtd_start: dt.date
    lmtd_start: dt.date
    lmtd_end: dt.date
    next_month_start: dt.date

    @property
    def month_end(self) -> dt.date:
        return self.next_month_start - dt.timedelta(days=1)

    def periods(self) -> dict[str, tuple[dt.date, dt.date]]:
        """Period name to closed (first, last) date range."""
        return {
            "day": (self.report_date, self.report_date),
            "mtd": (self.mtd_start, self.report_date),
            "lmtd": (self.lmtd_start, self.lmtd_end),
        }


def _shift_month(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + months, 12)
    last = calendar.monthrange(y, m + 1)[1]
    return dt.date(y, m + 1, min(d.day, last))


def period_bounds(report_date: dt.date) -> PeriodBounds:
    """Bounds of the day, MTD and LMTD periods of ``report_date``."""
    d = report_date
    mtd_start = d.replace(day=1)
    return PeriodBounds(
        report_date=d,
        mtd_start=mtd_start,
        lmtd_start=_shift_month(mtd_start, -1),
        lmtd_end=_shift_month(d, -1),
        next_month_start=_shift_month(mtd_start, 1),
    )


def period_bounds_columns(d: Column) -> dict[str, Column]:
    """The same bounds as column expressions of a date column ``d``."""
    return {
        "mtd_start": F.trunc(d, "month"),
        "lmtd_start": F.trunc(F.add_months(d, -1), "month"),
        "lmtd_end": F.add_months(d, -1),
        "next_month_start": F.add_months(F.trunc(d, "month"), 1),
    }


def in_period(date_col: Column, bounds: PeriodBounds, period: str) -> Column:
    """True when ``date_col`` lies in the named period of ``bounds``."""
    lo, hi = bounds.periods()[period]
    return date_col.between(F.lit(lo), F.lit(hi))


# ASCII white space removed around codes, logins and date text.
BLANKS = " \t\n\r\f\u000b"


def bill_date_from_text(c: Column) -> Column:
    """Parses bill-date text: trimmed, its first ten characters ``yyyy-MM-dd``.

    Anything after the first ten characters is ignored, so
    ``2026-10-05 00:00:00`` gives 2026-10-05.  NULL, empty or otherwise
    unreadable text such as ``05-10-2026`` gives NULL.
    """
    head = F.substring(F.trim(c, F.lit(BLANKS)), 1, 10)
    # Once the text has exactly the yyyy-MM-dd shape, a cast reads it as
    # strictly as a formatter would (2026-02-30 gives NULL), at half the cost.
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def bill_text_prefilter(c: Column, first: dt.date, last: dt.date) -> Column:
    """A superset filter on raw bill-date text that Parquet can push down.

    Keeps text that starts with a date in ``[first, last]`` and every text
    that starts with a blank or control character (which trimming may turn
    into such a date).  The exact test is :func:`bill_date_from_text`.
    """
    after = (last + dt.timedelta(days=1)).isoformat()
    return ((c >= F.lit(first.isoformat())) & (c < F.lit(after))) | (c < F.lit("0"))
