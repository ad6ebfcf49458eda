"""Report parameters.

Everything that a run may vary is a field here; nothing is read from the
clock or the environment.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The five tracked offer products shown on every store card, by product code.
TRACKED_PRODUCTS: tuple[int, ...] = (19233, 19343, 19344, 19345, 19346)

# Irregular employee codes of the master and of POS logins, mapped to the
# numeric code they stand for.
CODE_ALIASES: dict[str, str] = {"E107": "107"}

# Stores with a code below this are company-owned; only they enter the
# employee report.
STORE_CUTOFF = 100

# When the cards of a report date are sent, on the day after it (UTC).
SEND_TIME = dt.time(6)

# Messaging template, card location and card file extension of the outbox.
DEFAULT_CAMPAIGN = "daily_report_card"
DEFAULT_BASE_URL = "https://reports.example.com/cards"
DEFAULT_EXT = ".png"


@dataclass(frozen=True)
class ReportParams:
    """Parameters of one report run.

    ``report_date`` is the day reported on (``D``).  ``products`` are the
    tracked product codes, ``aliases`` map irregular employee codes to numeric
    ones, ``store_cutoff`` separates company stores from franchises for the
    employee report, ``fallback_phone`` replaces a missing phone in the
    recipient directory, and ``campaign``, ``base_url`` and ``ext`` shape the
    delivery payloads.
    """

    report_date: dt.date
    products: tuple[int, ...] = TRACKED_PRODUCTS
    aliases: dict[str, str] = field(default_factory=lambda: dict(CODE_ALIASES))
    store_cutoff: int = STORE_CUTOFF
    fallback_phone: str | None = None
    campaign: str = DEFAULT_CAMPAIGN
    base_url: str = DEFAULT_BASE_URL
    ext: str = DEFAULT_EXT

    def __post_init__(self) -> None:
        object.__setattr__(self, "report_date", as_date(self.report_date))


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Accepts a date, a datetime or ISO text and returns a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_utc_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Accepts a datetime, a date (taken as midnight) or ISO text, in UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
