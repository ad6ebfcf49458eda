"""Store cards whose figures changed after they were sent, because sales arrived late.

The cards of report date ``D`` went out the next day at a fixed time and could
only count the sales that had arrived by then.  Each arrival therefore has a
``reach``: the first report date, from its bill date on, whose cards saw it.

Both versions of every date come from one scan.  Sales are summed by store,
bill date and reach, and each such sum takes effect on one date of a month:

* in the month to date: now from its bill date, as sent from its reach;
* in the last month to date: from the same day of the next month, as sent
  not before its reach.

A date's figures are then the running sums of its month up to that date, so
every window holds one store's days of one month, whatever the sales volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from storepulse.config import TRACKED_PRODUCTS
from storepulse.functions.dates import period_bounds
from storepulse.functions.sqltext import date_literal, ident
from storepulse.operators.daily import tracked_product_quantities
from storepulse.operators.extracts import product_lines_in_ranges, sales_in_ranges
from storepulse.operators.targets import unified_targets
from storepulse.plans.store_report import DAY_ONLY_TARGETS, period_columns
from storepulse.schemas import STORE_MEASURES
from storepulse.sources.warehouse import Warehouse

DAY_MICROS = 86_400_000_000
#: The reach of sales that no sending has seen.
NEVER = dt.date(9999, 12, 31)
#: Versions of a period: what the cards said, and what all sales say.
SIDES = ("sent", "now")


def first_sending(synced_at: str, send_time: dt.time) -> Column:
    """The report date of the first cards sent at or after ``synced_at``.

    Cards of a date are sent on the next day at ``send_time`` (UTC).
    """
    offset = ((send_time.hour * 60 + send_time.minute) * 60 + send_time.second) * 1_000_000 + send_time.microsecond
    since = f"(unix_micros({ident(synced_at)}) - {offset + 1})"
    return F.expr(f"date_from_unix_date(CAST(({since} - pmod({since}, {DAY_MICROS})) div {DAY_MICROS} AS INT))")


def _arrivals(wh: Warehouse, first: dt.date, last: dt.date, send_time: dt.time,
              products: Sequence[int]) -> DataFrame:
    """Sums per store, date and reach of the store days that have a target.

    A day's targets and tracked products enter a card with the day's first sale.
    """
    ranges = [(first, last)]
    sales = sales_in_ranges(wh.sales_details, ranges)
    reach = F.greatest("billdate", F.coalesce(first_sending("synced_at", send_time), F.lit(NEVER)))
    sums = sales.groupBy(F.col("billdate").alias("date"), "store", reach.alias("reach")).agg(
        *[F.sum(m).alias(m) for m in STORE_MEASURES])
    opens = F.col("reach") == F.min("reach").over(Window.partitionBy("date", "store"))
    targets = unified_targets(wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets, first, last)
    quantities = tracked_product_quantities(product_lines_in_ranges(wh.offer_otc_sale, ranges), products,
                                            truncate=False).withColumnRenamed("billdate", "date")
    joined = (sums.withColumn("opens", opens).join(targets, ["date", "store"])
              .join(quantities, ["date", "store"], "left"))
    once = [c for c in (*DAY_ONLY_TARGETS, *period_columns(products)) if c not in STORE_MEASURES]
    return joined.select("date", "store", "reach", *STORE_MEASURES,
                         *[F.when(F.col("opens"), F.col(c)).alias(c) for c in once])


def _effects(arrivals: DataFrame) -> DataFrame:
    """Each sum with the date ``at`` from which it counts, once per period and version."""
    next_month = "add_months(trunc(date, 'month'), 1)"
    same_day = f"date_add({next_month}, day(date) - 1)"
    effects = {
        ("mtd", "now"): ("date", "trunc(date, 'month')"),
        ("mtd", "sent"): ("reach", "trunc(date, 'month')"),
        ("lmtd", "now"): (same_day, next_month),
        ("lmtd", "sent"): (f"greatest({same_day}, reach)", next_month),
    }
    structs = ", ".join(f"struct('{p}_{side}' AS role, {at} AS at, {month} AS month)"
                        for (p, side), (at, month) in effects.items())
    # What takes effect after its month has no report date left to change.
    return arrivals.select("*", F.expr(f"inline(array({structs}))")).where("trunc(at, 'month') = month")


def store_card_corrections(wh: Warehouse, start: dt.date, end: dt.date, send_time: dt.time,
                           products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Cards of the report dates from ``start`` to ``end`` that late sales changed.

    One row per (date, store) whose scorecard row differs between the sending
    and now: ``changed``, ``added`` (no row when sent) or ``withdrawn`` (none
    now), with the sales of each side, NULL where it has no row.
    """
    first = period_bounds(start).lmtd_start
    cols = period_columns(products)
    day_cols = [*DAY_ONLY_TARGETS, *cols]
    effects = _effects(_arrivals(wh, first, end, send_time, products))

    def total(condition: str, c: str, name: str) -> Column:
        return F.expr(f"sum(CASE WHEN {condition} THEN {ident(c)} END)").alias(name)

    in_time = {"now": "role = 'mtd_now'", "sent": "role = 'mtd_sent' AND reach = date"}
    per_day = effects.groupBy("store", "month", "at").agg(
        *[total(in_time[side], c, f"{c}_day_{side}") for side in SIDES for c in day_cols],
        *[total(f"role = '{p}_{side}'", c, f"{c}_{p}_{side}") for p in ("mtd", "lmtd") for side in SIDES for c in cols])
    running = "OVER (PARTITION BY store, month ORDER BY at ROWS UNBOUNDED PRECEDING)"

    def whole(value: str) -> str:
        return f"coalesce(CAST({value} AS BIGINT), 0L)"

    cards = per_day.select(
        "store", F.col("at").alias("date"),
        *[F.expr(f"coalesce({ident('amount_day_' + side)}, 0L) > 0").alias("on_" + side) for side in SIDES],
        *[F.expr(whole(ident(f"{c}_day_{side}"))).alias(f"{c}_day_{side}") for side in SIDES for c in day_cols],
        *[F.expr(whole(f"sum({ident(f'{c}_{p}_{side}')}) {running}")).alias(f"{c}_{p}_{side}")
          for p in ("mtd", "lmtd") for side in SIDES for c in cols])
    # The KPIs and the store's name follow from these sums and the unchanged master.
    differs = " OR ".join(f"{ident(f'{c}_{p}_sent')} <> {ident(f'{c}_{p}_now')}"
                          for p, some in (("day", day_cols), ("mtd", cols), ("lmtd", cols)) for c in some)
    wanted = cards.where(f"date BETWEEN {date_literal(start)} AND {date_literal(end)} AND (on_sent OR on_now)"
                         f" AND (on_sent <> on_now OR {differs})")
    return wanted.select(
        "date", "store", F.expr("CASE WHEN NOT on_sent THEN 'added' WHEN NOT on_now THEN 'withdrawn' "
                                "ELSE 'changed' END").alias("change"),
        *[F.when(F.col("on_" + side), F.col(f"amount_{p}_{side}")).alias(f"amount{end_of}_{side}")
          for p, end_of in (("day", ""), ("mtd", "_mtd"), ("lmtd", "_lmtd")) for side in SIDES])
