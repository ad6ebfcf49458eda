"""The store report: store day facts, period totals and the store scorecard.

Plan of the scorecard of a date ``D``: the sales rows of the LMTD and MTD
ranges (pushed to the scan) are summed by store day, joined with the
unified targets and the tracked-product quantities on (date, store) -- all
three sides are already clustered on that key -- and then summed once by
store with one conditional sum per period.  KPIs follow as a projection,
stores without positive sales on ``D`` are dropped, and branch names are
joined from the store master.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from storepulse.config import TRACKED_PRODUCTS
from storepulse.functions.dates import PeriodBounds, in_period, period_bounds
from storepulse.functions.numbers import ratio
from storepulse.functions.sqltext import between_sql, ident
from storepulse.operators.cleaning import keep_positive_sales
from storepulse.operators.daily import (
    product_column, store_daily_sales, tracked_product_quantities,
)
from storepulse.operators.extracts import (
    product_lines, product_lines_in_ranges, report_ranges, sales_in_ranges, sales_rows,
)
from storepulse.operators.kpis import store_kpis
from storepulse.operators.masters import store_names
from storepulse.operators.targets import unified_targets
from storepulse.schemas import STORE_MEASURES
from storepulse.sources.warehouse import Warehouse

# Targets summed over a period, in scorecard order.
PERIOD_TARGETS: tuple[str, ...] = ("daytargetmultiplier", "offertarget", "otctarget")
# Targets shown for the day only.
DAY_ONLY_TARGETS: tuple[str, ...] = ("hdtarget", "generictarget")
PERIOD_SUFFIXES: dict[str, str] = {"day": "", "mtd": "_mtd", "lmtd": "_lmtd"}


def period_columns(products: Sequence[int] = TRACKED_PRODUCTS) -> list[str]:
    """Summed columns of one scorecard period, in order."""
    return [*PERIOD_TARGETS, *STORE_MEASURES, *[product_column(c) for c in products]]


def _facts(targets: DataFrame, daily: DataFrame, quantities: DataFrame,
           products: Sequence[int]) -> DataFrame:
    daily = daily.withColumnRenamed("billdate", "date")
    quantities = quantities.withColumnRenamed("billdate", "date")
    joined = targets.join(daily, ["date", "store"], "inner").join(quantities, ["date", "store"], "left")
    zero = F.lit(0).cast("decimal(18,2)")
    return joined.select(
        "date", "store", "daytargetmultiplier", "offertarget", "otctarget", "hdtarget",
        "generictarget", *STORE_MEASURES,
        *[F.coalesce(F.col(product_column(c)), zero).alias(product_column(c)) for c in products])


def store_day_facts(wh: Warehouse, products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Every store day with both a target and sales, over all dates."""
    targets = unified_targets(wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets)
    daily = store_daily_sales(sales_rows(wh.sales_details))
    quantities = tracked_product_quantities(product_lines(wh.offer_otc_sale), products,
                                            truncate=False)
    return _facts(targets, daily, quantities, products)


def day_facts_between(wh: Warehouse, first: dt.date, last: dt.date,
                      products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Store day facts of the dates from ``first`` to ``last``."""
    ranges = [(first, last)]
    targets = unified_targets(wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets,
                              first, last)
    daily = store_daily_sales(sales_in_ranges(wh.sales_details, ranges))
    quantities = tracked_product_quantities(product_lines_in_ranges(wh.offer_otc_sale, ranges),
                                            products, truncate=False)
    return _facts(targets, daily, quantities, products)


def report_day_facts(wh: Warehouse, bounds: PeriodBounds,
                     products: Sequence[int] = TRACKED_PRODUCTS,
                     sales: DataFrame | None = None) -> DataFrame:
    """Store day facts of the dates in the periods of one report date.

    ``sales`` replaces the typed sales rows of those dates, for instance by
    their sums per login.
    """
    ranges = report_ranges(bounds)
    targets = unified_targets(wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets,
                              bounds.lmtd_start, bounds.report_date)
    if sales is None:
        sales = sales_in_ranges(wh.sales_details, ranges)
    daily = store_daily_sales(sales)
    quantities = tracked_product_quantities(product_lines_in_ranges(wh.offer_otc_sale, ranges),
                                            products, truncate=False)
    return _facts(targets, daily, quantities, products)


def _fused_period_sums(facts: DataFrame, bounds: PeriodBounds, cols: Sequence[str],
                       periods: Sequence[str]) -> DataFrame:
    """One row per store with ``<col><suffix>`` sums for each period, plus
    ``in_<period>`` flags telling whether the store has a row in it."""
    aggs: list[Column] = []
    for p in periods:
        lo, hi = bounds.periods()[p]
        cond = between_sql("date", lo, hi)
        aggs.append(F.expr(f"max({cond})").alias(f"in_{p}"))
        aggs.extend(F.expr(f"sum(CASE WHEN {cond} THEN {ident(c)} END)").alias(c + PERIOD_SUFFIXES[p])
                    for c in cols)
    d = F.col("date")
    in_any = in_period(d, bounds, "mtd") | in_period(d, bounds, "lmtd")
    return facts.where(in_any).groupBy("store").agg(*aggs)


def _whole_period(cols: Sequence[str], suffix: str) -> list[Column]:
    """Period sums as whole numbers: targets and products truncated after
    summing, an absent period as 0."""
    return [F.expr(f"coalesce(CAST({ident(c + suffix)} AS BIGINT), 0L)").alias(c + suffix)
            for c in cols]


def store_period_totals(facts: DataFrame, report_date: dt.date,
                        products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """MTD and LMTD sums per store, one row per (store, period) present.

    One aggregate computes both periods; each store's row is then unstacked
    into its period rows.
    """
    b = period_bounds(report_date)
    cols = period_columns(products)
    sums = _fused_period_sums(facts, b, cols, ["mtd", "lmtd"])
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"in_{p}").alias("present"),
                 *[F.col(c + PERIOD_SUFFIXES[p]).cast("long").alias(c) for c in cols])
        for p in ("mtd", "lmtd")])
    rows = sums.select("store", F.inline(periods))
    return rows.where(F.col("present")).drop("present")


def scorecard_columns(products: Sequence[int] = TRACKED_PRODUCTS) -> list[str]:
    """The 87 columns of the store scorecard, in order."""
    block = [*period_columns(products), "aov", "achievement", "sales_delta", "asp",
             "basket_size", "new_cust_contri", "offer_contri", "otc_contri", "generic_contri"]
    return (["date", "store", *DAY_ONLY_TARGETS]
            + [c + s for s in PERIOD_SUFFIXES.values() for c in block] + ["branch", "asms"])


def store_scorecard(facts: DataFrame, store_master: DataFrame, report_date: dt.date,
                    products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """The store scorecard of ``report_date`` from store day facts.

    One row per store with a fact row on ``D`` whose sales exceed 0; MTD and
    LMTD sums beside it (0 when absent), the nine KPIs per period, and the
    store's branch and manager (NULL for a store missing from the master).
    """
    b = period_bounds(report_date)
    cols = period_columns(products)
    sums = _fused_period_sums(facts, b, [*DAY_ONLY_TARGETS, *cols], ["day", "mtd", "lmtd"])
    day = keep_positive_sales(sums.where(F.col("in_day")))
    whole_sums = day.select(
        "store", *_whole_period(DAY_ONLY_TARGETS, ""),
        *[c for s in PERIOD_SUFFIXES.values() for c in _whole_period(cols, s)])
    with_kpis = whole_sums.select(
        "*", *store_kpis("", truncate_aov=True), *store_kpis("_mtd"), *store_kpis("_lmtd"))
    named = with_kpis.join(store_names(store_master), "store", "left")
    return named.withColumn("date", F.lit(report_date).cast("date")).select(
        *scorecard_columns(products))


def daily_store_scorecard(wh: Warehouse, report_date: dt.date,
                          products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """The store scorecard of ``report_date``, reading only the dates its periods need."""
    facts = report_day_facts(wh, period_bounds(report_date), products)
    return store_scorecard(facts, wh.store_master, report_date, products)


def store_daily_kpis(facts: DataFrame) -> DataFrame:
    """The nine KPIs of every store day fact row, from that day's sums."""
    return facts.select("date", "store", *store_kpis("", truncate_aov=True))


def store_month_totals(facts: DataFrame, products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Whole-month sums per store with target achievement."""
    cols = period_columns(products)
    sums = facts.groupBy(F.trunc("date", "month").alias("month"), "store").agg(
        *[F.sum(c).alias(c) for c in cols])
    out = sums.select("month", "store", *[F.col(c).cast("long").alias(c) for c in cols])
    return out.withColumn(
        "achievement", ratio(F.col("amount"), F.col("daytargetmultiplier"), 2, percent=True))
