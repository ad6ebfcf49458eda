"""Job entry points: each takes a session and the folder of the warehouse tables.

Every job reads the tables below ``root`` (``<root>/<table>.parquet``) and
returns a DataFrame.  Batch jobs also take a ``Warehouse`` as ``root``, such as
one read over JDBC.  The report date ``report_date`` defaults to the
latest bill date in the sales table, which on a daily schedule is
yesterday.  Jobs that publish output write below ``output_root``, by
default a folder in the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from storepulse.config import (
    CODE_ALIASES, DEFAULT_BASE_URL, DEFAULT_CAMPAIGN, DEFAULT_EXT, SEND_TIME, STORE_CUTOFF,
    TRACKED_PRODUCTS, ReportParams, as_date, as_utc_timestamp,
)
from storepulse.functions.dates import period_bounds, period_bounds_columns
from storepulse.functions.text import employee_code_from_login
from storepulse.operators import aliases as alias_ops
from storepulse.operators import audits, cards, delivery
from storepulse.operators import daily as daily_ops
from storepulse.operators import extracts, forecast, masters, products as product_ops, targets
from storepulse.plans import (
    corrections, daily_run, daily_totals, employee_report, history, intake, manager_report, messages,
    pruning, reconciliation, store_report,
)
from storepulse.schemas import TABLES
from storepulse.session import shared_dir
from storepulse.sources.slices import balanced_slices
from storepulse.sources.snapshots import SnapshotStore, new_run_id
from storepulse.sources.warehouse import Warehouse, open_warehouse
from storepulse.streaming import live

DateLike = dt.date | str | None
Source = str | Warehouse


def resolve_report_date(wh: Warehouse, report_date: DateLike) -> dt.date:
    """``report_date`` as a date; by default the latest bill date of the sales table."""
    if report_date is not None:
        return as_date(report_date)
    latest = wh.latest_bill_date()
    if latest is None:
        raise ValueError("the sales table is empty; pass report_date")
    return latest


def reports_root(spark: SparkSession, output_root: str | None) -> str:
    """Where published outputs go: ``output_root``, or a folder in the shared folder."""
    return (output_root or f"{shared_dir(spark)}/storepulse/reports").rstrip("/")


def default_as_of(report_date: dt.date) -> dt.datetime:
    """The default load time of a report date: midnight UTC at the end of that day."""
    nxt = report_date + dt.timedelta(days=1)
    return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)


# --- loading -----------------------------------------------------------------------

def warehouse_intake(spark: SparkSession, root: Source, output_root: str | None = None,
                     aliases: Mapping[str, str] = CODE_ALIASES) -> DataFrame:
    """Loads every table into clean, typed tables and sets aside the rows no report can use.

    Returns the rows of each table by outcome.  Reports read the loaded tables
    through ``LoadedWarehouse(spark, output_root)``; a rerun replaces the load.
    """
    counts = intake.Intake(spark, reports_root(spark, output_root)).load(open_warehouse(spark, root), aliases)
    return intake.load_summary(spark, counts)


# --- typed extracts and code maps -------------------------------------------------

def sales_extract(spark: SparkSession, root: Source, report_date: DateLike = None) -> DataFrame:
    """Typed sales rows from the first of the previous month through the report date."""
    wh = open_warehouse(spark, root)
    return extracts.sales_extract(wh.sales_details, resolve_report_date(wh, report_date))


def product_sales_extract(spark: SparkSession, root: Source,
                          report_date: DateLike = None) -> DataFrame:
    """Typed offer and OTC product lines from the first of the previous month
    through the report date."""
    wh = open_warehouse(spark, root)
    return extracts.product_sales_extract(wh.offer_otc_sale, resolve_report_date(wh, report_date))


def employee_master(spark: SparkSession, root: Source,
                    aliases: Mapping[str, str] = CODE_ALIASES) -> DataFrame:
    """One row per normalized employee code: first name and phone, latest phone."""
    return masters.employee_master(open_warehouse(spark, root).employeedata, aliases)


def username_employee_codes(spark: SparkSession, root: Source,
                            aliases: Mapping[str, str] = CODE_ALIASES) -> DataFrame:
    """Each distinct POS login with the employee code it bills for (NULL if none)."""
    sales = open_warehouse(spark, root).sales_details
    logins = sales.select("username").where(F.col("username").isNotNull()).distinct()
    return logins.select("username", employee_code_from_login(F.col("username"), aliases)
                         .alias("empcode"))


def report_calendar(spark: SparkSession, root: Source) -> DataFrame:
    """Period bounds of every bill date of the sales table taken as report date."""
    dates = open_warehouse(spark, root).sales_details.select("billdate").distinct()
    bounds = period_bounds_columns(F.col("billdate"))
    return dates.select("billdate", *[c.alias(n) for n, c in bounds.items()])


# --- store report ---------------------------------------------------------------

def store_daily_sales(spark: SparkSession, root: Source) -> DataFrame:
    """Daily sums of the ten store measures per store over the whole sales table."""
    wh = open_warehouse(spark, root)
    return daily_ops.store_daily_sales(extracts.sales_rows(wh.sales_details))


def store_daily_product_quantities(spark: SparkSession, root: Source,
                                   products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Daily whole quantities of the tracked products per store, one column each."""
    wh = open_warehouse(spark, root)
    return daily_ops.tracked_product_quantities(extracts.product_lines(wh.offer_otc_sale),
                                                products, truncate=True)


def unified_targets(spark: SparkSession, root: Source, report_date: DateLike = None) -> DataFrame:
    """Company and franchise targets per (date, store) from the first of the
    previous month to the end of the report date's month."""
    wh = open_warehouse(spark, root)
    b = period_bounds(resolve_report_date(wh, report_date))
    return targets.unified_targets(wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets,
                                   b.lmtd_start, b.month_end)


def store_target_run_rate(spark: SparkSession, root: Source, report_date: DateLike = None) -> DataFrame:
    """What each store must sell per remaining day to reach its month's sales
    target, beside what it has sold per day so far."""
    wh = open_warehouse(spark, root)
    b = period_bounds(resolve_report_date(wh, report_date))
    month = targets.unified_targets(wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets,
                                    b.mtd_start, b.month_end)
    sales = extracts.sales_in_ranges(wh.sales_details, [(b.mtd_start, b.report_date)])
    return targets.target_run_rate(month, daily_ops.store_daily_sales(sales), b)


def store_sales_forecast(spark: SparkSession, root: Source, report_date: DateLike = None) -> DataFrame:
    """Expected sales of every store for each remaining day of the month, beside the day's target."""
    wh = open_warehouse(spark, root)
    b = period_bounds(resolve_report_date(wh, report_date))
    ahead = targets.unified_targets(wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets,
                                    b.report_date, b.month_end)
    sales = extracts.sales_in_ranges(wh.sales_details, [forecast.learning_range(b.report_date)])
    return forecast.store_sales_forecast(daily_ops.store_daily_sales(sales), ahead, b)


def product_scorecard(spark: SparkSession, root: Source, report_date: DateLike = None) -> DataFrame:
    """Quantity sold and stores reached of every offer and OTC product: day, MTD, LMTD."""
    wh = open_warehouse(spark, root)
    return product_ops.product_scorecard(wh.offer_otc_sale, wh.product_master,
                                         period_bounds(resolve_report_date(wh, report_date)))


def store_day_facts(spark: SparkSession, root: Source,
                    products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Every store day with a target and sales: targets, sums and product quantities."""
    return store_report.store_day_facts(open_warehouse(spark, root), products)


def store_period_totals(spark: SparkSession, root: Source, report_date: DateLike = None,
                        products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """MTD and LMTD sums of targets, measures and products per store."""
    wh = open_warehouse(spark, root)
    d = resolve_report_date(wh, report_date)
    facts = store_report.report_day_facts(wh, period_bounds(d), products)
    return store_report.store_period_totals(facts, d, products)


def store_daily_kpis(spark: SparkSession, root: Source) -> DataFrame:
    """The nine store KPIs of every store day with a target and sales."""
    return store_report.store_daily_kpis(store_report.store_day_facts(open_warehouse(spark, root)))


def daily_store_scorecard(spark: SparkSession, root: Source, report_date: DateLike = None,
                          products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """The 87-column store scorecard of the report date."""
    wh = open_warehouse(spark, root)
    return store_report.daily_store_scorecard(wh, resolve_report_date(wh, report_date), products)


def store_month_totals(spark: SparkSession, root: Source,
                       products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Whole-month sums per store with target achievement."""
    facts = store_report.store_day_facts(open_warehouse(spark, root), products)
    return store_report.store_month_totals(facts, products)


def area_manager_scorecard(spark: SparkSession, root: Source,
                           report_date: DateLike = None) -> DataFrame:
    """MTD and LMTD sales, targets, achievement and growth per area manager."""
    wh = open_warehouse(spark, root)
    d = resolve_report_date(wh, report_date)
    facts = store_report.report_day_facts(wh, period_bounds(d))
    totals = store_report.store_period_totals(facts, d)
    return manager_report.area_manager_scorecard(totals, wh.store_master, d)


def store_achievement_ranking(spark: SparkSession, root: Source, report_date: DateLike = None,
                              top: int = 5) -> DataFrame:
    """The top stores of each area manager by MTD target achievement."""
    return manager_report.store_achievement_ranking(
        _store_scorecard(spark, root, report_date), top)


# --- employee report ------------------------------------------------------------

def _employee_daily(wh: Warehouse, aliases: Mapping[str, str], store_cutoff: int) -> DataFrame:
    return daily_ops.employee_daily_sales(extracts.sales_rows(wh.sales_details), aliases,
                                          store_cutoff)


def employee_daily_sales(spark: SparkSession, root: Source,
                         aliases: Mapping[str, str] = CODE_ALIASES,
                         store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Daily sums of the eight employee measures per company store and employee."""
    return _employee_daily(open_warehouse(spark, root), aliases, store_cutoff)


def employee_period_totals(spark: SparkSession, root: Source, report_date: DateLike = None,
                           aliases: Mapping[str, str] = CODE_ALIASES,
                           store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """MTD and LMTD sums of the employee measures per employee across stores."""
    wh = open_warehouse(spark, root)
    d = resolve_report_date(wh, report_date)
    typed = extracts.sales_in_ranges(wh.sales_details, extracts.report_ranges(period_bounds(d)))
    daily = daily_ops.employee_daily_sales(typed, aliases, store_cutoff)
    return employee_report.employee_period_totals(daily, d)


def employee_daily_kpis(spark: SparkSession, root: Source,
                        aliases: Mapping[str, str] = CODE_ALIASES,
                        store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Average bill value, selling price and basket size of every employee day."""
    return employee_report.employee_daily_kpis(
        _employee_daily(open_warehouse(spark, root), aliases, store_cutoff))


def daily_employee_scorecard(spark: SparkSession, root: Source, report_date: DateLike = None,
                             aliases: Mapping[str, str] = CODE_ALIASES,
                             store_cutoff: int = STORE_CUTOFF, publish: bool = True,
                             output_root: str | None = None) -> DataFrame:
    """The 40-column employee scorecard of the report date.

    With ``publish`` it is written as the employee scorecard of that date,
    replacing any earlier one, and the published rows are returned.
    """
    wh = open_warehouse(spark, root)
    d = resolve_report_date(wh, report_date)
    scorecard = employee_report.daily_employee_scorecard(wh, d, aliases, store_cutoff)
    if not publish:
        return scorecard
    snapshots = SnapshotStore(spark, reports_root(spark, output_root))
    return snapshots.publish("employee_scorecard", scorecard, d)


def employee_month_totals(spark: SparkSession, root: Source,
                          aliases: Mapping[str, str] = CODE_ALIASES,
                          store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Whole-month sums per employee across company stores, with KPIs."""
    return employee_report.employee_month_totals(
        _employee_daily(open_warehouse(spark, root), aliases, store_cutoff))


# --- presentation -----------------------------------------------------------------

def _store_scorecard(spark: SparkSession, root: Source, report_date: DateLike,
                     products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    wh = open_warehouse(spark, root)
    return store_report.daily_store_scorecard(wh, resolve_report_date(wh, report_date), products)


def _employee_scorecard(spark: SparkSession, root: Source, report_date: DateLike,
                        aliases: Mapping[str, str] = CODE_ALIASES,
                        store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    wh = open_warehouse(spark, root)
    return employee_report.daily_employee_scorecard(
        wh, resolve_report_date(wh, report_date), aliases, store_cutoff)


def store_scorecard_display(spark: SparkSession, root: Source,
                            report_date: DateLike = None) -> DataFrame:
    """Display text of the store scorecard: long date, money with separators."""
    return cards.store_scorecard_display(_store_scorecard(spark, root, report_date))


def employee_scorecard_display(spark: SparkSession, root: Source,
                               report_date: DateLike = None) -> DataFrame:
    """Display text of the employee scorecard: money and whole-number ratios."""
    return cards.employee_scorecard_display(_employee_scorecard(spark, root, report_date))


def store_card_keys(spark: SparkSession, root: Source, report_date: DateLike = None) -> DataFrame:
    """The file key of each store card and the scorecard row it is drawn from."""
    return cards.store_card_keys(_store_scorecard(spark, root, report_date))


def employee_card_keys(spark: SparkSession, root: Source,
                       report_date: DateLike = None) -> DataFrame:
    """The file key of each employee card and the scorecard row it is drawn from."""
    return cards.employee_card_keys(_employee_scorecard(spark, root, report_date))


def store_scorecard_lines(spark: SparkSession, root: Source,
                          report_date: DateLike = None) -> DataFrame:
    """The store scorecard as the 26 ordered lines of a store card."""
    return cards.store_scorecard_lines(_store_scorecard(spark, root, report_date))


def employee_scorecard_lines(spark: SparkSession, root: Source,
                             report_date: DateLike = None) -> DataFrame:
    """The employee scorecard as the 10 ordered lines of an employee card."""
    return cards.employee_scorecard_lines(_employee_scorecard(spark, root, report_date))


def store_report_cards(spark: SparkSession, root: Source, report_date: DateLike = None,
                       products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """One HTML report card per store card key, tracked products named as sold
    in the report's periods."""
    wh = open_warehouse(spark, root)
    d = resolve_report_date(wh, report_date)
    lines = extracts.product_lines_in_ranges(wh.offer_otc_sale,
                                             extracts.report_ranges(period_bounds(d)))
    labels = cards.tracked_product_labels(lines, products)
    return cards.store_report_cards(store_report.daily_store_scorecard(wh, d, products),
                                    products, labels)


def employee_report_cards(spark: SparkSession, root: Source,
                          report_date: DateLike = None) -> DataFrame:
    """One HTML report card per employee code."""
    return cards.employee_report_cards(_employee_scorecard(spark, root, report_date))


# --- delivery ---------------------------------------------------------------------

def recipient_directory(spark: SparkSession, root: Source, fallback_phone: str | None = None,
                        aliases: Mapping[str, str] = CODE_ALIASES) -> DataFrame:
    """One messaging phone per store branch name and per employee code."""
    wh = open_warehouse(spark, root)
    return delivery.recipient_directory(
        wh.store_master, masters.employee_master(wh.employeedata, aliases), fallback_phone)


def undelivered_cards(spark: SparkSession, root: Source, report_date: DateLike = None,
                      fallback_phone: str | None = None) -> DataFrame:
    """Report cards of the date that reach nobody, each with the reason."""
    wh = open_warehouse(spark, root)
    params = ReportParams(resolve_report_date(wh, report_date), fallback_phone=fallback_phone)
    store_sc, employee_sc = daily_run.both_scorecards(wh, params)
    return delivery.undelivered_cards(recipient_directory(spark, wh, fallback_phone),
                                      cards.store_card_keys(store_sc), cards.employee_card_keys(employee_sc))


def delivery_outbox(spark: SparkSession, root: Source, report_date: DateLike = None,
                    campaign: str = DEFAULT_CAMPAIGN, base_url: str = DEFAULT_BASE_URL,
                    ext: str = DEFAULT_EXT, fallback_phone: str | None = None,
                    publish: bool = True, output_root: str | None = None) -> DataFrame:
    """One message per recipient of the report date, with its JSON payload.

    With ``publish`` it is written as the outbox of that date, replacing any
    earlier one, and the published rows are returned.
    """
    wh = open_warehouse(spark, root)
    d = resolve_report_date(wh, report_date)
    params = ReportParams(d, campaign=campaign, base_url=base_url, ext=ext,
                          fallback_phone=fallback_phone)
    store_sc, employee_sc = daily_run.both_scorecards(wh, params)
    outbox = daily_run.outbox_for(wh, store_sc, employee_sc, params)
    if not publish:
        return outbox
    snapshots = SnapshotStore(spark, reports_root(spark, output_root))
    return snapshots.publish("outbox", outbox, d)


def send_card_messages(spark: SparkSession, root: Source, report_date: DateLike = None,
                       campaign: str = DEFAULT_CAMPAIGN, base_url: str = DEFAULT_BASE_URL,
                       ext: str = DEFAULT_EXT, fallback_phone: str | None = None,
                       output_root: str | None = None) -> DataFrame:
    """Messages of the report date's cards that are new or changed since they were last sent.

    They are added to the record of sent messages, so the next run leaves them out.
    """
    wh = open_warehouse(spark, root)
    params = ReportParams(resolve_report_date(wh, report_date), campaign=campaign, base_url=base_url, ext=ext,
                          fallback_phone=fallback_phone)
    return messages.send_card_messages(wh, params, SnapshotStore(spark, reports_root(spark, output_root)))


def daily_report_run(spark: SparkSession, root: Source, report_date: DateLike = None,
                     output_root: str | None = None, campaign: str = DEFAULT_CAMPAIGN,
                     base_url: str = DEFAULT_BASE_URL, ext: str = DEFAULT_EXT,
                     fallback_phone: str | None = None) -> DataFrame:
    """Writes both scorecards, their cards and the outbox of the report date.

    Returns (kind, rows) for each of the five outputs.
    """
    wh = open_warehouse(spark, root)
    params = ReportParams(resolve_report_date(wh, report_date), campaign=campaign,
                          base_url=base_url, ext=ext, fallback_phone=fallback_phone)
    return daily_run.run_daily_report(spark, wh, params, reports_root(spark, output_root))


def superseded_report_runs(spark: SparkSession, root: Source, report_date: DateLike = None,
                           output_root: str | None = None) -> DataFrame:
    """Published report versions of the date that a later run replaced, and where
    they lie, so that an operator can prune them. Removes nothing."""
    wanted = resolve_report_date(open_warehouse(spark, root), report_date)
    return SnapshotStore(spark, reports_root(spark, output_root)).superseded(daily_run.KINDS, wanted)


def prunable_files(spark: SparkSession, root: str) -> DataFrame:
    """Files below the report store ``root`` that no current output and no stream needs.

    Removes nothing."""
    return pruning.prunable_files(spark, root)


# --- audits -----------------------------------------------------------------------

def sales_input_audit(spark: SparkSession, root: Source,
                      aliases: Mapping[str, str] = CODE_ALIASES) -> DataFrame:
    """Per bill date, counts of sales rows the reports drop or repair."""
    return audits.sales_input_audit(open_warehouse(spark, root).sales_details, aliases)


def product_input_audit(spark: SparkSession, root: Source) -> DataFrame:
    """Per store, counts of product lines the reports drop or repair."""
    return audits.product_input_audit(open_warehouse(spark, root).offer_otc_sale)


def duplicate_target_days(spark: SparkSession, root: Source) -> DataFrame:
    """Store days with two or more rows in a target table."""
    wh = open_warehouse(spark, root)
    return audits.duplicate_target_days({
        "target_till_dec": wh.target_till_dec, "offer_otc_target": wh.offer_otc_target,
        "fofo_targets": wh.fofo_targets})


def employee_master_conflicts(spark: SparkSession, root: Source,
                              aliases: Mapping[str, str] = CODE_ALIASES) -> DataFrame:
    """Employee codes listed more than once in the employee master."""
    return audits.employee_master_conflicts(open_warehouse(spark, root).employeedata, aliases)


def stores_missing_from_master(spark: SparkSession, root: Source) -> DataFrame:
    """Store codes that sell or have targets but no store master row."""
    wh = open_warehouse(spark, root)
    return audits.stores_missing_from_master(
        wh.sales_details, [wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets],
        wh.store_master)


def employees_missing_from_master(spark: SparkSession, root: Source,
                                  aliases: Mapping[str, str] = CODE_ALIASES,
                                  store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Employee codes billing in company stores that the employee master lacks."""
    wh = open_warehouse(spark, root)
    return audits.employees_missing_from_master(
        wh.sales_details, masters.employee_master(wh.employeedata, aliases), aliases, store_cutoff)


def product_name_variants(spark: SparkSession, root: Source,
                          products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Product codes sold under more than one name spelling."""
    return audits.product_name_variants(open_warehouse(spark, root).offer_otc_sale, products)


def unmatched_store_days(spark: SparkSession, root: Source) -> DataFrame:
    """Store days with a target but no sales, or sales but no target."""
    wh = open_warehouse(spark, root)
    t = targets.unified_targets(wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets)
    return audits.unmatched_store_days(
        t, daily_ops.store_daily_sales(extracts.sales_rows(wh.sales_details)))


def sales_reconciliation(spark: SparkSession, root: Source, report_date: DateLike = None,
                         aliases: Mapping[str, str] = CODE_ALIASES, store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """How much of each period's sales reaches the two scorecards, and why the rest doesn't."""
    wh = open_warehouse(spark, root)
    return reconciliation.sales_reconciliation(wh, ReportParams(
        resolve_report_date(wh, report_date), aliases=dict(aliases), store_cutoff=store_cutoff))


def login_alias_suggestions(spark: SparkSession, root: Source, aliases: Mapping[str, str] = CODE_ALIASES,
                            store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Employees whose code is one edit away from a login code that matches nobody."""
    wh = open_warehouse(spark, root)
    return alias_ops.login_alias_suggestions(
        wh.sales_details, masters.employee_master(wh.employeedata, aliases), aliases, store_cutoff)


def balanced_table_slices(spark: SparkSession, root: Source, slices: int = 8) -> DataFrame:
    """Every table cut into slices of about equal size, for reading them side by side."""
    wh = open_warehouse(spark, root)
    rows = [(name, i, s.column, *(None if x is None else str(x) for x in (s.lower, s.upper)), s.rows)
            for name in TABLES for i, s in enumerate(balanced_slices(wh.table(name), slices), 1)]
    return spark.createDataFrame(
        rows, "source string, slice bigint, column_name string, lower string, upper string, rows bigint")


# --- history ----------------------------------------------------------------------

def late_sales_restatement(spark: SparkSession, root: Source,
                           as_of: dt.datetime | str | None = None,
                           report_date: DateLike = None) -> DataFrame:
    """Per store day, sales loaded after ``as_of`` for bills dated before it.

    ``as_of`` defaults to the end of the report date, when its report ran.
    """
    wh = open_warehouse(spark, root)
    t = as_utc_timestamp(as_of) if as_of is not None else default_as_of(
        resolve_report_date(wh, report_date))
    return history.late_sales_restatement(wh.sales_details, t)


def employee_scorecard_as_of(spark: SparkSession, root: Source, report_date: DateLike = None,
                             as_of: dt.datetime | str | None = None,
                             aliases: Mapping[str, str] = CODE_ALIASES,
                             store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """The employee scorecard as it stood at load time ``as_of`` (default: the
    end of the report date)."""
    wh = open_warehouse(spark, root)
    d = resolve_report_date(wh, report_date)
    t = as_utc_timestamp(as_of) if as_of is not None else default_as_of(d)
    return history.employee_scorecard_as_of(wh, d, t, aliases, store_cutoff)


def store_card_corrections(spark: SparkSession, root: Source, start: DateLike = None, end: DateLike = None,
                           send_time: dt.time | str = SEND_TIME,
                           products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """Store cards of the report dates from ``start`` to ``end`` that late sales changed.

    Cards of a date are sent on the next day at ``send_time`` (UTC).  By default
    the range is the report date's month up to the report date.
    """
    wh = open_warehouse(spark, root)
    last = as_date(end) if end is not None else resolve_report_date(wh, None)
    first = as_date(start) if start is not None else last.replace(day=1)
    at = dt.time.fromisoformat(send_time) if isinstance(send_time, str) else send_time
    return corrections.store_card_corrections(wh, first, last, at, products)


def employee_scorecard_backfill(spark: SparkSession, root: Source, start: DateLike = None,
                                end: DateLike = None, aliases: Mapping[str, str] = CODE_ALIASES,
                                store_cutoff: int = STORE_CUTOFF, publish: bool = True,
                                output_root: str | None = None) -> DataFrame:
    """Employee scorecards of every report date from ``start`` to ``end``.

    By default the range is the report date's month up to the report date.
    With ``publish`` each date's rows are written as the employee scorecard
    of that date, replacing earlier ones (a date without rows is published
    empty).
    """
    wh = open_warehouse(spark, root)
    last = as_date(end) if end is not None else resolve_report_date(wh, None)
    first = as_date(start) if start is not None else last.replace(day=1)
    scorecards = history.employee_scorecard_backfill(wh, first, last, aliases, store_cutoff)
    if not publish:
        return scorecards
    return _publish_dates(spark, output_root, "employee_scorecard", scorecards, first, last)


def store_scorecard_backfill(spark: SparkSession, root: Source, start: DateLike = None,
                             end: DateLike = None, products: Sequence[int] = TRACKED_PRODUCTS,
                             publish: bool = True, output_root: str | None = None) -> DataFrame:
    """Store scorecards of every report date from ``start`` to ``end``.

    By default the range is the report date's month up to the report date.
    With ``publish`` each date's rows are written as the store scorecard of
    that date, replacing earlier ones (a date without rows is published
    empty).
    """
    wh = open_warehouse(spark, root)
    last = as_date(end) if end is not None else resolve_report_date(wh, None)
    first = as_date(start) if start is not None else last.replace(day=1)
    scorecards = history.store_scorecard_backfill(wh, first, last, products)
    if not publish:
        return scorecards
    return _publish_dates(spark, output_root, "store_scorecard", scorecards, first, last)


def _publish_dates(spark: SparkSession, output_root: str | None, kind: str, df: DataFrame,
                   first: dt.date, last: dt.date) -> DataFrame:
    """Publishes ``df`` as ``kind`` for every date from ``first`` to ``last``."""
    snapshots = SnapshotStore(spark, reports_root(spark, output_root))
    run_id = new_run_id()
    counts = snapshots.write(kind, df, run_id, date_col="date")
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    snapshots.commit(kind, run_id, days, df.schema, counts)
    return snapshots.read_run(kind, run_id, None, df.schema).drop("report_date")


def incremental_daily_totals(spark: SparkSession, root: Source, load_times: Sequence[dt.datetime | str] | None = None,
                             output_root: str | None = None, aliases: Mapping[str, str] = CODE_ALIASES,
                             store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Store and employee daily totals built load by load; returns what each load changed.

    A load is cut at each of ``load_times`` (rising, UTC; by default when the cards of
    the day before and of the report date are sent), and a last one takes the rest.  Totals
    already in ``output_root`` are continued; without it they start anew in the shared folder.
    """
    wh = open_warehouse(spark, root)
    if load_times is None:
        d = resolve_report_date(wh, None)
        load_times = [dt.datetime.combine(d + dt.timedelta(days=i), SEND_TIME) for i in (0, 1)]
    kept = daily_totals.DailyTotals(spark, output_root or f"{shared_dir(spark)}/storepulse/daily_totals-{new_run_id()}",
                                    aliases, store_cutoff)
    for until in (*map(as_utc_timestamp, load_times), None):
        kept.load(wh.sales_details, until)
    return kept.log()


# --- streams ----------------------------------------------------------------------

def store_daily_sales_stream(spark: SparkSession, root: str, stream_root: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Store daily totals kept current from the sales table read as a stream.

    ``files_per_batch`` bounds each micro-batch, so a large backlog of sales
    files is taken in steps rather than in one batch.
    """
    return live.store_daily_sales_stream(spark, root, stream_root, files_per_batch)


def employee_daily_sales_stream(spark: SparkSession, root: str, stream_root: str | None = None,
                                files_per_batch: int | None = None,
                                aliases: Mapping[str, str] = CODE_ALIASES,
                                store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Employee daily totals kept current from the sales table read as a stream."""
    return live.employee_daily_sales_stream(spark, root, aliases, store_cutoff, base=stream_root,
                                            files_per_batch=files_per_batch)


def live_employee_scorecard(spark: SparkSession, root: str, report_date: DateLike = None,
                            stream_root: str | None = None, output_root: str | None = None,
                            files_per_batch: int | None = None,
                            aliases: Mapping[str, str] = CODE_ALIASES,
                            store_cutoff: int = STORE_CUTOFF) -> DataFrame:
    """The employee scorecard of the report date kept current from the sales stream."""
    d = resolve_report_date(open_warehouse(spark, root), report_date)
    return live.live_employee_scorecard(spark, root, d, aliases, store_cutoff, base=stream_root,
                                        output_root=reports_root(spark, output_root),
                                        files_per_batch=files_per_batch)
