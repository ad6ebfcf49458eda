"""The whole daily run: both scorecards, their cards and the delivery outbox.

The sales rows of the report's periods are scanned once and summed by
(bill date, store, login); that small table is written with the run and
feeds both scorecards.  The scorecards are written next, and cards, card
keys and the outbox are derived from the written scorecards, which cuts
their lineage and avoids computing anything twice.  All five outputs
are written under one run id and published by one marker at the end, so a run
that stops midway leaves the previously published outputs in place and a
rerun publishes one clean set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storepulse.config import ReportParams
from storepulse.operators import cards, delivery
from storepulse.operators.masters import employee_master
from storepulse.functions.dates import period_bounds
from storepulse.operators.daily import employee_rows, login_daily_sales
from storepulse.operators.extracts import (
    product_lines_in_ranges, report_ranges, sales_in_ranges,
)
from storepulse.plans.employee_report import employee_scorecard
from storepulse.plans.store_report import report_day_facts, store_scorecard
from storepulse.session import shared_dir
from storepulse.sources.snapshots import SnapshotStore, new_run_id
from storepulse.sources.warehouse import Warehouse

# Output kinds of a daily run, in the order they are reported.
KINDS = ("store_scorecard", "employee_scorecard", "store_cards", "employee_cards", "outbox")


def outbox_for(wh: Warehouse, store_scorecard: DataFrame, employee_scorecard: DataFrame,
               params: ReportParams) -> DataFrame:
    """The delivery outbox of a date from its two scorecards."""
    directory = delivery.recipient_directory(
        wh.store_master, employee_master(wh.employeedata, params.aliases), params.fallback_phone)
    return delivery.delivery_outbox(directory, cards.store_card_keys(store_scorecard),
                                    cards.employee_card_keys(employee_scorecard),
                                    params.campaign, params.base_url, params.ext)


def both_scorecards(wh: Warehouse, params: ReportParams,
                    logins: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The store and employee scorecards of a date from one scan of the sales rows.

    Both are derived from the sums per (bill date, store, login) -- given as
    ``logins``, or computed once and checkpointed in the shared folder.
    """
    bounds = period_bounds(params.report_date)
    if logins is None:
        typed = sales_in_ranges(wh.sales_details, report_ranges(bounds))
        shared_dir(wh.spark)
        logins = login_daily_sales(typed).checkpoint()
    facts = report_day_facts(wh, bounds, params.products, sales=logins)
    store_sc = store_scorecard(facts, wh.store_master, params.report_date, params.products)
    emp_rows = employee_rows(logins, params.aliases, params.store_cutoff)
    emp_sc = employee_scorecard(emp_rows, wh.employeedata, wh.store_master, params.report_date,
                                params.aliases)
    return store_sc, emp_sc


def run_daily_report(spark: SparkSession, wh: Warehouse, params: ReportParams,
                     output_root: str, run_id: str | None = None) -> DataFrame:
    """Writes and publishes the five outputs of ``params.report_date``.

    Returns one row per kind with the number of rows written.
    """
    d: dt.date = params.report_date
    run_id = run_id or new_run_id()
    store = SnapshotStore(spark, output_root)
    written: dict[str, tuple[T.StructType, dict]] = {}

    def write(kind: str, df: DataFrame) -> DataFrame:
        counts = store.write(kind, df, run_id, report_date=d)
        written[kind] = (df.schema, counts)
        return store.read_run(kind, run_id, d, df.schema)

    typed = sales_in_ranges(wh.sales_details, report_ranges(period_bounds(d)))
    logins = write("sales_by_login", login_daily_sales(typed))
    store_plan, employee_plan = both_scorecards(wh, params, logins)
    store_sc = write("store_scorecard", store_plan)
    emp_sc = write("employee_scorecard", employee_plan)
    lines = product_lines_in_ranges(wh.offer_otc_sale, report_ranges(period_bounds(d)))
    labels = cards.tracked_product_labels(lines, params.products)
    write("store_cards", cards.store_report_cards(store_sc, params.products, labels))
    write("employee_cards", cards.employee_report_cards(emp_sc))
    write("outbox", outbox_for(wh, store_sc, emp_sc, params))
    store.commit_together(run_id, d, {kind: written[kind] for kind in KINDS})
    rows = [(kind, int(written[kind][1].get(d, 0))) for kind in KINDS]
    return spark.createDataFrame(rows, "kind string, rows bigint")
