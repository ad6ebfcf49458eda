"""Accounts for all sales of a report date's periods: what reaches each scorecard, and why the rest doesn't."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storepulse.config import ReportParams
from storepulse.functions.dates import period_bounds
from storepulse.functions.numbers import whole
from storepulse.functions.sqltext import between_sql
from storepulse.functions.text import employee_code_from_login
from storepulse.operators.extracts import date_ranges, report_ranges
from storepulse.operators.targets import unified_targets
from storepulse.plans.daily_run import both_scorecards
from storepulse.schemas import STORE_MEASURES
from storepulse.session import shared_dir
from storepulse.sources.warehouse import Warehouse


def sales_reconciliation(wh: Warehouse, params: ReportParams) -> DataFrame:
    """Rows and sales per report, period and outcome; an outcome is the first reason that applies.

    Both reports account for the same total in each period.
    """
    bounds = period_bounds(params.report_date)
    rows = wh.sales_details.where(date_ranges(F.col("billdate"), report_ranges(bounds)))
    shared_dir(wh.spark)
    # One scan feeds both scorecards and the account of what they leave out.
    sums = rows.groupBy("billdate", F.col("alternatestorecode").alias("store"), "username").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(whole(m)).alias(m) for m in STORE_MEASURES]).checkpoint()
    store_card, employee_card = both_scorecards(wh, params, sums.where("store IS NOT NULL"))
    employee_card = employee_card.select("store", "empcode").checkpoint()

    def listed(df: DataFrame, name: str, *keys: str) -> DataFrame:
        return df.select(*keys).distinct().withColumn(name, F.lit(True))

    targets = unified_targets(wh.target_till_dec, wh.offer_otc_target, wh.fofo_targets, bounds.lmtd_start,
                              bounds.report_date).withColumnRenamed("date", "billdate")
    facts = (sums.select("billdate", "store", "rows", "amount",
                         employee_code_from_login(F.col("username"), params.aliases).alias("empcode"))
             .groupBy("billdate", "store", "empcode").agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
             .join(listed(targets, "has_target", "billdate", "store"), ["billdate", "store"], "left")
             .join(listed(store_card, "store_listed", "store"), "store", "left")
             .join(listed(employee_card, "day_listed", "store", "empcode"), ["store", "empcode"], "left")
             .join(listed(employee_card, "employee_listed", "empcode"), "empcode", "left"))
    periods = ", ".join(f"if({between_sql('billdate', *dates)}, '{p}', NULL)" for p, dates in bounds.periods().items())
    by_period = facts.withColumn("period", F.explode(F.expr(f"array_compact(array({periods}))")))
    store_outcome = """CASE WHEN store IS NULL THEN 'missing_store' WHEN has_target IS NULL THEN 'no_target'
        WHEN store_listed IS NULL THEN 'no_row' ELSE 'reported' END"""
    employee_outcome = f"""CASE WHEN store IS NULL THEN 'missing_store'
        WHEN store >= {int(params.store_cutoff)} THEN 'outside_cutoff' WHEN empcode IS NULL THEN 'unusable_code'
        WHEN if(period = 'day', day_listed, employee_listed) IS NULL THEN 'no_row' ELSE 'reported' END"""
    outcomes = F.expr(f"inline(array(struct('store' AS report, {store_outcome} AS outcome), "
                      f"struct('employee' AS report, {employee_outcome} AS outcome)))")
    return by_period.select("period", "rows", "amount", outcomes).groupBy("report", "period", "outcome").agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
