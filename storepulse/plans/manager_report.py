"""Area-manager views of the store report.

Every store card names the store's area manager; these roll the store
results up to the manager.  Both start from per-store results, so each
manager's group holds one row per store, never per sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from storepulse.functions.numbers import ratio


def area_manager_scorecard(period_totals: DataFrame, store_master: DataFrame,
                           report_date: dt.date) -> DataFrame:
    """MTD and LMTD sales and targets per area manager, with achievement and growth.

    ``period_totals`` are the store period totals of ``report_date`` (one
    row per store and period).  Stores missing from the master, or without a
    manager, roll up under a NULL manager.
    """
    managers = store_master.select(F.col("storecode").alias("store"), "asms")
    named = period_totals.join(managers, "store", "left")
    zero = F.lit(0).cast("long")

    def total(col: str, period: str):
        return F.coalesce(F.sum(F.when(F.col("period") == period, F.col(col))), zero).cast("long")

    sums = named.groupBy("asms").agg(
        F.count_distinct("store").cast("long").alias("stores"),
        total("daytargetmultiplier", "mtd").alias("daytargetmultiplier_mtd"),
        total("amount", "mtd").alias("amount_mtd"),
        total("daytargetmultiplier", "lmtd").alias("daytargetmultiplier_lmtd"),
        total("amount", "lmtd").alias("amount_lmtd"))
    return sums.select(
        F.lit(report_date).cast("date").alias("date"), "asms", "stores",
        "daytargetmultiplier_mtd", "amount_mtd",
        ratio("amount_mtd", "daytargetmultiplier_mtd", 2, percent=True).alias("achievement_mtd"),
        "daytargetmultiplier_lmtd", "amount_lmtd",
        ratio("amount_lmtd", "daytargetmultiplier_lmtd", 2, percent=True).alias("achievement_lmtd"),
        ratio(F.col("amount_mtd") - F.col("amount_lmtd"), F.col("amount_lmtd"), 2, percent=True)
        .alias("growth_over_lmtd"))


def store_achievement_ranking(scorecard: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` stores of each area manager by MTD target achievement.

    Stores are ranked on the store scorecard of a date: highest achievement
    first (stores whose target is 0 last), then higher MTD sales, then lower
    store code; ``rank`` starts at 1.
    """
    order = Window.partitionBy("asms").orderBy(
        F.col("achievement_mtd").desc_nulls_last(), F.col("amount_mtd").desc(), F.col("store"))
    ranked = scorecard.select(
        "date", "asms", F.row_number().over(order).alias("rank"), "store", "branch",
        "achievement_mtd", "amount_mtd", "daytargetmultiplier_mtd")
    return ranked.where(F.col("rank") <= F.lit(top))
