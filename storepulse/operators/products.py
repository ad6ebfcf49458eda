"""How offer and OTC products sell, over all products rather than the tracked ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storepulse.functions.dates import PeriodBounds, in_period
from storepulse.operators.extracts import product_lines_in_ranges, report_ranges

# Period name to the ending of its columns.
_ENDINGS = {"day": "", "mtd": "_mtd", "lmtd": "_lmtd"}


def product_scorecard(products: DataFrame, product_master: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Quantity and stores reached per product on the report date, MTD and LMTD.

    Products are told apart by code alone; their names come from the master.
    Lines are summed per product and store first, so that counting stores
    needs no second pass and a best-seller costs one row per store.
    """
    lines = product_lines_in_ranges(products, report_ranges(bounds))
    exact = F.col("quantity").cast("decimal(20,6)")
    per_store = lines.groupBy("productcode", "store").agg(
        *[F.sum(F.when(in_period(F.col("billdate"), bounds, p), exact)).alias(f"sum{end}")
          for p, end in _ENDINGS.items()])
    totals = per_store.groupBy("productcode").agg(
        *[F.coalesce(F.sum(f"sum{end}"), F.lit(0)).cast("bigint").alias(f"quantity{end}") for end in _ENDINGS.values()],
        *[F.count(f"sum{end}").alias(f"stores{end}") for end in _ENDINGS.values()])
    return totals.join(product_master.select("productcode", "productname"), "productcode", "left").select(
        "productcode", "productname", *[f"{name}{end}" for name in ("quantity", "stores") for end in _ENDINGS.values()])
