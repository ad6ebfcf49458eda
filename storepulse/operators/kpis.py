"""Scorecard KPIs, each computed from one period's sums, never from daily ratios."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from storepulse.functions.numbers import ratio

# Store KPIs in scorecard order.
STORE_KPIS: tuple[str, ...] = (
    "aov", "achievement", "sales_delta", "asp", "basket_size",
    "new_cust_contri", "offer_contri", "otc_contri", "generic_contri",
)

# Employee KPIs in scorecard order.
EMPLOYEE_KPIS: tuple[str, ...] = ("aov", "asp", "basket_size")


def store_kpis(suffix: str = "", truncate_aov: bool = False) -> list[Column]:
    """The nine store KPIs from the sums named with ``suffix``.

    ``truncate_aov`` truncates the average bill value toward zero (the day
    value of the store card); otherwise it is rounded half to even.
    """
    s = suffix
    amount = "amount" + s
    return [
        ratio(amount, "billnumber" + s, None if truncate_aov else 0).alias("aov" + s),
        ratio(amount, "daytargetmultiplier" + s, 2, percent=True).alias("achievement" + s),
        F.expr(f"CAST(`daytargetmultiplier{s}` - `{amount}` AS BIGINT)").alias("sales_delta" + s),
        ratio(amount, "quantity" + s, 2).alias("asp" + s),
        ratio("quantity" + s, "billnumber" + s, 2).alias("basket_size" + s),
        ratio("newcustsale" + s, amount, 2, percent=True).alias("new_cust_contri" + s),
        ratio("offersale" + s, amount, 2, percent=True).alias("offer_contri" + s),
        ratio("otcsale" + s, amount, 2, percent=True).alias("otc_contri" + s),
        ratio("gensale" + s, amount, 2, percent=True).alias("generic_contri" + s),
    ]


def employee_kpis(suffix: str = "") -> list[Column]:
    """Average bill value (whole), selling price and basket size (2 places)."""
    s = suffix
    return [
        ratio("amount" + s, "billnumber" + s, 0).alias("aov" + s),
        ratio("amount" + s, "quantity" + s, 2).alias("asp" + s),
        ratio("quantity" + s, "billnumber" + s, 2).alias("basket_size" + s),
    ]
