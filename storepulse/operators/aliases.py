"""Suggests the employee behind login codes that match nobody in the employee master.

Two texts one edit apart become equal when each loses at most one character, so
codes and employees meet in a join on what is left of them, never pair by pair.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from storepulse.functions.numbers import whole
from storepulse.functions.text import code_text, number_from_code
from storepulse.operators.cleaning import keep_stores_below
from storepulse.session import shared_dir

#: Digits of the largest employee code and one more; longer login codes are near nobody.
LONGEST = 20


def _shortened(text: str) -> str:
    """SQL for a text and what remains of it without each one of its characters."""
    return (f"explode(array_distinct(concat(array({text}), transform(sequence(1, length({text})), "
            f"i -> concat(left({text}, i - 1), substr({text}, i + 1))))))")


def login_alias_suggestions(sales: DataFrame, employees: DataFrame, aliases: Mapping[str, str],
                            store_cutoff: int) -> DataFrame:
    """One row per unmatched login code and employee code one edit apart.

    An edit inserts, deletes or replaces a character or swaps two neighbours.
    ``employees`` is the employee master, one row per code.  Beside each pair
    stand the code's sales and how many of its stores the employee also sells in.
    """
    code = code_text(F.substring_index("username", "_", 1), aliases)
    rows = keep_stores_below(sales, store_cutoff, "alternatestorecode").select(
        code.alias("code"), F.col("alternatestorecode").alias("store"), whole("amount").alias("amount"))
    shared_dir(sales.sparkSession)
    # One scan; what follows works on one row per code and store.
    sums = rows.where("code <> ''").groupBy("code", "store").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")).withColumn(
        "empcode", number_from_code(F.col("code"))).checkpoint()
    known = employees.select("empcode", "empname")
    # Company stores are few, so their codes fit an array.
    sells_in = sums.where("empcode IS NOT NULL").groupBy("empcode").agg(F.collect_set("store").alias("sells_in"))
    unmatched = sums.join(known, "empcode", "left_anti").groupBy("code").agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount"), F.collect_set("store").alias("in"))
    left = unmatched.where(F.length("code") <= LONGEST).select("code", F.expr(_shortened("code")).alias("key"))
    right = known.select("empcode", F.col("empcode").cast("string").alias("digits")).select(
        "empcode", "digits", F.expr(_shortened("digits")).alias("key"))
    swapped = ("length(code) > 1 AND exists(sequence(1, greatest(length(code) - 1, 1)), i -> digits = concat("
               "left(code, i - 1), substr(code, i + 1, 1), substr(code, i, 1), substr(code, i + 2)))")
    pairs = left.join(right, "key").where(f"levenshtein(code, digits) = 1 OR ({swapped})").select(
        "code", "empcode").distinct()
    return pairs.join(unmatched, "code").join(known, "empcode").join(sells_in, "empcode", "left").select(
        "code", "empcode", "empname", "rows", "amount", F.size("in").cast("long").alias("stores"),
        F.coalesce(F.size(F.array_intersect("in", "sells_in")), F.lit(0)).cast("long").alias("shared_stores"))
