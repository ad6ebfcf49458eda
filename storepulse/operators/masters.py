"""The employee and store masters as the reports use them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from storepulse.functions.text import normalized_code, phone_text


def employee_master(employeedata: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """One row per normalized employee code.

    Name and phone come from the code's first row by ``row_seq``, the
    latest phone from its last row; rows with an unusable code are left out.
    """
    coded = employeedata.withColumn("code", normalized_code(F.col("empcode"), aliases)).where(
        F.col("code").isNotNull())
    agg = coded.groupBy("code").agg(
        F.min_by(F.struct("empname", "wtspnumber"), "row_seq").alias("first"),
        F.max_by(F.struct("wtspnumber"), "row_seq").alias("last"),
        F.count(F.lit(1)).alias("rows"))
    return agg.select(
        F.col("code").alias("empcode"), F.col("first.empname").alias("empname"),
        phone_text(F.col("first.wtspnumber")).alias("wtspnumber"),
        phone_text(F.col("last.wtspnumber")).alias("latest_wtspnumber"),
        F.col("rows").cast("long").alias("rows"))


def store_names(store_master: DataFrame) -> DataFrame:
    """Store code, branch name and manager of each store master row."""
    return store_master.select(F.col("storecode").alias("store"), "branch", "asms")
