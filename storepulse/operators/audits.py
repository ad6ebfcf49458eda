"""Input audits: rows the reports drop or repair, and master-data gaps.

Each audit is a grouped count over a whole table.  Repeated rows are found
by a 128-bit fingerprint of every column, so only fingerprints and the audited
values are shuffled, never whole rows.  Grouping is partial first: a large
group of copies costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from storepulse.functions.dates import bill_date_from_text
from storepulse.functions.numbers import decimal_cents, whole
from storepulse.functions.text import employee_code_from_login, normalized_code
from storepulse.schemas import SALES_MEASURES


def _copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with ``n``, how many times each appears."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))


def _fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row; which columns are NULL counts too."""
    missing = F.array(*[F.col(c).isNull() for c in columns])
    return [F.xxhash64(F.lit(seed), missing, *columns).alias(f"row_{seed}") for seed in (1, 2)]


def _issue_rows(df: DataFrame, group_col: str, issues: Mapping[str, Column],
                value: Column, value_name: str, zero: Column) -> DataFrame:
    """Per (group, issue): rows with the issue (weighted by copies) and their value sum.

    ``repeated_row`` counts copies beyond the first of each distinct row.
    """
    carried = df.select(group_col, *_fingerprint(df.columns), value.alias("value"),
                        *[cond.alias(name) for name, cond in issues.items()])
    grouped = carried.groupBy(group_col, "row_1", "row_2").agg(
        F.count(F.lit(1)).alias("n"), F.max("value").alias("value"), *[F.max(name).alias(name) for name in issues])
    n, value = F.col("n"), F.col("value")
    aggs = []
    for name in issues:
        cond = F.col(name)
        aggs += [F.sum(F.when(cond, n).otherwise(0)).alias(f"{name}__rows"),
                 F.sum(F.when(cond, value * n).otherwise(zero)).alias(f"{name}__value")]
    aggs += [F.sum(n - 1).alias("repeated_row__rows"),
             F.sum(value * (n - 1)).alias("repeated_row__value")]
    per_group = grouped.groupBy(group_col).agg(*aggs)
    names = [*issues, "repeated_row"]
    stacked = per_group.select(group_col, F.inline(F.array(*[
        F.struct(F.lit(k).alias("issue"), F.col(f"{k}__rows").cast("long").alias("rows"),
                 F.col(f"{k}__value").alias(value_name))
        for k in names])))
    return stacked.where(F.col("rows") > 0)


def sales_input_audit(sales: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Per (billdate, issue): sales rows with a missing store, missing login,
    unusable employee code, missing measure, or repeated in every column."""
    any_missing: Column = F.lit(False)
    for m in SALES_MEASURES:
        any_missing = any_missing | F.col(m).isNull()
    user = F.col("username")
    issues = {
        "store_missing": F.col("alternatestorecode").isNull(),
        "username_missing": user.isNull(),
        "code_unusable": user.isNotNull() & employee_code_from_login(user, aliases).isNull(),
        "measure_missing": any_missing,
    }
    return _issue_rows(sales, "billdate", issues, whole("amount"), "amount",
                       F.lit(0).cast("long"))


def product_input_audit(products: DataFrame) -> DataFrame:
    """Per (store, issue): product lines with an unreadable date, missing
    quantity or name, or repeated in every column."""
    issues = {
        "date_unparsed": bill_date_from_text(F.col("billdate")).isNull(),
        "quantity_missing": F.col("quantity").isNull(),
        "name_missing": F.col("productname").isNull(),
    }
    out = _issue_rows(products.withColumnRenamed("alternatestorecode", "store"), "store", issues, decimal_cents("quantity"), "quantity",
                      F.lit(0).cast("decimal(18,2)"))
    return out.withColumn("quantity", F.col("quantity").cast("decimal(18,2)"))


def duplicate_target_days(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (source, date, store) with two or more rows: rows and distinct rows."""
    parts = []
    for source, df in tables.items():
        per_day = _copies(df).groupBy("date", "store").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_day.where(F.col("rows") >= 2).select(
            F.lit(source).alias("source"), "date", "store", F.col("rows").cast("long"),
            F.col("distinct_rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def employee_master_conflicts(employeedata: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Employee codes listed more than once, with the names and phones their rows disagree on."""
    coded = employeedata.withColumn("code", normalized_code(F.col("empcode"), aliases)).where(
        F.col("code").isNotNull())
    agg = coded.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("empname").alias("names"),
        F.countDistinct("wtspnumber").alias("phones"),
        F.min("row_seq").alias("first_row_seq"), F.max("row_seq").alias("last_row_seq"))
    return agg.where(F.col("rows") >= 2).select(
        F.col("code").alias("empcode"), F.col("rows").cast("long"), F.col("names").cast("long"),
        F.col("phones").cast("long"), "first_row_seq", "last_row_seq")


def stores_missing_from_master(sales: DataFrame, target_tables: Sequence[DataFrame],
                               store_master: DataFrame) -> DataFrame:
    """Store codes that sell or have targets but no store master row."""
    per_store = (sales.where(F.col("alternatestorecode").isNotNull())
                 .groupBy(F.col("alternatestorecode").alias("store")).agg(
                     F.count(F.lit(1)).alias("sales_rows"), F.sum(whole("amount")).alias("amount"),
                     F.min("billdate").alias("first_billdate"),
                     F.max("billdate").alias("last_billdate")))
    targeted = target_tables[0].select("store")
    for t in target_tables[1:]:
        targeted = targeted.unionByName(t.select("store"))
    targeted = targeted.distinct().withColumn("has_target", F.lit(True))
    stores = per_store.join(targeted, "store", "full_outer")
    known = store_master.select(F.col("storecode").alias("store"))
    missing = stores.join(known, "store", "left_anti")
    return missing.select(
        "store", F.coalesce(F.col("sales_rows"), F.lit(0)).cast("long").alias("sales_rows"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("long").alias("amount"),
        "first_billdate", "last_billdate",
        F.coalesce(F.col("has_target"), F.lit(False)).alias("has_target"))


def employees_missing_from_master(sales: DataFrame, employees: DataFrame,
                                  aliases: Mapping[str, str], store_cutoff: int) -> DataFrame:
    """Employee codes billing in company stores that the employee master lacks."""
    rows = (sales.where(F.col("alternatestorecode") < F.lit(store_cutoff))
            .withColumn("empcode", employee_code_from_login(F.col("username"), aliases))
            .where(F.col("empcode").isNotNull()))
    per_code = rows.groupBy("empcode").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum(whole("amount")).alias("amount"),
        F.countDistinct("alternatestorecode").cast("long").alias("stores"),
        F.min("billdate").alias("first_billdate"), F.max("billdate").alias("last_billdate"))
    return per_code.join(employees.select("empcode"), "empcode", "left_anti")


def product_name_variants(products: DataFrame, tracked: Sequence[int]) -> DataFrame:
    """Product codes sold under two or more name spellings."""
    agg = products.groupBy("productcode").agg(
        F.countDistinct("productname").alias("names"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("productname").isNull()).alias("null_names"))
    return agg.where(F.col("names") >= 2).select(
        "productcode", F.col("names").cast("long"), F.col("rows").cast("long"),
        F.col("null_names").cast("long"),
        F.col("productcode").isin(list(tracked)).alias("tracked"))


def unmatched_store_days(targets: DataFrame, daily: DataFrame) -> DataFrame:
    """Store days with a target but no sales, or sales but no target."""
    t = targets.select("date", "store", "daytargetmultiplier", F.lit(True).alias("has_t"))
    s = daily.select(F.col("billdate").alias("date"), "store", "amount", "billnumber",
                     F.lit(True).alias("has_s"))
    both = t.join(s, ["date", "store"], "full_outer")
    one = both.where(F.col("has_t").isNull() | F.col("has_s").isNull())
    return one.select(
        "date", "store",
        F.when(F.col("has_s").isNull(), F.lit("target_only")).otherwise(F.lit("sales_only"))
        .alias("side"), "daytargetmultiplier", "amount", "billnumber")
