"""DuckDB SQL of the input audits."""

from storepulse.plans.common_sql import (
    EMPLOYEE_MASTER, SALES_MEASURES, SALES_ROWS, STORE_DAILY, bill_date, cents,
    code_of, unified_targets_cte, whole,
)

_SALES_COLS = ("billdate", "alternatestorecode", "username", *SALES_MEASURES, "synced_at")
_PRODUCT_COLS = ("billdate", "alternatestorecode", "productcode", "productname", "quantity")


def _issues(table: str, group: str, flags: dict, value: str, value_name: str, cols) -> str:
    flag_cols = ", ".join(f"({cond}) AS {name}" for name, cond in flags.items())
    parts = [f"SELECT {group}, '{name}' AS issue, count(*) AS rows, sum(v) AS {value_name} "
             f"FROM flagged WHERE {name} GROUP BY {group}" for name in flags]
    parts.append(f"SELECT {group}, 'repeated_row' AS issue, CAST(sum(n - 1) AS BIGINT) AS rows, "
                 f"sum(v * (n - 1)) AS {value_name} FROM copies WHERE n > 1 GROUP BY {group}")
    return f"""WITH flagged AS (SELECT *, {value} AS v, {flag_cols} FROM {table}),
copies AS (SELECT {", ".join(cols)}, {value} AS v, count(*) AS n FROM {table}
           GROUP BY {", ".join(cols)})
""" + "\nUNION ALL\n".join(parts)


SALES_INPUT_AUDIT_SQL = _issues(
    "sales_details", "billdate",
    {"store_missing": "alternatestorecode IS NULL",
     "username_missing": "username IS NULL",
     "code_unusable": f"username IS NOT NULL AND {code_of("split_part(username, '_', 1)")} IS NULL",
     "measure_missing": " OR ".join(f"{m} IS NULL" for m in SALES_MEASURES)},
    whole("amount"), "amount", _SALES_COLS)

_PRODUCT_AUDIT = _issues(
    "offer_otc_sale", "alternatestorecode",
    {"date_unparsed": f"{bill_date('billdate')} IS NULL",
     "quantity_missing": "quantity IS NULL",
     "name_missing": "productname IS NULL"},
    cents("quantity"), "quantity", _PRODUCT_COLS)

PRODUCT_INPUT_AUDIT_SQL = f"""SELECT alternatestorecode AS store, issue, rows,
       CAST(quantity AS DECIMAL(18,2)) AS quantity
FROM ({_PRODUCT_AUDIT})"""


def _dup(table: str) -> str:
    return (f"SELECT '{table}' AS source, date, store, CAST(sum(n) AS BIGINT) AS rows, "
            f"count(*) AS distinct_rows FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) "
            f"GROUP BY date, store HAVING sum(n) >= 2")


DUPLICATE_TARGET_DAYS_SQL = "\nUNION ALL\n".join(
    _dup(t) for t in ("target_till_dec", "offer_otc_target", "fofo_targets"))

EMPLOYEE_MASTER_CONFLICTS_SQL = f"""WITH coded AS (SELECT *, {code_of("empcode")} AS code FROM employeedata)
SELECT code AS empcode, count(*) AS rows, count(DISTINCT empname) AS names,
       count(DISTINCT wtspnumber) AS phones, min(row_seq) AS first_row_seq,
       max(row_seq) AS last_row_seq
FROM coded WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2"""

STORES_MISSING_FROM_MASTER_SQL = f"""WITH s AS (
  SELECT alternatestorecode AS store, count(*) AS sales_rows, sum({whole("amount")}) AS amount,
         min(billdate) AS first_billdate, max(billdate) AS last_billdate
  FROM sales_details WHERE alternatestorecode IS NOT NULL GROUP BY 1),
t AS (SELECT DISTINCT store FROM (SELECT store FROM target_till_dec UNION ALL
      SELECT store FROM offer_otc_target UNION ALL SELECT store FROM fofo_targets)),
a AS (SELECT store FROM s UNION SELECT store FROM t)
SELECT a.store, CAST(coalesce(s.sales_rows, 0) AS BIGINT) AS sales_rows,
       CAST(coalesce(s.amount, 0) AS BIGINT) AS amount, s.first_billdate, s.last_billdate,
       t.store IS NOT NULL AS has_target
FROM a LEFT JOIN s ON a.store = s.store LEFT JOIN t ON a.store = t.store
WHERE a.store NOT IN (SELECT storecode FROM store_master)"""

EMPLOYEES_MISSING_FROM_MASTER_SQL = f"""WITH {EMPLOYEE_MASTER},
coded AS (SELECT *, {code_of("split_part(username, '_', 1)")} AS empcode FROM sales_details
          WHERE alternatestorecode < 100)
SELECT empcode, count(*) AS rows, CAST(sum({whole("amount")}) AS BIGINT) AS amount,
       count(DISTINCT alternatestorecode) AS stores, min(billdate) AS first_billdate,
       max(billdate) AS last_billdate
FROM coded WHERE empcode IS NOT NULL AND empcode NOT IN (SELECT empcode FROM emp_master)
GROUP BY empcode"""

PRODUCT_NAME_VARIANTS_SQL = """SELECT productcode, count(DISTINCT productname) AS names,
       count(*) AS rows, count(*) FILTER (WHERE productname IS NULL) AS null_names,
       productcode IN (19233, 19343, 19344, 19345, 19346) AS tracked
FROM offer_otc_sale GROUP BY productcode HAVING count(DISTINCT productname) >= 2"""

UNMATCHED_STORE_DAYS_SQL = f"""WITH {SALES_ROWS}, {STORE_DAILY}, {unified_targets_cte()}
SELECT coalesce(t.date, s.billdate) AS date, coalesce(t.store, s.store) AS store,
       CASE WHEN s.store IS NULL THEN 'target_only' ELSE 'sales_only' END AS side,
       t.daytargetmultiplier, s.amount, s.billnumber
FROM targets t FULL OUTER JOIN store_daily s ON t.date = s.billdate AND t.store = s.store
WHERE t.store IS NULL OR s.store IS NULL"""

__all__ = ["SALES_INPUT_AUDIT_SQL", "PRODUCT_INPUT_AUDIT_SQL", "DUPLICATE_TARGET_DAYS_SQL",
           "EMPLOYEE_MASTER_CONFLICTS_SQL", "STORES_MISSING_FROM_MASTER_SQL",
           "EMPLOYEES_MISSING_FROM_MASTER_SQL", "PRODUCT_NAME_VARIANTS_SQL",
           "UNMATCHED_STORE_DAYS_SQL"]
