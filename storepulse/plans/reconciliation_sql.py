"""DuckDB SQL of the sales reconciliation and of the alias suggestions."""

from storepulse.plans.common_sql import BOUNDS, EMPLOYEE_MASTER, PARAMS, WS, code_of, unified_targets_cte, whole
from storepulse.plans.employee_report_sql import DAILY_EMPLOYEE_SCORECARD_SQL
from storepulse.plans.store_report_sql import DAILY_STORE_SCORECARD_SQL

_CODE = code_of("split_part(username, '_', 1)")

SALES_RECONCILIATION_SQL = f"""{PARAMS}, {BOUNDS}, {unified_targets_cte()},
stores AS (SELECT DISTINCT store FROM ({DAILY_STORE_SCORECARD_SQL})),
employees AS (SELECT DISTINCT store, empcode FROM ({DAILY_EMPLOYEE_SCORECARD_SQL})),
periods AS (SELECT 'day' AS period, d AS lo, d AS hi FROM bounds UNION ALL SELECT 'mtd', mtd_start, d FROM bounds
            UNION ALL SELECT 'lmtd', lmtd_start, lmtd_end FROM bounds),
rows_in AS (SELECT period, billdate, alternatestorecode AS store, {_CODE} AS code, {whole("amount")} AS amount
            FROM sales_details JOIN periods ON billdate BETWEEN lo AND hi),
outcomes AS (
  SELECT 'store' AS report, period, CASE WHEN store IS NULL THEN 'missing_store'
           WHEN NOT EXISTS (FROM targets t WHERE t.date = r.billdate AND t.store = r.store) THEN 'no_target'
           WHEN store NOT IN (SELECT store FROM stores) THEN 'no_row' ELSE 'reported' END AS outcome, amount
  FROM rows_in r
  UNION ALL
  SELECT 'employee', period, CASE WHEN store IS NULL THEN 'missing_store' WHEN store >= 100 THEN 'outside_cutoff'
           WHEN code IS NULL THEN 'unusable_code'
           WHEN NOT EXISTS (FROM employees e WHERE e.empcode = r.code AND (period <> 'day' OR e.store = r.store))
           THEN 'no_row' ELSE 'reported' END, amount
  FROM rows_in r)
SELECT report, period, outcome, count(*) AS rows, CAST(sum(amount) AS BIGINT) AS amount FROM outcomes GROUP BY ALL"""

LOGIN_ALIAS_SUGGESTIONS_SQL = f"""WITH {EMPLOYEE_MASTER},
logins AS (SELECT trim(split_part(username, '_', 1), {WS}) AS text, {_CODE} AS number, alternatestorecode AS store,
                  {whole("amount")} AS amount FROM sales_details WHERE alternatestorecode < 100),
codes AS (SELECT CASE WHEN text = 'E107' THEN '107' ELSE text END AS code, count(*) AS rows,
                 CAST(sum(amount) AS BIGINT) AS amount, count(DISTINCT store) AS stores, list(DISTINCT store) AS held
          FROM logins WHERE text <> '' AND (number IS NULL OR number NOT IN (SELECT empcode FROM emp_master)) GROUP BY 1)
SELECT code, empcode, empname, c.rows, amount, stores,
       (SELECT count(DISTINCT store) FROM logins l WHERE l.number = empcode AND list_contains(held, l.store)) AS shared_stores
FROM codes c JOIN emp_master e ON damerau_levenshtein(code, CAST(empcode AS VARCHAR)) = 1"""
