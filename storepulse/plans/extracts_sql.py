"""DuckDB SQL of the typed extracts, code maps and calendar."""

from storepulse.plans.common_sql import (
    BOUNDS, EMPLOYEE_MASTER, PARAMS, PRODUCT_LINES, SALES_ROWS, code_of,
)

SALES_EXTRACT_SQL = f"""{PARAMS}, {BOUNDS}, {SALES_ROWS}
SELECT r.* FROM sales_rows r, bounds b WHERE r.billdate BETWEEN b.lmtd_start AND b.d"""

PRODUCT_SALES_EXTRACT_SQL = f"""{PARAMS}, {BOUNDS}, {PRODUCT_LINES}
SELECT p.* FROM product_lines p, bounds b WHERE p.billdate BETWEEN b.lmtd_start AND b.d"""

EMPLOYEE_MASTER_SQL = f"""WITH {EMPLOYEE_MASTER}
SELECT * FROM emp_master"""

USERNAME_EMPLOYEE_CODES_SQL = f"""WITH logins AS (
  SELECT DISTINCT username FROM sales_details WHERE username IS NOT NULL)
SELECT username, {code_of("split_part(username, '_', 1)")} AS empcode FROM logins"""

REPORT_CALENDAR_SQL = """SELECT DISTINCT billdate,
       CAST(date_trunc('month', billdate) AS DATE) AS mtd_start,
       CAST(date_trunc('month', billdate - INTERVAL 1 MONTH) AS DATE) AS lmtd_start,
       CAST(billdate - INTERVAL 1 MONTH AS DATE) AS lmtd_end,
       CAST(date_trunc('month', billdate) + INTERVAL 1 MONTH AS DATE) AS next_month_start
FROM sales_details"""

__all__ = ["SALES_EXTRACT_SQL", "PRODUCT_SALES_EXTRACT_SQL", "EMPLOYEE_MASTER_SQL",
           "USERNAME_EMPLOYEE_CODES_SQL", "REPORT_CALENDAR_SQL"]
