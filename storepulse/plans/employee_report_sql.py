"""DuckDB SQL of the employee report, in the plain form: one slice per period."""

from storepulse.plans.common_sql import (
    BOUNDS, EMPLOYEE_DAILY, EMPLOYEE_MASTER, EMPLOYEE_MEASURES, PARAMS, SALES_ROWS, ratio,
)


def employee_kpis(s: str) -> list[str]:
    return [
        f"{ratio(f'amount{s}', f'billnumber{s}', 0)} AS aov{s}",
        f"{ratio(f'amount{s}', f'quantity{s}', 2)} AS asp{s}",
        f"{ratio(f'quantity{s}', f'billnumber{s}', 2)} AS basket_size{s}",
    ]


_SUMS = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in EMPLOYEE_MEASURES)

EMPLOYEE_DAILY_SALES_SQL = f"""WITH {SALES_ROWS}, {EMPLOYEE_DAILY}
SELECT * FROM emp_daily"""

EMPLOYEE_PERIOD_TOTALS_SQL = f"""{PARAMS}, {BOUNDS}, {SALES_ROWS}, {EMPLOYEE_DAILY}
SELECT empcode, 'mtd' AS period, {_SUMS} FROM emp_daily, bounds
WHERE billdate BETWEEN mtd_start AND d GROUP BY empcode
UNION ALL
SELECT empcode, 'lmtd' AS period, {_SUMS} FROM emp_daily, bounds
WHERE billdate BETWEEN lmtd_start AND lmtd_end GROUP BY empcode"""

EMPLOYEE_DAILY_KPIS_SQL = f"""WITH {SALES_ROWS}, {EMPLOYEE_DAILY}
SELECT billdate, store, empcode, {", ".join(employee_kpis(""))} FROM emp_daily"""


def employee_scorecard_sql(sales_filter: str = "TRUE") -> str:
    """The employee scorecard, counting only sales rows satisfying ``sales_filter``."""
    cols = (["day.billdate AS date", "day.store", "day.empcode"]
            + [f"day.{m}" for m in EMPLOYEE_MEASURES]
            + [f"coalesce(mtd.{m}, 0) AS {m}_mtd" for m in EMPLOYEE_MEASURES]
            + [f"coalesce(lmtd.{m}, 0) AS {m}_lmtd" for m in EMPLOYEE_MEASURES])
    out = ["date", "w.store", "w.empcode"]
    for s in ("", "_mtd", "_lmtd"):
        out += [f"{m}{s}" for m in EMPLOYEE_MEASURES] + employee_kpis(s)
    out += ["em.empname", "em.wtspnumber", "sm.branch", "sm.asms"]
    rows = SALES_ROWS.replace("WHERE alternatestorecode IS NOT NULL",
                              f"WHERE alternatestorecode IS NOT NULL AND ({sales_filter})")
    return f"""{PARAMS}, {BOUNDS}, {rows}, {EMPLOYEE_DAILY}, {EMPLOYEE_MASTER},
day AS (SELECT e.* FROM emp_daily e, bounds b WHERE e.billdate = b.d),
mtd AS (SELECT empcode, {_SUMS} FROM emp_daily, bounds
        WHERE billdate BETWEEN mtd_start AND d GROUP BY empcode),
lmtd AS (SELECT empcode, {_SUMS} FROM emp_daily, bounds
         WHERE billdate BETWEEN lmtd_start AND lmtd_end GROUP BY empcode),
w AS (SELECT {", ".join(cols)} FROM day LEFT JOIN mtd ON day.empcode = mtd.empcode
      LEFT JOIN lmtd ON day.empcode = lmtd.empcode)
SELECT {", ".join(out)}
FROM w LEFT JOIN emp_master em ON em.empcode = w.empcode
JOIN store_master sm ON sm.storecode = w.store"""


DAILY_EMPLOYEE_SCORECARD_SQL = employee_scorecard_sql()

EMPLOYEE_MONTH_TOTALS_SQL = f"""WITH {SALES_ROWS}, {EMPLOYEE_DAILY},
months AS (SELECT CAST(date_trunc('month', billdate) AS DATE) AS month, empcode, {_SUMS}
           FROM emp_daily GROUP BY 1, 2)
SELECT *, {", ".join(employee_kpis(""))} FROM months"""

__all__ = ["EMPLOYEE_DAILY_SALES_SQL", "EMPLOYEE_PERIOD_TOTALS_SQL", "EMPLOYEE_DAILY_KPIS_SQL",
           "DAILY_EMPLOYEE_SCORECARD_SQL", "EMPLOYEE_MONTH_TOTALS_SQL", "employee_scorecard_sql"]
