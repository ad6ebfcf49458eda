"""DuckDB SQL of the as-of scorecard, the late-sales restatement and the backfill."""

from storepulse.plans.common_sql import (
    EMPLOYEE_DAILY, EMPLOYEE_MASTER, EMPLOYEE_MEASURES, PARAMS, SALES_ROWS, whole,
)
from storepulse.plans.common_sql import FACTS_ALL
from storepulse.plans.employee_report_sql import employee_kpis, employee_scorecard_sql
from storepulse.plans.store_report_sql import PERIOD_COLS, store_kpis

# The default load time of a report: midnight UTC at the end of the report date.
_AS_OF = "(SELECT CAST(d + INTERVAL 1 DAY AS TIMESTAMP) FROM params)"
_SYNCED = "CAST(synced_at AT TIME ZONE 'UTC' AS TIMESTAMP)"

EMPLOYEE_SCORECARD_AS_OF_SQL = employee_scorecard_sql(f"{_SYNCED} <= {_AS_OF}")

LATE_SALES_RESTATEMENT_SQL = f"""{PARAMS}
SELECT billdate, alternatestorecode AS store, count(*) AS rows,
       sum({whole("amount")}) AS amount, sum({whole("billnumber")}) AS billnumber
FROM sales_details
WHERE alternatestorecode IS NOT NULL AND {_SYNCED} > {_AS_OF}
  AND billdate < CAST({_AS_OF} AS DATE)
GROUP BY billdate, alternatestorecode"""

_SUMS = ", ".join(f"CAST(sum(e.{m}) AS BIGINT) AS {m}" for m in EMPLOYEE_MEASURES)


def _backfill_sql() -> str:
    out = ["w.date", "w.store", "w.empcode"]
    for s in ("", "_mtd", "_lmtd"):
        out += [f"{m}{s}" for m in EMPLOYEE_MEASURES] + employee_kpis(s)
    out += ["em.empname", "em.wtspnumber", "sm.branch", "sm.asms"]
    cols = (["day.rd AS date", "day.store", "day.empcode"] + [f"day.{m}" for m in EMPLOYEE_MEASURES]
            + [f"coalesce(mtd.{m}, 0) AS {m}_mtd" for m in EMPLOYEE_MEASURES]
            + [f"coalesce(lmtd.{m}, 0) AS {m}_lmtd" for m in EMPLOYEE_MEASURES])
    return f"""{PARAMS}, {SALES_ROWS}, {EMPLOYEE_DAILY}, {EMPLOYEE_MASTER},
dates AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', d) AS DATE), d,
                                             INTERVAL 1 DAY)) AS DATE) AS rd FROM params),
rb AS (SELECT rd, CAST(date_trunc('month', rd) AS DATE) AS ms,
              CAST(date_trunc('month', rd - INTERVAL 1 MONTH) AS DATE) AS ls,
              CAST(rd - INTERVAL 1 MONTH AS DATE) AS le FROM dates),
day AS (SELECT rb.rd, e.* FROM emp_daily e JOIN rb ON e.billdate = rb.rd),
wanted AS (SELECT DISTINCT rd, empcode FROM day),
mtd AS (SELECT k.rd, k.empcode, {_SUMS} FROM wanted k JOIN rb ON rb.rd = k.rd
        JOIN emp_daily e ON e.empcode = k.empcode AND e.billdate BETWEEN rb.ms AND rb.rd
        GROUP BY k.rd, k.empcode),
lmtd AS (SELECT k.rd, k.empcode, {_SUMS} FROM wanted k JOIN rb ON rb.rd = k.rd
         JOIN emp_daily e ON e.empcode = k.empcode AND e.billdate BETWEEN rb.ls AND rb.le
         GROUP BY k.rd, k.empcode),
w AS (SELECT {", ".join(cols)} FROM day
      LEFT JOIN mtd ON mtd.rd = day.rd AND mtd.empcode = day.empcode
      LEFT JOIN lmtd ON lmtd.rd = day.rd AND lmtd.empcode = day.empcode)
SELECT {", ".join(out)}
FROM w LEFT JOIN emp_master em ON em.empcode = w.empcode
JOIN store_master sm ON sm.storecode = w.store"""


EMPLOYEE_SCORECARD_BACKFILL_SQL = _backfill_sql()


def _store_backfill_sql() -> str:
    cols = PERIOD_COLS
    sums = ", ".join(f"CAST(trunc(sum(f.{c})) AS BIGINT) AS {c}" for c in cols)
    wide = (["day.rd AS date", "day.store", "day.hdtarget", "day.generictarget"]
            + [f"CAST(trunc(day.{c}) AS BIGINT) AS {c}" for c in cols]
            + [f"coalesce(mtd.{c}, 0) AS {c}_mtd" for c in cols]
            + [f"coalesce(lmtd.{c}, 0) AS {c}_lmtd" for c in cols])
    blocks = []
    for s, trunc_aov in (("", True), ("_mtd", False), ("_lmtd", False)):
        blocks += [f"{c}{s}" for c in cols] + store_kpis(s, trunc_aov)
    return f"""{PARAMS}, {FACTS_ALL},
dates AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', d) AS DATE), d,
                                             INTERVAL 1 DAY)) AS DATE) AS rd FROM params),
rb AS (SELECT rd, CAST(date_trunc('month', rd) AS DATE) AS ms,
              CAST(date_trunc('month', rd - INTERVAL 1 MONTH) AS DATE) AS ls,
              CAST(rd - INTERVAL 1 MONTH AS DATE) AS le FROM dates),
day AS (SELECT rb.rd, f.* FROM facts f JOIN rb ON f.date = rb.rd WHERE f.amount > 0),
mtd AS (SELECT k.rd, k.store, {sums} FROM day k JOIN rb ON rb.rd = k.rd
        JOIN facts f ON f.store = k.store AND f.date BETWEEN rb.ms AND rb.rd GROUP BY k.rd, k.store),
lmtd AS (SELECT k.rd, k.store, {sums} FROM day k JOIN rb ON rb.rd = k.rd
         JOIN facts f ON f.store = k.store AND f.date BETWEEN rb.ls AND rb.le GROUP BY k.rd, k.store),
wide AS (SELECT {", ".join(wide)} FROM day
         LEFT JOIN mtd ON mtd.rd = day.rd AND mtd.store = day.store
         LEFT JOIN lmtd ON lmtd.rd = day.rd AND lmtd.store = day.store)
SELECT wide.date, wide.store, hdtarget, generictarget, {", ".join(blocks)}, m.branch, m.asms
FROM wide LEFT JOIN store_master m ON m.storecode = wide.store"""


STORE_SCORECARD_BACKFILL_SQL = _store_backfill_sql()

__all__ = ["EMPLOYEE_SCORECARD_AS_OF_SQL", "LATE_SALES_RESTATEMENT_SQL",
           "EMPLOYEE_SCORECARD_BACKFILL_SQL", "STORE_SCORECARD_BACKFILL_SQL"]
