"""DuckDB SQL of the store report, in the plain form: one slice per period."""

from storepulse.plans.common_sql import (
    BOUNDS, FACTS_ALL, PARAMS, PRODUCT_DAILY, PRODUCT_LINES, PRODUCTS, SALES_ROWS,
    STORE_DAILY, STORE_MEASURES, ratio, unified_targets_cte,
)

PERIOD_TARGETS = ("daytargetmultiplier", "offertarget", "otctarget")
PERIOD_COLS = (*PERIOD_TARGETS, *STORE_MEASURES, *PRODUCTS)


def store_kpis(s: str, truncate_aov: bool = False) -> list[str]:
    """The nine store KPI expressions over columns with suffix ``s``."""
    a = f"amount{s}"
    return [
        f"{ratio(a, f'billnumber{s}', None if truncate_aov else 0)} AS aov{s}",
        f"{ratio(a, f'daytargetmultiplier{s}', 2, True)} AS achievement{s}",
        f"CAST(daytargetmultiplier{s} - {a} AS BIGINT) AS sales_delta{s}",
        f"{ratio(a, f'quantity{s}', 2)} AS asp{s}",
        f"{ratio(f'quantity{s}', f'billnumber{s}', 2)} AS basket_size{s}",
        f"{ratio(f'newcustsale{s}', a, 2, True)} AS new_cust_contri{s}",
        f"{ratio(f'offersale{s}', a, 2, True)} AS offer_contri{s}",
        f"{ratio(f'otcsale{s}', a, 2, True)} AS otc_contri{s}",
        f"{ratio(f'gensale{s}', a, 2, True)} AS generic_contri{s}",
    ]


STORE_DAILY_SALES_SQL = f"""WITH {SALES_ROWS}, {STORE_DAILY}
SELECT * FROM store_daily"""

STORE_DAILY_PRODUCT_QUANTITIES_SQL = f"""WITH {PRODUCT_LINES}, {PRODUCT_DAILY}
SELECT billdate, store, {", ".join(f"CAST(trunc({c}) AS BIGINT) AS {c}" for c in PRODUCTS)}
FROM product_daily"""

UNIFIED_TARGETS_SQL = f"""{PARAMS}, {BOUNDS},
{unified_targets_cte("date BETWEEN (SELECT lmtd_start FROM bounds) AND (SELECT month_end FROM bounds)")}
SELECT * FROM targets"""

STORE_DAY_FACTS_SQL = f"""WITH {FACTS_ALL}
SELECT * FROM facts"""

_PERIOD_SUMS = ", ".join(
    f"CAST(trunc(sum({c})) AS BIGINT) AS {c}" for c in PERIOD_COLS)

STORE_PERIOD_TOTALS_SQL = f"""{PARAMS}, {BOUNDS}, {FACTS_ALL}
SELECT store, 'mtd' AS period, {_PERIOD_SUMS}
FROM facts, bounds WHERE date BETWEEN mtd_start AND d GROUP BY store
UNION ALL
SELECT store, 'lmtd' AS period, {_PERIOD_SUMS}
FROM facts, bounds WHERE date BETWEEN lmtd_start AND lmtd_end GROUP BY store"""

STORE_DAILY_KPIS_SQL = f"""WITH {FACTS_ALL}
SELECT date, store, {", ".join(store_kpis("", truncate_aov=True))} FROM facts"""


def _scorecard_sql() -> str:
    day_cols = ", ".join(
        ["day.date", "day.store", "day.hdtarget", "day.generictarget"]
        + [f"CAST(trunc(day.{c}) AS BIGINT) AS {c}" for c in PERIOD_COLS]
        + [f"coalesce(mtd.{c}, 0) AS {c}_mtd" for c in PERIOD_COLS]
        + [f"coalesce(lmtd.{c}, 0) AS {c}_lmtd" for c in PERIOD_COLS])
    blocks = []
    for s, trunc_aov in (("", True), ("_mtd", False), ("_lmtd", False)):
        blocks += [f"{c}{s}" for c in PERIOD_COLS] + store_kpis(s, trunc_aov)
    return f"""{PARAMS}, {BOUNDS}, {FACTS_ALL},
day AS (SELECT f.* FROM facts f, bounds b WHERE f.date = b.d AND f.amount > 0),
mtd AS (SELECT store, {_PERIOD_SUMS} FROM facts, bounds
        WHERE date BETWEEN mtd_start AND d GROUP BY store),
lmtd AS (SELECT store, {_PERIOD_SUMS} FROM facts, bounds
         WHERE date BETWEEN lmtd_start AND lmtd_end GROUP BY store),
wide AS (SELECT {day_cols} FROM day LEFT JOIN mtd ON day.store = mtd.store
         LEFT JOIN lmtd ON day.store = lmtd.store)
SELECT wide.date, wide.store, hdtarget, generictarget, {", ".join(blocks)}, m.branch, m.asms
FROM wide LEFT JOIN store_master m ON m.storecode = wide.store"""


DAILY_STORE_SCORECARD_SQL = _scorecard_sql()

STORE_MONTH_TOTALS_SQL = f"""WITH {FACTS_ALL},
months AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, store, {_PERIOD_SUMS}
           FROM facts GROUP BY 1, 2)
SELECT *, {ratio("amount", "daytargetmultiplier", 2, True)} AS achievement FROM months"""

__all__ = ["STORE_DAILY_SALES_SQL", "STORE_DAILY_PRODUCT_QUANTITIES_SQL", "UNIFIED_TARGETS_SQL",
           "STORE_DAY_FACTS_SQL", "STORE_PERIOD_TOTALS_SQL", "STORE_DAILY_KPIS_SQL",
           "DAILY_STORE_SCORECARD_SQL", "STORE_MONTH_TOTALS_SQL"]
