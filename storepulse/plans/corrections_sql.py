"""DuckDB SQL of the corrected store cards: both versions of every report date, compared.

The range is the report date's month up to the report date; cards are sent at 06:00 UTC.
"""

from storepulse.plans.common_sql import (
    PARAMS, PRODUCT_DAILY, PRODUCT_LINES, PRODUCTS, SALES_ROWS, STORE_MEASURES, unified_targets_cte,
)
from storepulse.plans.store_report_sql import PERIOD_COLS

_PERIODS = (("", "date = rd"), ("_mtd", "date BETWEEN ms AND rd"), ("_lmtd", "date BETWEEN ls AND le"))
_COLS = [("hdtarget", ""), ("generictarget", "")] + [(c, s) for s, _ in _PERIODS for c in PERIOD_COLS]


def _side(name: str, loaded: str) -> str:
    """The scorecard sums of every report date, counting sales rows that satisfy ``loaded``."""
    when = dict(_PERIODS)
    sums = ", ".join(f"coalesce(CAST(trunc(sum({c}) FILTER (WHERE {when[s]})) AS BIGINT), 0) AS {c}{s}"
                     for c, s in _COLS)
    return f"""{name}_daily AS (
  SELECT rb.*, billdate, store, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in STORE_MEASURES)}
  FROM sales_rows JOIN rb ON billdate BETWEEN ls AND rd AND {loaded} GROUP BY ALL),
{name} AS (
  SELECT rd, s.store, {sums}
  FROM {name}_daily s JOIN targets t ON t.date = s.billdate AND t.store = s.store
  LEFT JOIN (SELECT billdate AS pd, store AS ps, {", ".join(PRODUCTS)} FROM product_daily) p
         ON pd = s.billdate AND ps = s.store
  GROUP BY rd, s.store HAVING sum(amount) FILTER (WHERE date = rd) > 0)"""


STORE_CARD_CORRECTIONS_SQL = f"""{PARAMS}, {SALES_ROWS}, {PRODUCT_LINES}, {PRODUCT_DAILY}, {unified_targets_cte()},
rb AS (SELECT CAST(x AS DATE) AS rd, CAST(date_trunc('month', x) AS DATE) AS ms,
              CAST(date_trunc('month', x - INTERVAL 1 MONTH) AS DATE) AS ls,
              CAST(x - INTERVAL 1 MONTH AS DATE) AS le, x + INTERVAL 30 HOUR AS sending
       FROM (SELECT unnest(generate_series(date_trunc('month', d), CAST(d AS TIMESTAMP), INTERVAL 1 DAY)) AS x
             FROM params)),
{_side("sent", "synced_at <= sending")},
{_side("now", "TRUE")}
SELECT coalesce(s.rd, n.rd) AS date, coalesce(s.store, n.store) AS store,
       CASE WHEN s.rd IS NULL THEN 'added' WHEN n.rd IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       s.amount AS amount_sent, n.amount AS amount_now, s.amount_mtd AS amount_mtd_sent,
       n.amount_mtd AS amount_mtd_now, s.amount_lmtd AS amount_lmtd_sent, n.amount_lmtd AS amount_lmtd_now
FROM sent s FULL JOIN now n ON s.rd = n.rd AND s.store = n.store
WHERE {" OR ".join(f"s.{c}{x} IS DISTINCT FROM n.{c}{x}" for c, x in _COLS)}"""
