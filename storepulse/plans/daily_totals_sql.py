"""DuckDB SQL of what each load of the daily totals changes, cut at 06:00 UTC on D and the day after."""

from storepulse.plans.common_sql import PARAMS, SALES_ROWS

INCREMENTAL_DAILY_TOTALS_SQL = f"""{PARAMS}, {SALES_ROWS},
taken AS (SELECT CAST(1 + CAST(synced_at > d + INTERVAL 6 HOUR AS INT)
                        + CAST(synced_at > d + INTERVAL 30 HOUR AS INT) AS BIGINT) AS load, billdate, amount
          FROM sales_rows, params),
loads AS (SELECT load, billdate, count(*) AS rows, CAST(sum(amount) AS BIGINT) AS amount FROM taken GROUP BY ALL)
SELECT *, CAST(sum(amount) OVER (PARTITION BY billdate ORDER BY load) AS BIGINT) AS amount_total FROM loads"""
