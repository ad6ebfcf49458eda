"""DuckDB SQL of the area-manager views."""

from storepulse.plans.common_sql import ratio
from storepulse.plans.store_report_sql import DAILY_STORE_SCORECARD_SQL, STORE_PERIOD_TOTALS_SQL

AREA_MANAGER_SCORECARD_SQL = f"""WITH pt AS ({STORE_PERIOD_TOTALS_SQL}),
params2 AS (SELECT max(billdate) AS d FROM sales_details),
named AS (SELECT pt.*, m.asms FROM pt LEFT JOIN store_master m ON m.storecode = pt.store),
sums AS (
  SELECT asms, count(DISTINCT store) AS stores,
         CAST(coalesce(sum(CASE WHEN period = 'mtd' THEN daytargetmultiplier END), 0) AS BIGINT) AS daytargetmultiplier_mtd,
         CAST(coalesce(sum(CASE WHEN period = 'mtd' THEN amount END), 0) AS BIGINT) AS amount_mtd,
         CAST(coalesce(sum(CASE WHEN period = 'lmtd' THEN daytargetmultiplier END), 0) AS BIGINT) AS daytargetmultiplier_lmtd,
         CAST(coalesce(sum(CASE WHEN period = 'lmtd' THEN amount END), 0) AS BIGINT) AS amount_lmtd
  FROM named GROUP BY asms)
SELECT (SELECT d FROM params2) AS date, asms, stores, daytargetmultiplier_mtd, amount_mtd,
       {ratio("amount_mtd", "daytargetmultiplier_mtd", 2, True)} AS achievement_mtd,
       daytargetmultiplier_lmtd, amount_lmtd,
       {ratio("amount_lmtd", "daytargetmultiplier_lmtd", 2, True)} AS achievement_lmtd,
       {ratio("(amount_mtd - amount_lmtd)", "amount_lmtd", 2, True)} AS growth_over_lmtd
FROM sums"""

STORE_ACHIEVEMENT_RANKING_SQL = f"""WITH sc AS ({DAILY_STORE_SCORECARD_SQL}),
ranked AS (
  SELECT date, asms,
         row_number() OVER (PARTITION BY asms ORDER BY achievement_mtd DESC NULLS LAST,
                                                    amount_mtd DESC, store) AS rank,
         store, branch, achievement_mtd, amount_mtd, daytargetmultiplier_mtd
  FROM sc)
SELECT * FROM ranked WHERE rank <= 5"""

__all__ = ["AREA_MANAGER_SCORECARD_SQL", "STORE_ACHIEVEMENT_RANKING_SQL"]
