"""DuckDB SQL of the product scorecard."""

from storepulse.plans.common_sql import BOUNDS, PARAMS, PRODUCT_LINES

PRODUCT_SCORECARD_SQL = f"""{PARAMS}, {BOUNDS}, {PRODUCT_LINES}, lines AS (
  SELECT p.*, CAST(quantity AS DECIMAL(20,6)) AS q, billdate = b.d AS day,
         billdate BETWEEN date_trunc('month', b.d) AND b.d AS mtd,
         billdate BETWEEN b.lmtd_start AND b.d - INTERVAL 1 MONTH AS lmtd
  FROM product_lines p, bounds b)
SELECT l.productcode, m.productname,
       CAST(trunc(coalesce(sum(q) FILTER (day), 0)) AS BIGINT) AS quantity,
       CAST(trunc(coalesce(sum(q) FILTER (mtd), 0)) AS BIGINT) AS quantity_mtd,
       CAST(trunc(coalesce(sum(q) FILTER (lmtd), 0)) AS BIGINT) AS quantity_lmtd,
       count(DISTINCT store) FILTER (day) AS stores,
       count(DISTINCT store) FILTER (mtd) AS stores_mtd,
       count(DISTINCT store) FILTER (lmtd) AS stores_lmtd
FROM lines l LEFT JOIN product_master m USING (productcode)
WHERE mtd OR lmtd GROUP BY l.productcode, m.productname"""
