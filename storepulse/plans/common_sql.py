"""DuckDB SQL fragments shared by the SQL statements of the reports.

The statements restate what each report returns in plain SQL over the
warehouse tables registered as views under their own names.  They are
written independently of the Spark plans (three slices and joins where the
plans fuse periods) so that comparing the two checks the plans.  Every
statement names its report date once, in the ``params`` clause below:
the latest bill date of the sales table, the jobs' default.
"""

from __future__ import annotations

import datetime as dt

# The report-date clause each statement starts with.
PARAMS = "WITH params AS (SELECT max(billdate) AS d FROM sales_details)"


def with_report_date(sql: str, report_date: dt.date) -> str:
    """The statement with its report date fixed to ``report_date``, in every
    nested statement."""
    return sql.replace(PARAMS, f"WITH params AS (SELECT DATE '{report_date.isoformat()}' AS d)")


# ASCII white space trimmed from codes, logins and date text.
WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

# Period bounds of the report date.
BOUNDS = """bounds AS (
  SELECT d,
         CAST(date_trunc('month', d) AS DATE) AS mtd_start,
         CAST(date_trunc('month', d - INTERVAL 1 MONTH) AS DATE) AS lmtd_start,
         CAST(d - INTERVAL 1 MONTH AS DATE) AS lmtd_end,
         CAST(date_trunc('month', d) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
  FROM params)"""


def whole(col: str) -> str:
    """A measure truncated toward zero, NULL as 0."""
    return f"coalesce(CAST(trunc({col}) AS BIGINT), 0)"


def cents(col: str) -> str:
    """A double as exact cents, NULL as 0."""
    return f"CAST(coalesce({col}, 0) AS DECIMAL(18,2))"


def ratio(num: str, den: str, places: int | None = 2, percent: bool = False) -> str:
    """num/den rounded half to even; 0/0 is 0, other x/0 NULL."""
    q = f"(CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE))"
    if percent:
        q = f"({q} * 100)"
    if places is None:
        r = f"CAST(trunc({q}) AS DOUBLE)"
    else:
        r = f"(round_even({q} * {10 ** places}, 0) / {10 ** places})"
    return (f"(CASE WHEN {num} = 0 AND {den} = 0 THEN 0.0 WHEN {den} = 0 THEN NULL "
            f"ELSE {r} + 0.0 END)")


def code_of(text: str) -> str:
    """An employee code text as BIGINT: trimmed, E107 as 107, digits only."""
    t = f"trim({text}, {WS})"
    t = f"(CASE WHEN {t} = 'E107' THEN '107' ELSE {t} END)"
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END)"


def bill_date(text: str) -> str:
    """Bill-date text parsed from its first ten trimmed characters."""
    head = f"substr(trim({text}, {WS}), 1, 10)"
    return (f"(CASE WHEN regexp_matches({head}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END)")


def phone(col: str) -> str:
    """A numeric phone as digits."""
    return f"CAST(CAST(trunc({col}) AS BIGINT) AS VARCHAR)"


SALES_MEASURES = ("amount", "quantity", "billnumber", "newcustbill", "newcustsale", "offersale",
                  "offerqty", "gensale", "genqty", "otcsale", "otcqty", "brandedotcsale")
STORE_MEASURES = ("amount", "quantity", "gensale", "newcustsale", "billnumber", "newcustbill",
                  "offerqty", "offersale", "otcqty", "otcsale")
EMPLOYEE_MEASURES = ("amount", "billnumber", "quantity", "offerqty", "offersale", "gensale",
                     "otcqty", "otcsale")
TRACKED = (19233, 19343, 19344, 19345, 19346)
PRODUCTS = tuple(f"prod_{c}" for c in TRACKED)

# Typed sales rows with a store.
SALES_ROWS = f"""sales_rows AS (
  SELECT billdate, alternatestorecode AS store, username,
         {", ".join(f"{whole(m)} AS {m}" for m in SALES_MEASURES)},
         CAST(synced_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS synced_at
  FROM sales_details WHERE alternatestorecode IS NOT NULL)"""

# Product lines with a readable bill date.
PRODUCT_LINES = f"""product_lines AS (
  SELECT {bill_date("billdate")} AS billdate, alternatestorecode AS store, productcode,
         productname, coalesce(quantity, 0.0) AS quantity
  FROM offer_otc_sale WHERE {bill_date("billdate")} IS NOT NULL)"""

# Store day sums over all dates.
STORE_DAILY = f"""store_daily AS (
  SELECT billdate, store, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in STORE_MEASURES)}
  FROM sales_rows GROUP BY billdate, store)"""

# Tracked-product quantities per store day, exact cents.
PRODUCT_DAILY = f"""product_daily AS (
  SELECT billdate, store,
         {", ".join(f"sum(CASE WHEN productcode = {c} THEN {cents('quantity')} ELSE 0 END) AS prod_{c}" for c in TRACKED)}
  FROM product_lines WHERE productcode IN ({", ".join(str(c) for c in TRACKED)})
  GROUP BY billdate, store)"""


def unified_targets_cte(where: str = "TRUE") -> str:
    """Unified company and franchise targets of the dates satisfying ``where``
    (on a column ``date``)."""
    return f"""ttd AS (SELECT DISTINCT * FROM target_till_dec WHERE {where}),
oot AS (SELECT DISTINCT * FROM offer_otc_target WHERE {where}),
ff AS (SELECT DISTINCT * FROM fofo_targets WHERE {where}),
sales_t AS (
  SELECT date, store, sum({whole('daytargetmultiplier')}) AS daytargetmultiplier
  FROM ttd GROUP BY date, store),
cat_t AS (
  SELECT date, store, sum({whole('hdtarget')}) AS hdtarget, sum({whole('offertarget')}) AS offertarget,
         sum({whole('otctarget')}) AS otctarget, sum({whole('generictarget')}) AS generictarget
  FROM oot GROUP BY date, store),
company AS (
  SELECT s.date, s.store, s.daytargetmultiplier,
         CAST(coalesce(c.offertarget, 0) AS DECIMAL(18,2)) AS offertarget,
         CAST(coalesce(c.otctarget, 0) AS DECIMAL(18,2)) AS otctarget,
         CAST(coalesce(c.hdtarget, 0) AS BIGINT) AS hdtarget,
         CAST(coalesce(c.generictarget, 0) AS BIGINT) AS generictarget
  FROM sales_t s LEFT JOIN cat_t c ON s.date = c.date AND s.store = c.store),
franchise AS (
  SELECT date, store, sum({whole('sale_ext')}) AS daytargetmultiplier,
         sum({cents('offer_ext')}) AS offertarget, sum({cents('otc_ext')}) AS otctarget,
         CAST(0 AS BIGINT) AS hdtarget, CAST(0 AS BIGINT) AS generictarget
  FROM ff GROUP BY date, store),
targets AS (
  SELECT date, store, CAST(sum(daytargetmultiplier) AS BIGINT) AS daytargetmultiplier,
         CAST(sum(offertarget) AS DECIMAL(18,2)) AS offertarget,
         CAST(sum(otctarget) AS DECIMAL(18,2)) AS otctarget,
         CAST(sum(hdtarget) AS BIGINT) AS hdtarget, CAST(sum(generictarget) AS BIGINT) AS generictarget
  FROM (SELECT * FROM company UNION ALL SELECT * FROM franchise) GROUP BY date, store)"""


# Store day facts over all dates (needs sales_rows, product_lines, store_daily,
# product_daily and the targets clause).
FACTS = f"""facts AS (
  SELECT t.date, t.store, t.daytargetmultiplier, t.offertarget, t.otctarget, t.hdtarget,
         t.generictarget, {", ".join(f"s.{m}" for m in STORE_MEASURES)},
         {", ".join(f"CAST(coalesce(p.{c}, 0) AS DECIMAL(18,2)) AS {c}" for c in PRODUCTS)}
  FROM targets t JOIN store_daily s ON t.date = s.billdate AND t.store = s.store
  LEFT JOIN product_daily p ON t.date = p.billdate AND t.store = p.store)"""

FACTS_ALL = ",\n".join([SALES_ROWS, PRODUCT_LINES, STORE_DAILY, PRODUCT_DAILY,
                        unified_targets_cte(), FACTS])

# Employee day sums of company stores, with usable codes.
EMPLOYEE_DAILY = f"""emp_rows AS (
  SELECT *, {code_of("split_part(username, '_', 1)")} AS empcode FROM sales_rows
  WHERE store < 100 AND username IS NOT NULL),
emp_daily AS (
  SELECT billdate, store, empcode,
         {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in EMPLOYEE_MEASURES)}
  FROM emp_rows WHERE empcode IS NOT NULL GROUP BY billdate, store, empcode)"""

# The employee master, first and last rows by row_seq.
EMPLOYEE_MASTER = f"""emp_coded AS (
  SELECT *, {code_of("empcode")} AS code FROM employeedata),
emp_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY row_seq) AS rn_first,
         row_number() OVER (PARTITION BY code ORDER BY row_seq DESC) AS rn_last,
         count(*) OVER (PARTITION BY code) AS n
  FROM emp_coded WHERE code IS NOT NULL),
emp_master AS (
  SELECT f.code AS empcode, f.empname, {phone("f.wtspnumber")} AS wtspnumber,
         {phone("l.wtspnumber")} AS latest_wtspnumber, CAST(f.n AS BIGINT) AS rows
  FROM emp_ranked f JOIN emp_ranked l ON f.code = l.code AND f.rn_first = 1 AND l.rn_last = 1)"""
