"""DuckDB SQL of display text, card keys, card lines, directory, outbox and the daily run."""

from storepulse.plans.common_sql import EMPLOYEE_MASTER, phone
from storepulse.plans.employee_report_sql import DAILY_EMPLOYEE_SCORECARD_SQL
from storepulse.plans.store_report_sql import DAILY_STORE_SCORECARD_SQL

SUFFIXES = ("", "_mtd", "_lmtd")
STORE_MONEY = ("amount", "gensale", "newcustsale", "offersale", "otcsale", "sales_delta",
               "daytargetmultiplier")
EMPLOYEE_MONEY = ("amount", "gensale", "offersale", "otcsale")
EMPLOYEE_RATIOS = ("aov", "asp", "basket_size")

# Store card lines: (section, scorecard column) in display order.
STORE_LINES = (
    [("sales", c) for c in ("amount", "billnumber", "aov", "daytargetmultiplier", "achievement",
                            "sales_delta", "asp", "basket_size")]
    + [("generic", "gensale"), ("generic", "generic_contri")]
    + [("new_customer", c) for c in ("newcustsale", "newcustbill", "new_cust_contri")]
    + [("offer", c) for c in ("offerqty", "offertarget", "offersale", "offer_contri")]
    + [("otc", c) for c in ("otcqty", "otctarget", "otcsale", "otc_contri")]
    + [("products", f"prod_{c}") for c in (19233, 19343, 19344, 19345, 19346)])

# Employee card lines.
EMPLOYEE_LINES = (
    [("sales", c) for c in ("amount", "billnumber", "aov", "asp", "basket_size")]
    + [("generic", "gensale"), ("offer", "offerqty"), ("offer", "offersale"),
       ("otc", "otcqty"), ("otc", "otcsale")])


def _money(c: str) -> str:
    return f"format('{{:,}}', CAST({c} AS BIGINT))"


STORE_SCORECARD_DISPLAY_SQL = f"""WITH sc AS ({DAILY_STORE_SCORECARD_SQL})
SELECT store, strftime(date, '%d-%B-%Y') AS date_text,
       {", ".join(f"{_money(c + s)} AS {c + s}" for s in SUFFIXES for c in STORE_MONEY)}
FROM sc"""

EMPLOYEE_SCORECARD_DISPLAY_SQL = f"""WITH sc AS ({DAILY_EMPLOYEE_SCORECARD_SQL})
SELECT store, empcode, strftime(date, '%Y-%m-%d') AS date_text,
       {", ".join(f"{_money(c + s)} AS {c + s}" for s in SUFFIXES for c in EMPLOYEE_MONEY)},
       {", ".join(f"coalesce(CAST(CAST(trunc({c + s}) AS BIGINT) AS VARCHAR), 'n/a') AS {c + s}"
                  for s in SUFFIXES for c in EMPLOYEE_RATIOS)}
FROM sc"""

STORE_CARD_KEYS_SQL = f"""WITH sc AS ({DAILY_STORE_SCORECARD_SQL})
SELECT coalesce(branch, 'store-' || CAST(store AS VARCHAR)) AS card_key,
       max(store) AS store, count(*) AS stores
FROM sc GROUP BY 1"""

EMPLOYEE_CARD_KEYS_SQL = f"""WITH sc AS ({DAILY_EMPLOYEE_SCORECARD_SQL})
SELECT CAST(empcode AS VARCHAR) AS card_key, empcode, max(store) AS store, count(*) AS stores
FROM sc GROUP BY empcode"""


def _lines_sql(scorecard: str, keys: str, lines) -> str:
    parts = [
        f"SELECT {keys}, CAST({i} AS INTEGER) AS line, '{sec}' AS section, '{col}' AS parameter, "
        f"CAST({col} AS DOUBLE) AS day, CAST({col}_mtd AS DOUBLE) AS mtd, "
        f"CAST({col}_lmtd AS DOUBLE) AS lmtd FROM sc"
        for i, (sec, col) in enumerate(lines, start=1)
    ]
    return f"WITH sc AS ({scorecard})\n" + "\nUNION ALL\n".join(parts)


STORE_SCORECARD_LINES_SQL = _lines_sql(DAILY_STORE_SCORECARD_SQL, "store", STORE_LINES)
EMPLOYEE_SCORECARD_LINES_SQL = _lines_sql(DAILY_EMPLOYEE_SCORECARD_SQL, "store, empcode",
                                          EMPLOYEE_LINES)

_DIRECTORY = f"""{EMPLOYEE_MASTER},
st AS (SELECT coalesce(branch, 'store-' || CAST(storecode AS VARCHAR)) AS card_key,
              {phone("phonenumber")} AS phone,
              row_number() OVER (PARTITION BY coalesce(branch, 'store-' || CAST(storecode AS VARCHAR))
                                 ORDER BY row_seq DESC) AS rn
       FROM store_master),
emps AS (SELECT CAST(empcode AS VARCHAR) AS card_key, 'employee' AS kind,
                latest_wtspnumber AS phone FROM emp_master),
directory AS (
  SELECT * FROM emps
  UNION ALL
  SELECT card_key, 'store' AS kind, phone FROM st
  WHERE rn = 1 AND card_key NOT IN (SELECT card_key FROM emps))"""

RECIPIENT_DIRECTORY_SQL = f"""WITH {_DIRECTORY}
SELECT * FROM directory"""

DELIVERY_OUTBOX_SQL = f"""WITH {_DIRECTORY},
ssc AS ({DAILY_STORE_SCORECARD_SQL}),
esc AS ({DAILY_EMPLOYEE_SCORECARD_SQL}),
cards AS (
  SELECT DISTINCT coalesce(branch, 'store-' || CAST(store AS VARCHAR)) AS card_key, 'store' AS kind FROM ssc
  UNION ALL
  SELECT DISTINCT CAST(empcode AS VARCHAR), 'employee' FROM esc)
SELECT d.card_key, d.kind, d.phone,
       EXISTS (SELECT 1 FROM cards c WHERE c.card_key = d.card_key AND c.kind = d.kind) AS has_card,
       CAST(json_object('campaignName', 'daily_report_card', 'destination', d.phone,
                        'userName', d.phone,
                        'media', json_object('url', 'https://reports.example.com/cards/' || d.card_key || '.png',
                                             'filename', d.card_key || '.png')) AS VARCHAR) AS payload
FROM directory d"""

DAILY_REPORT_RUN_SQL = f"""SELECT 'store_scorecard' AS kind, (SELECT count(*) FROM ({DAILY_STORE_SCORECARD_SQL})) AS rows
UNION ALL SELECT 'employee_scorecard', (SELECT count(*) FROM ({DAILY_EMPLOYEE_SCORECARD_SQL}))
UNION ALL SELECT 'store_cards', (SELECT count(*) FROM ({STORE_CARD_KEYS_SQL}))
UNION ALL SELECT 'employee_cards', (SELECT count(*) FROM ({EMPLOYEE_CARD_KEYS_SQL}))
UNION ALL SELECT 'outbox', (SELECT count(*) FROM ({RECIPIENT_DIRECTORY_SQL}))"""

__all__ = ["STORE_SCORECARD_DISPLAY_SQL", "EMPLOYEE_SCORECARD_DISPLAY_SQL", "STORE_CARD_KEYS_SQL",
           "EMPLOYEE_CARD_KEYS_SQL", "STORE_SCORECARD_LINES_SQL", "EMPLOYEE_SCORECARD_LINES_SQL",
           "RECIPIENT_DIRECTORY_SQL", "DELIVERY_OUTBOX_SQL", "DAILY_REPORT_RUN_SQL"]
