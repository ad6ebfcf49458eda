"""Report presentation: display text, card keys, card lines and HTML cards.

Cards are one projection over the scorecard: each card is a ``concat`` of
literal markup and escaped cell text, so rendering runs in the executors
like any other column expression.  A card key shared by several scorecard
rows (a branch name used twice, an employee selling in two stores) gets one
card, drawn from the row with the highest store code.
"""

from __future__ import annotations

import html

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from storepulse.config import TRACKED_PRODUCTS
from storepulse.functions.sqltext import ident, string_literal
from storepulse.functions.text import (
    HTML_ENTITIES, card_key_for_store, money_text, whole_number_text,
)

PERIOD_SUFFIXES = ("", "_mtd", "_lmtd")


@dataclass(frozen=True)
class Line:
    """One display line of a card: a scorecard column shown for three periods."""

    section: str
    parameter: str
    label: str
    kind: str  # money, count, whole, ratio, percent or truncated


SECTION_TITLES = {"sales": "Sales", "generic": "Generic", "new_customer": "New Customer",
                  "offer": "Offer", "otc": "OTC", "products": "Tracked products"}


def tracked_product_labels(products_table: DataFrame,
                           products: Sequence[int] = TRACKED_PRODUCTS) -> dict[int, str]:
    """The card label of each tracked product: its most frequent name spelling
    among ``products_table``'s lines (typically those of the report's periods).

    Names are trimmed and their runs of blanks made single before counting;
    ties go to the alphabetically last spelling.  The result has at most one
    entry per tracked code, so it is small whatever the table's size.
    """
    name = F.regexp_replace(F.trim(F.col("productname")), r"\s+", " ")
    spellings = (products_table.where(F.col("productcode").isin(list(products))
                                      & F.col("productname").isNotNull())
                 .select("productcode", name.alias("name"))
                 .groupBy("productcode", "name").agg(F.count(F.lit(1)).alias("n")))
    best = spellings.groupBy("productcode").agg(
        F.max_by("name", F.struct("n", "name")).alias("name"))
    return {r.productcode: r.name for r in best.collect()}


def store_layout(products: Sequence[int] = TRACKED_PRODUCTS,
                 labels: Mapping[int, str] | None = None) -> list[Line]:
    """The 26 lines of a store card, in display order.

    ``labels`` names the tracked products; a product without one shows its code.
    """
    labels = labels or {}
    return [
        Line("sales", "amount", "Sales", "money"),
        Line("sales", "billnumber", "Total Bills", "count"),
        Line("sales", "aov", "AOV", "whole"),
        Line("sales", "daytargetmultiplier", "Target", "money"),
        Line("sales", "achievement", "Target Achievement %", "percent"),
        Line("sales", "sales_delta", "Target Delta", "money"),
        Line("sales", "asp", "ASP", "ratio"),
        Line("sales", "basket_size", "Basket Size", "ratio"),
        Line("generic", "gensale", "Generic Sales", "money"),
        Line("generic", "generic_contri", "Generic Contribution %", "percent"),
        Line("new_customer", "newcustsale", "New Customer Sales", "money"),
        Line("new_customer", "newcustbill", "New Customer Bills", "count"),
        Line("new_customer", "new_cust_contri", "New Customer Contribution %", "percent"),
        Line("offer", "offerqty", "Offer Qty", "count"),
        Line("offer", "offertarget", "Offer Target", "count"),
        Line("offer", "offersale", "Offer Sales", "money"),
        Line("offer", "offer_contri", "Offer Contribution %", "percent"),
        Line("otc", "otcqty", "OTC Qty", "count"),
        Line("otc", "otctarget", "OTC Target", "count"),
        Line("otc", "otcsale", "OTC Sales", "money"),
        Line("otc", "otc_contri", "OTC Contribution %", "percent"),
        *[Line("products", f"prod_{c}", labels.get(c, f"Product {c}"), "count") for c in products],
    ]


EMPLOYEE_LAYOUT: list[Line] = [
    Line("sales", "amount", "Sales", "money"),
    Line("sales", "billnumber", "Total Bills", "count"),
    Line("sales", "aov", "AOV", "truncated"),
    Line("sales", "asp", "ASP", "truncated"),
    Line("sales", "basket_size", "Basket Size", "truncated"),
    Line("generic", "gensale", "Generic Sales", "money"),
    Line("offer", "offerqty", "Offer Qty", "count"),
    Line("offer", "offersale", "Offer Sales", "money"),
    Line("otc", "otcqty", "OTC Qty", "count"),
    Line("otc", "otcsale", "OTC Sales", "money"),
]

# Money columns of the store and employee display text, without period suffix.
STORE_MONEY = ("amount", "gensale", "newcustsale", "offersale", "otcsale", "sales_delta",
               "daytargetmultiplier")
EMPLOYEE_MONEY = ("amount", "gensale", "offersale", "otcsale")
EMPLOYEE_RATIOS = ("aov", "asp", "basket_size")


def cell_text(column: str, kind: str) -> str:
    """SQL text of one card cell's display text; a missing value shows ``n/a``."""
    c = ident(column)
    text = {
        "money": f"format_number(CAST({c} AS BIGINT), 0)",
        "count": f"CAST(CAST({c} AS BIGINT) AS STRING)",
        "whole": f"format_number({c}, 0)",
        "ratio": f"format_number({c}, 2)",
        "percent": f"concat(format_number({c}, 2), ' %')",
        "truncated": f"CAST(CAST({c} AS BIGINT) AS STRING)",
    }[kind]
    return f"coalesce({text}, 'n/a')"


def escaped(expr: str) -> str:
    """SQL text escaping ``expr`` for HTML; NULL becomes the empty string."""
    out = f"coalesce(CAST({expr} AS STRING), '')"
    for ch, entity in HTML_ENTITIES:
        out = f"replace({out}, {string_literal(ch)}, {string_literal(entity)})"
    return out


# --- display text -----------------------------------------------------------------

def store_scorecard_display(scorecard: DataFrame) -> DataFrame:
    """Store scorecard money as text with thousands separators, and a long date."""
    return scorecard.select(
        "store", F.date_format("date", "dd-MMMM-yyyy").alias("date_text"),
        *[money_text(F.col(c + s)).alias(c + s) for s in PERIOD_SUFFIXES for c in STORE_MONEY])


def employee_scorecard_display(scorecard: DataFrame) -> DataFrame:
    """Employee scorecard money as text and ratios as truncated whole numbers."""
    return scorecard.select(
        "store", "empcode", F.date_format("date", "yyyy-MM-dd").alias("date_text"),
        *[money_text(F.col(c + s)).alias(c + s) for s in PERIOD_SUFFIXES for c in EMPLOYEE_MONEY],
        *[whole_number_text(F.col(c + s)).alias(c + s)
          for s in PERIOD_SUFFIXES for c in EMPLOYEE_RATIOS])


# --- card keys --------------------------------------------------------------------

def with_store_card_key(scorecard: DataFrame) -> DataFrame:
    return scorecard.withColumn("card_key", card_key_for_store(F.col("branch"), F.col("store")))


def with_employee_card_key(scorecard: DataFrame) -> DataFrame:
    return scorecard.withColumn("card_key", F.col("empcode").cast("string"))


def store_card_keys(scorecard: DataFrame) -> DataFrame:
    """Each store card key with the store it is drawn from and the rows sharing it."""
    return with_store_card_key(scorecard).groupBy("card_key").agg(
        F.max("store").alias("store"), F.count(F.lit(1)).alias("stores"))


def employee_card_keys(scorecard: DataFrame) -> DataFrame:
    """Each employee card key with the store row it is drawn from."""
    return with_employee_card_key(scorecard).groupBy("card_key").agg(
        F.max("empcode").alias("empcode"), F.max("store").alias("store"),
        F.count(F.lit(1)).alias("stores"))


def _one_row_per_key(keyed: DataFrame) -> DataFrame:
    """The row with the highest store code of each card key."""
    cols = [c for c in keyed.columns if c != "card_key"]
    picked = keyed.groupBy("card_key").agg(F.max_by(F.struct(*cols), F.col("store")).alias("row"))
    return picked.select("card_key", "row.*")


def store_card_rows(scorecard: DataFrame) -> DataFrame:
    """The scorecard row that each store card is drawn from, with its ``card_key``."""
    return _one_row_per_key(with_store_card_key(scorecard))


def employee_card_rows(scorecard: DataFrame) -> DataFrame:
    """The scorecard row that each employee card is drawn from, with its ``card_key``."""
    return _one_row_per_key(with_employee_card_key(scorecard))


# --- card lines -------------------------------------------------------------------

def _lines(scorecard: DataFrame, keys: Sequence[str], layout: Sequence[Line]) -> DataFrame:
    structs = [
        F.struct(F.lit(i).alias("line"), F.lit(ln.section).alias("section"),
                 F.lit(ln.parameter).alias("parameter"),
                 *[F.col(ln.parameter + s).cast("double").alias(p)
                   for s, p in zip(PERIOD_SUFFIXES, ("day", "mtd", "lmtd"))])
        for i, ln in enumerate(layout, start=1)
    ]
    return scorecard.select(*keys, F.inline(F.array(*structs)))


def store_scorecard_lines(scorecard: DataFrame,
                          products: Sequence[int] = TRACKED_PRODUCTS) -> DataFrame:
    """The store scorecard as 26 ordered display lines per store."""
    return _lines(scorecard, ["store"], store_layout(products))


def employee_scorecard_lines(scorecard: DataFrame) -> DataFrame:
    """The employee scorecard as 10 ordered display lines per (store, employee)."""
    return _lines(scorecard, ["store", "empcode"], EMPLOYEE_LAYOUT)


# --- HTML cards -------------------------------------------------------------------

_STYLE = ("body{font-family:Arial,sans-serif;margin:0;padding:16px;width:680px}"
          "h1{font-size:20px;text-align:center;margin:4px 0 12px}"
          ".hdr{display:flex;justify-content:space-between;margin:4px 0}"
          "table{border-collapse:collapse;width:100%;margin-top:10px}"
          "th,td{border:1px solid #999;padding:4px 6px;text-align:right;font-size:13px}"
          "th{background:#1f4e79;color:#fff}td.sec{text-align:center;font-weight:bold}"
          "td.lbl{text-align:left}")


def _table(layout: Sequence[Line]) -> list[str]:
    parts = [string_literal("<table><thead><tr><th>Type</th><th>Parameter</th>"
                            "<th>Day</th><th>MTD</th><th>LMTD</th></tr></thead><tbody>")]
    spans: dict[str, int] = {}
    for ln in layout:
        spans[ln.section] = spans.get(ln.section, 0) + 1
    seen: set[str] = set()
    for ln in layout:
        head = "<tr>"
        if ln.section not in seen:
            seen.add(ln.section)
            head += (f'<td class="sec" rowspan="{spans[ln.section]}">'
                     f"{SECTION_TITLES[ln.section]}</td>")
        parts.append(string_literal(f'{head}<td class="lbl">{html.escape(ln.label)}</td>'))
        for s in PERIOD_SUFFIXES:
            parts += ["'<td>'", escaped(cell_text(ln.parameter + s, ln.kind)), "'</td>'"]
        parts.append("'</tr>'")
    parts.append("'</tbody></table>'")
    return parts


def _document(title: str, header: list[str], layout: Sequence[Line]) -> Column:
    """The whole card as one ``concat`` expression."""
    opening = string_literal(
        f'<!DOCTYPE html><html><head><meta charset="utf-8"><title>{title}</title>'
        f"<style>{_STYLE}</style></head><body><h1>{title}</h1>")
    parts = [opening, *header, *_table(layout), "'</body></html>'"]
    return F.expr("concat(" + ", ".join(parts) + ")")


def _pair(label_a: str, a: str, label_b: str, b: str) -> list[str]:
    return [string_literal(f'<div class="hdr"><strong>{label_a}: '), escaped(a),
            string_literal(f"</strong><strong>{label_b}: "), escaped(b),
            "'</strong></div>'"]


def store_report_cards(scorecard: DataFrame, products: Sequence[int] = TRACKED_PRODUCTS,
                       labels: Mapping[int, str] | None = None) -> DataFrame:
    """One HTML card per store card key: (card_key, date, store, html)."""
    rows = store_card_rows(scorecard)
    header = (_pair("Date", "date_format(`date`, 'dd-MMMM-yyyy')", "Store Name", "`branch`")
              + _pair("ASM/CSM Name", "`asms`", "Store Code", "`store`"))
    doc = _document("Store Level Daily Report", header, store_layout(products, labels))
    return rows.select("card_key", "date", "store", doc.alias("html"))


def employee_report_cards(scorecard: DataFrame) -> DataFrame:
    """One HTML card per employee code: (card_key, date, empcode, store, html)."""
    rows = employee_card_rows(scorecard)
    header = (_pair("Date", "date_format(`date`, 'yyyy-MM-dd')", "Employee Name", "`empname`")
              + _pair("Employee Code", "`empcode`", "ASM/CSM Name", "`asms`")
              + [string_literal('<div class="hdr"><strong>Store Name: '), escaped("`branch`"),
                 "'</strong></div>'"])
    doc = _document("Employee Level Daily Report", header, EMPLOYEE_LAYOUT)
    return rows.select("card_key", "date", "empcode", "store", doc.alias("html"))
