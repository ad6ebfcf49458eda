"""Declared schemas of the warehouse tables read by the reports.

The warehouse publishes no DDL, so these are fixed here and every read is
conformed to them; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()

# The twelve numeric measures of a sales row, as stored.
SALES_MEASURES: tuple[str, ...] = (
    "amount", "quantity", "billnumber", "newcustbill", "newcustsale", "offersale",
    "offerqty", "gensale", "genqty", "otcsale", "otcqty", "brandedotcsale",
)

# Measures summed per store day, in scorecard order.
STORE_MEASURES: tuple[str, ...] = (
    "amount", "quantity", "gensale", "newcustsale", "billnumber", "newcustbill",
    "offerqty", "offersale", "otcqty", "otcsale",
)

# Measures summed per employee, in scorecard order.
EMPLOYEE_MEASURES: tuple[str, ...] = (
    "amount", "billnumber", "quantity", "offerqty", "offersale", "gensale", "otcqty", "otcsale",
)

SALES_DETAILS = T.StructType(
    [T.StructField("billdate", T.DateType()), T.StructField("alternatestorecode", _L),
     T.StructField("username", _S)]
    + [T.StructField(m, _D) for m in SALES_MEASURES]
    + [T.StructField("synced_at", T.TimestampType())]
)

OFFER_OTC_SALE = T.StructType([
    T.StructField("billdate", _S), T.StructField("alternatestorecode", _L),
    T.StructField("productcode", _L), T.StructField("productname", _S),
    T.StructField("quantity", _D),
])

TARGET_TILL_DEC = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("store", _L),
    T.StructField("daytargetmultiplier", _D),
])

OFFER_OTC_TARGET = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("store", _L),
    T.StructField("hdtarget", _D), T.StructField("offertarget", _D),
    T.StructField("otctarget", _D), T.StructField("generictarget", _D),
])

# Franchise targets; older extracts spell the last column ``otc ext``, which
# the reader turns into ``otc_ext``.
FOFO_TARGETS = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("store", _L),
    T.StructField("sale_ext", _D), T.StructField("offer_ext", _D),
    T.StructField("otc_ext", _D),
])

STORE_MASTER = T.StructType([
    T.StructField("storecode", _L), T.StructField("branch", _S),
    T.StructField("asms", _S), T.StructField("phonenumber", _D),
    T.StructField("row_seq", _L),
])

EMPLOYEEDATA = T.StructType([
    T.StructField("empcode", _S), T.StructField("empname", _S),
    T.StructField("wtspnumber", _D), T.StructField("row_seq", _L),
])

PRODUCT_MASTER = T.StructType([
    T.StructField("productcode", _L), T.StructField("productname", _S),
])

TABLES: dict[str, T.StructType] = {
    "sales_details": SALES_DETAILS,
    "offer_otc_sale": OFFER_OTC_SALE,
    "target_till_dec": TARGET_TILL_DEC,
    "offer_otc_target": OFFER_OTC_TARGET,
    "fofo_targets": FOFO_TARGETS,
    "store_master": STORE_MASTER,
    "employeedata": EMPLOYEEDATA,
    "product_master": PRODUCT_MASTER,
}
