"""Compares a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("sales_details", "offer_otc_sale", "target_till_dec", "offer_otc_target",
          "fofo_targets", "store_master", "employeedata", "product_master")


def data_dir(name: str) -> str:
    """A folder of test tables below ``TEST_DATA_DIR`` (``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the warehouse tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def differences(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the statement's rows, as text."""
    expected_rel = con.sql(sql)
    exp_cols = list(expected_rel.columns)
    got_cols = list(spark_df.columns)
    problems = []
    if exp_cols != got_cols:
        problems.append(f"columns differ: spark {got_cols} vs sql {exp_cols}")
        return problems
    got = normalized(spark_df.collect())
    exp = normalized(expected_rel.fetchall())
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(exp)}")
    from collections import Counter
    cg, ce = Counter(got), Counter(exp)
    extra = list((cg - ce).elements())[:limit]
    missing = list((ce - cg).elements())[:limit]
    for r in extra:
        problems.append(f"only in spark: {r}")
    for r in missing:
        problems.append(f"only in sql:   {r}")
    return problems


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
