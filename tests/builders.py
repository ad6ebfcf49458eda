"""Writes small warehouse tables that a test builds, row by row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import DoubleType

from storepulse.schemas import TABLES


def sale(billdate: str, store, username, amount=0.0, quantity=0.0, billnumber=0.0, **more):
    """One sales row; measures not given are 0."""
    row = {"billdate": dt.date.fromisoformat(billdate), "alternatestorecode": store,
           "username": username, "amount": amount, "quantity": quantity, "billnumber": billnumber}
    for m in ("newcustbill", "newcustsale", "offersale", "offerqty", "gensale", "genqty",
              "otcsale", "otcqty", "brandedotcsale"):
        row[m] = more.pop(m, 0.0)
    row["synced_at"] = more.pop("synced_at", dt.datetime.fromisoformat(billdate + "T20:00:00"))
    assert not more, more
    return row


def as_field_value(field, value):
    if value is not None and isinstance(field.dataType, DoubleType):
        return float(value)
    return value


def write_tables(spark, root: str, tables: dict[str, list[dict]]) -> str:
    """Writes every warehouse table below ``root``; tables not given are empty."""
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(as_field_value(f, r.get(f.name)) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
