"""Warehouse tables conformed to their declared schemas.

Tables are read lazily; filters and column selections applied later reach
the Parquet scan (or the JDBC query) through Catalyst's pushdown.
"""

from __future__ import annotations

import copy
import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from storepulse.schemas import FOFO_TARGETS, TABLES
from storepulse.sources.slices import TableSlice


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replaces spaces in column names with ``_`` (``otc ext`` becomes ``otc_ext``)."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the declared columns by name, cast to the declared types.

    Column names are matched after :func:`sanitize_names`; a declared column
    the source lacks is NULL.
    """
    df = sanitize_names(df)
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lies below ``root``: ``<root>/<name>.<format>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Reads one warehouse table with its declared schema.

    Parquet and ORC are read with the declared schema directly, so no schema
    is inferred and pushdown applies.  Text formats (CSV with a header line,
    JSON) are read as text and conformed by column name.  Franchise targets
    accept the older column spelling ``otc ext``.
    """
    schema = TABLES[name]
    defaults = {"header": "true"} if fmt == "csv" else {}
    reader = spark.read.options(**{**defaults, **(options or {})})
    path = table_path(root, name, fmt)
    if fmt in ("parquet", "orc"):
        if name == "fofo_targets":
            legacy = T.StructType(FOFO_TARGETS.fields + [T.StructField("otc ext", T.DoubleType())])
            df = reader.schema(legacy).format(fmt).load(path)
            return df.select(
                *[F.col(c) for c in ("date", "store", "sale_ext", "offer_ext")],
                F.coalesce(F.col("otc_ext"), F.col("`otc ext`")).alias("otc_ext"))
        return reader.schema(schema).format(fmt).load(path)
    if fmt in ("csv", "json"):
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        raw = reader.format(fmt).load(path)
        return conform(raw, text).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return conform(reader.format(fmt).load(path), schema)


def jdbc_options(url: str, table: str, properties: Mapping[str, str] | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None,
                 num_partitions: int | None = None) -> dict[str, str]:
    """The JDBC reader options for one table.

    With ``partition_column`` the read is split into ``num_partitions``
    (default 8) range queries over ``[lower_bound, upper_bound]``; the bounds
    only set the slice width, rows outside them land in the first and last
    slice, so none are lost.
    """
    opts = {"url": url, "dbtable": table}
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound),
                     "numPartitions": str(num_partitions or 8)})
    return opts


def read_jdbc_table(spark: SparkSession, url: str, name: str, table: str | None = None,
                    properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    predicates: Sequence[str] | None = None) -> DataFrame:
    """Reads a warehouse table over JDBC, conformed to the declared schema of ``name``.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries; with ``predicates`` into one query for
    each of these conditions, of which every row must meet one.  Filters on the result
    are pushed into the SQL sent to the database.
    """
    if predicates:
        text = {k: str(v) for k, v in (properties or {}).items()}
        df = spark.read.jdbc(url, table or name, predicates=list(predicates), properties=text)
    else:
        opts = jdbc_options(url, table or name, properties, partition_column, lower_bound,
                            upper_bound, num_partitions)
        df = spark.read.format("jdbc").options(**opts).load()
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, TABLES[name])


#: Tables that grow with every bill and are never read over a single connection.
LARGE_TABLES = ("sales_details", "offer_otc_sale")


class Warehouse:
    """The seven warehouse tables of one source, read on first use."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]

    @property
    def sales_details(self) -> DataFrame:
        return self.table("sales_details")

    @property
    def offer_otc_sale(self) -> DataFrame:
        return self.table("offer_otc_sale")

    @property
    def target_till_dec(self) -> DataFrame:
        return self.table("target_till_dec")

    @property
    def offer_otc_target(self) -> DataFrame:
        return self.table("offer_otc_target")

    @property
    def fofo_targets(self) -> DataFrame:
        return self.table("fofo_targets")

    @property
    def store_master(self) -> DataFrame:
        return self.table("store_master")

    @property
    def employeedata(self) -> DataFrame:
        return self.table("employeedata")

    @property
    def product_master(self) -> DataFrame:
        return self.table("product_master")

    def as_of(self, moment: dt.datetime) -> Warehouse:
        """The same tables with only the sales rows that had arrived by ``moment`` (UTC).

        The other tables carry no load time and stay whole.
        """
        earlier = copy.copy(self)
        earlier._cache = {**self._cache, "sales_details": self.sales_details.where(
            F.col("synced_at") <= F.lit(moment))}
        return earlier

    def latest_bill_date(self) -> dt.date | None:
        """The latest bill date of the sales table: the default report date."""
        return self.sales_details.agg(F.max("billdate")).first()[0]


class JdbcWarehouse(Warehouse):
    """The seven tables read from a database over JDBC.

    ``tables`` maps a table name to the database table when they differ.  For a
    parallel read, which the tables in ``LARGE_TABLES`` need, ``slices`` maps a
    table name to its :func:`storepulse.sources.slices.balanced_slices`, as cut on the last
    load, or ``partitioning`` maps it to ``(column, lower, upper, parts)`` for
    ranges of equal width.  Every batch job accepts this in place of a folder, and its date
    filters become part of the SQL sent to the database.
    """

    def __init__(self, spark: SparkSession, url: str,
                 properties: Mapping[str, str] | None = None,
                 tables: Mapping[str, str] | None = None,
                 partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
                 slices: Mapping[str, Sequence[TableSlice]] | None = None):
        super().__init__(spark, url, fmt="jdbc")
        self.url = url
        self.properties = dict(properties or {})
        self.tables = dict(tables or {})
        self.partitioning = dict(partitioning or {})
        self.slices = dict(slices or {})

    def read_arguments(self, name: str) -> dict:
        """The arguments of :func:`read_jdbc_table` for table ``name``."""
        args = {"table": self.tables.get(name, name), "properties": self.properties}
        if self.slices.get(name):
            return {**args, "predicates": [s.predicate() for s in self.slices[name]]}
        part = self.partitioning.get(name)
        if part is None and name in LARGE_TABLES:
            raise ValueError(f"{name} is too large for one connection: name its slices")
        if part is not None:
            col, lo, hi, n = part
            args.update(partition_column=col, lower_bound=lo, upper_bound=hi,
                        num_partitions=n)
        return args

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_jdbc_table(self.spark, self.url, name,
                                                **self.read_arguments(name))
        return self._cache[name]


def open_warehouse(spark: SparkSession, source: str | Warehouse) -> Warehouse:
    """The warehouse in a folder of Parquet tables, or ``source`` itself if it is one."""
    return source if isinstance(source, Warehouse) else Warehouse(spark, source)
