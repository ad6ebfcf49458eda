"""The load step: raw warehouse extracts into typed tables that every report can read.

Each table is read once and each of its rows goes to one of two places: the
loaded table, or the rows set aside because no report can use them, with the
reason as their ``outcome``.  Loaded product lines carry a real bill date and
loaded employees a numeric code; rows set aside keep their original values.
Loaded sales and product lines are sorted by bill date within each file, so
a report's date filter skips most of a file.

All tables of a load lie below ``<root>/intake/run=<run id>`` and are
published by one marker, so readers see a whole load or the one before it.  A
rerun replaces the earlier load; nothing is deleted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from storepulse.config import CODE_ALIASES
from storepulse.functions.dates import bill_date_from_text
from storepulse.functions.text import normalized_code
from storepulse.schemas import TABLES
from storepulse.sources.snapshots import HadoopFiles, new_run_id
from storepulse.sources.warehouse import Warehouse

LOADED = "loaded"
#: Why rows are set aside.
OUTCOMES = ("missing_store", "unreadable_date", "unusable_code", "repeated_row")
TARGET_TABLES = ("target_till_dec", "offer_otc_target", "fofo_targets")
#: Columns that change type when loaded; rows set aside keep the text under ``raw_<name>``.
RETYPED: dict[str, tuple[str, T.DataType]] = {
    "offer_otc_sale": ("billdate", T.DateType()), "employeedata": ("empcode", T.LongType()),
}
#: Copies of one row that are written back from a single array.
COPIES_AT_ONCE = 10_000
#: Groups of bill dates that meet before they are sorted. Spark writes up to 200 straight to
#: disk, without holding a task's rows; groups too large for one task are split.
DATE_GROUPS = 64


def loaded_schema(name: str) -> T.StructType:
    """The schema of table ``name`` once loaded."""
    column, kind = RETYPED.get(name, (None, None))
    return T.StructType([T.StructField(f.name, kind if f.name == column else f.dataType)
                         for f in TABLES[name].fields])


def _retyped(df: DataFrame, name: str, value: Column, reason: str) -> DataFrame:
    """The column in its loaded type; where ``value`` is NULL the row is set aside with its text."""
    column = RETYPED[name][0]
    usable = value.isNotNull()
    return df.select(
        *[(value if c == column else F.col(c)).alias(c) for c in df.columns],
        F.when(~usable, F.col(column)).alias("raw_" + column),
        F.when(usable, LOADED).otherwise(reason).alias("outcome"))


def _without_copies(df: DataFrame) -> DataFrame:
    """One of each group of identical rows as loaded, every other copy set aside."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    # Copies are counted, not moved; a row with millions of them is written back in steps.
    stepped = counted.withColumn("first", F.explode(F.expr(f"sequence(0L, copies - 1, {COPIES_AT_ONCE}L)")))
    each = stepped.withColumn("copy", F.explode(F.expr(
        f"sequence(first, least(copies, first + {COPIES_AT_ONCE}L) - 1)")))
    return each.select(*df.columns, F.when(F.col("copy") == 0, LOADED).otherwise("repeated_row").alias("outcome"))


def _spread(rows: DataFrame) -> DataFrame:
    """Dated rows dealt to tasks of limited size, which sort them for their files.

    Without this a task would sort all it reads, which grows with the table. Tables
    without a bill date are small and stay as they are.
    """
    return rows.hint("rebalance", DATE_GROUPS, F.col("billdate")) if "billdate" in rows.columns else rows


def routed(wh: Warehouse, name: str, aliases: Mapping[str, str] = CODE_ALIASES) -> DataFrame:
    """Every row of table ``name`` with its ``outcome``: ``loaded``, or why it is set aside.

    Repeated sales and product lines are loaded too, since nothing tells them
    from real ones; identical target rows would count twice, so one of them stays.
    """
    df = wh.table(name)
    if name == "sales_details":
        return df.withColumn("outcome", F.when(F.col("alternatestorecode").isNull(), "missing_store")
                             .otherwise(LOADED))
    if name == "offer_otc_sale":
        return _retyped(df, name, bill_date_from_text(F.col("billdate")), "unreadable_date")
    if name == "employeedata":
        return _retyped(df, name, normalized_code(F.col("empcode"), aliases), "unusable_code")
    if name in TARGET_TABLES:
        return _without_copies(df)
    return df.withColumn("outcome", F.lit(LOADED))


class Intake:
    """Loads of the warehouse tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/intake"
        self._fs = HadoopFiles(spark)

    def load(self, wh: Warehouse, aliases: Mapping[str, str] = CODE_ALIASES,
             run_id: str | None = None) -> dict[str, dict[str, int]]:
        """Loads every table and publishes them together; returns each table's rows by outcome."""
        run_id = run_id or new_run_id()
        counts: dict[str, dict[str, int]] = {}
        for name in TABLES:
            seen = Observation(f"intake-{name}-{run_id}")
            # Counted after they are dealt out: Spark drops what comes before when a table is empty.
            rows = _spread(routed(wh, name, aliases)).observe(seen, *[
                F.count_if(F.col("outcome") == o).alias(o) for o in (LOADED, *OUTCOMES)])
            order = ["outcome", *[c for c in ("billdate",) if c in rows.columns]]
            (rows.sortWithinPartitions(*order).write.mode("errorifexists").partitionBy("outcome")
             .parquet(f"{self.root}/run={run_id}/{name}"))
            counts[name] = {o: int(n) for o, n in seen.get.items() if n or o == LOADED}
        self._fs.write_text(f"{self.root}/_commits/{run_id}.json", json.dumps({"run_id": run_id, "rows": counts}))
        return counts

    def latest(self) -> dict:
        """The marker of the published load: its run id and each table's rows by outcome."""
        names = [n for n in self._fs.list_names(f"{self.root}/_commits")
                 if n.endswith(".json") and not n.startswith(".")]
        if not names:
            raise FileNotFoundError(f"nothing has been loaded below {self.root}")
        return json.loads(self._fs.read_text(f"{self.root}/_commits/{max(names)}"))

    def read(self, name: str) -> DataFrame:
        """The rows of table ``name`` in the published load, in their loaded types."""
        marker = self.latest()
        if not marker["rows"][name][LOADED]:
            return self.spark.createDataFrame([], loaded_schema(name))
        return self.spark.read.schema(loaded_schema(name)).parquet(
            f"{self.root}/run={marker['run_id']}/{name}/outcome={LOADED}")

    def set_aside(self, name: str) -> DataFrame:
        """The rows of table ``name`` that no report can use, as the source had them, with ``outcome``."""
        marker, schema = self.latest(), TABLES[name]
        reasons = [o for o in marker["rows"][name] if o != LOADED]
        full = T.StructType(schema.fields + [T.StructField("outcome", T.StringType())])
        if not reasons:
            return self.spark.createDataFrame([], full)
        table = f"{self.root}/run={marker['run_id']}/{name}"
        raw = RETYPED.get(name, (None,))[0]
        stored = T.StructType([T.StructField("raw_" + f.name if f.name == raw else f.name, f.dataType)
                               for f in full.fields])
        return (self.spark.read.schema(stored).option("basePath", table)
                .parquet(*[f"{table}/outcome={o}" for o in reasons]).toDF(*full.names))


class LoadedWarehouse(Warehouse):
    """The warehouse tables of the published load; every batch job accepts it in place of a folder.

    The default report date is the latest bill date that was loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.intake = Intake(spark, root)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            rows = self.intake.read(name)
            # Codes are text in the master as reports read it.
            self._cache[name] = (rows.withColumn("empcode", F.col("empcode").cast("string"))
                                 if name == "employeedata" else rows)
        return self._cache[name]


def load_summary(spark: SparkSession, counts: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """One row per table and outcome: (source, outcome, rows)."""
    rows = [(name, outcome, n) for name, outcomes in counts.items() for outcome, n in outcomes.items()]
    return spark.createDataFrame(rows, "source string, outcome string, rows bigint")
