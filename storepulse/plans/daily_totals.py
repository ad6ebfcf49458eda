"""Store and employee daily totals kept up to date load by load.

A load takes the sales rows that arrived since the one before, adds their
sums to the kept totals of the bill dates they touch, and writes those dates
anew; all other dates, however many, are neither read nor written.  Sums of
whole numbers add up the same however the rows are cut into loads.

```
<root>/store_daily/load=<n>-<attempt>/billdate=<d>/part-*.parquet      dates written by load n
<root>/employee_daily/load=<n>-<attempt>/billdate=<d>/part-*.parquet
<root>/log/load=<n>-<attempt>/part-*.parquet                           what load n changed
<root>/_loads/<n>.json           publishes load n: who wrote each date last, and up to when
```

A load that stops before its marker leaves the totals as they were, and a
repeated load finds its marker, so no row counts twice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from storepulse.config import CODE_ALIASES, STORE_CUTOFF
from storepulse.operators.daily import employee_rows
from storepulse.operators.extracts import sales_rows
from storepulse.schemas import EMPLOYEE_MEASURES, STORE_MEASURES
from storepulse.session import shared_dir
from storepulse.sources.snapshots import HadoopFiles

#: Each kept table with its keys and measures.
KEPT: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "store_daily": (("billdate", "store"), STORE_MEASURES),
    "employee_daily": (("billdate", "store", "empcode"), EMPLOYEE_MEASURES),
}
LOG = "load long, billdate date, rows long, amount long, amount_total long"


def _schema(kind: str) -> T.StructType:
    """What the files of a kept table hold; the bill date is in their path."""
    keys, measures = KEPT[kind]
    return T.StructType([T.StructField(c, T.LongType()) for c in (*keys[1:], *measures)]
                        + [T.StructField("billdate", T.DateType())])


class DailyTotals:
    """The kept totals below one folder.  One load runs at a time."""

    def __init__(self, spark: SparkSession, root: str, aliases: Mapping[str, str] = CODE_ALIASES,
                 store_cutoff: int = STORE_CUTOFF):
        self.spark, self.root = spark, root.rstrip("/")
        self.aliases, self.store_cutoff = aliases, store_cutoff
        self._fs = HadoopFiles(spark)

    def latest(self) -> dict:
        """The marker of the last load; before any load, an empty one."""
        done = [int(n[:-len(".json")]) for n in self._fs.list_names(f"{self.root}/_loads")
                if n.endswith(".json") and not n.startswith(".")]
        if not done:
            return {"load": 0, "until": None, "writers": {}, "logs": []}
        return json.loads(self._fs.read_text(f"{self.root}/_loads/{max(done)}.json"))

    def read(self, kind: str, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """The kept totals of ``kind`` (a key of ``KEPT``), optionally only of ``dates``."""
        writers = self.latest()["writers"]
        wanted = writers if dates is None else {d.isoformat() for d in dates} & writers.keys()
        # Employee totals have no files for a date on which no employee sold.
        paths = [p for p in (f"{self.root}/{kind}/{writers[d]}/billdate={d}" for d in sorted(wanted))
                 if kind == "store_daily" or self._fs.exists(p)]
        keys, measures = KEPT[kind]
        if not paths:
            return self.spark.createDataFrame([], _schema(kind)).select(*keys, *measures)
        # A date's folder stands below its load's, so the date is read from the path.
        rows = self.spark.read.schema(T.StructType(_schema(kind).fields[:-1])).parquet(*paths)
        date = F.regexp_extract(F.col("_metadata.file_path"), r"billdate=([0-9-]+)/", 1).cast("date")
        return rows.withColumn("billdate", date).select(*keys, *measures)

    def log(self) -> DataFrame:
        """What each load changed: (load, billdate, rows, amount, amount_total)."""
        logs = self.latest()["logs"]
        if not logs:
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(*[f"{self.root}/log/{name}" for name in logs])

    def load(self, sales: DataFrame, until: dt.datetime | None = None) -> bool:
        """Takes the rows of ``sales`` that arrived after the last load, up to ``until`` (UTC).

        Without ``until`` it takes all of them.  Returns False, changing nothing,
        when an earlier load has already reached ``until``.
        """
        before = self.latest()
        since = before["until"] and dt.datetime.fromisoformat(before["until"])
        if since and until and until <= since:
            return False
        if since:
            sales = sales.where(F.col("synced_at") > F.lit(since))
        if until:
            sales = sales.where(F.col("synced_at") <= F.lit(until))
        shared_dir(self.spark)
        # The new rows are scanned once; both tables and the log follow from these sums.
        new = sales_rows(sales).groupBy("billdate", "store", "username").agg(
            F.count(F.lit(1)).alias("rows"), F.unix_micros(F.max("synced_at")).alias("arrived"),
            *[F.sum(m).alias(m) for m in STORE_MEASURES]).checkpoint()
        touched = new.groupBy("billdate").agg(F.max("arrived")).collect()
        dates = [r[0] for r in touched]
        if until is None:
            arrived = max((r[1] for r in touched), default=None)
            until = since if arrived is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(
                microseconds=arrived)
        number = before["load"] + 1
        name = f"load={number:06d}-{uuid.uuid4().hex[:8]}"
        after = {**before, "load": number, "until": until and until.isoformat()}
        if dates:
            for kind, rows in (("store_daily", new),
                               ("employee_daily", employee_rows(new, self.aliases, self.store_cutoff))):
                self._write(kind, rows, dates, name)
            self._write_log(new, name, number)
            after["writers"] = {**before["writers"], **{d.isoformat(): name for d in dates}}
            after["logs"] = [*before["logs"], name]
        self._fs.write_text(f"{self.root}/_loads/{number}.json", json.dumps(after))
        return True

    def _write(self, kind: str, new: DataFrame, dates: Sequence[dt.date], name: str) -> None:
        keys, measures = KEPT[kind]
        both = new.select(*keys, *measures).unionByName(self.read(kind, dates))
        sums = both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
        (sums.hint("rebalance", F.col("billdate")).write.partitionBy("billdate")
         .parquet(f"{self.root}/{kind}/{name}"))

    def _write_log(self, new: DataFrame, name: str, number: int) -> None:
        taken = new.groupBy("billdate").agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
        written = self.spark.read.schema(_schema("store_daily")).parquet(f"{self.root}/store_daily/{name}")
        totals = written.groupBy("billdate").agg(F.sum("amount").alias("amount_total"))
        (taken.join(totals, "billdate").select(F.lit(number).cast("long").alias("load"), "billdate", "rows",
                                               "amount", "amount_total")
         .coalesce(1).write.parquet(f"{self.root}/log/{name}"))
