"""Report snapshots: each run's output of a kind and date, published as a version.

A run writes its rows below ``<root>/<kind>/run=<run id>/report_date=<D>/``
through Spark's commit protocol, then publishes them by adding a small
commit marker ``<root>/<kind>/_commits/report_date=<D>/<run id>.json``.
Outputs that belong together share one marker below ``<root>/_commits``, so
readers see all of them or none.  Readers take the latest committed run of a date.  So a rerun replaces the
earlier output of that date even when it has fewer or no rows, a run that
stops before its commit leaves the published output untouched, and other
dates are never touched.  Nothing is deleted: superseded versions stay on
disk until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

DATE_PARTITION = "report_date"


class HadoopFiles:
    """Metadata operations on the Hadoop file system of the session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path, fs = self._path(p)
        return bool(fs.exists(path))

    def is_dir(self, p: str) -> bool:
        path, fs = self._path(p)
        return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isDirectory())

    def stamp(self, p: str) -> list[int]:
        """Size and modification time of a file, which change when it is rewritten."""
        path, fs = self._path(p)
        status = fs.getFileStatus(path)
        return [status.getLen(), status.getModificationTime()]

    def list_names(self, p: str) -> list[str]:
        path, fs = self._path(p)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)]

    def walk(self, p: str) -> dict[str, int]:
        """Every file below a folder, by its path from there, with its size."""
        path, fs = self._path(p)
        if not fs.exists(path):
            return {}
        start = len(fs.makeQualified(path).toString()) + 1
        found, out = fs.listFiles(path, True), {}
        while found.hasNext():
            status = found.next()
            out[status.getPath().toString()[start:]] = status.getLen()
        return out

    def write_text(self, p: str, text: str) -> None:
        """Writes a small file under a hidden name, then renames it into place."""
        path, fs = self._path(p)
        tmp = self._jvm.org.apache.hadoop.fs.Path(path.getParent(), "." + path.getName() + ".tmp")
        fs.mkdirs(path.getParent())
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, path):
            raise OSError(f"could not publish {p}")

    def read_text(self, p: str) -> str:
        path, fs = self._path(p)
        stream = fs.open(path)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def new_run_id() -> str:
    """A run id that sorts by start time."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


class SnapshotStore:
    """Versioned outputs of report runs below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = HadoopFiles(spark)

    def _data_path(self, kind: str, run_id: str) -> str:
        return f"{self.root}/{kind}/run={run_id}"

    def _commit_dir(self, kind: str | None, d: dt.date) -> str:
        """Where the markers of a kind lie, or with None those of several kinds at once."""
        base = self.root if kind is None else f"{self.root}/{kind}"
        return f"{base}/_commits/{DATE_PARTITION}={d.isoformat()}"

    def write(self, kind: str, df: DataFrame, run_id: str, report_date: dt.date | None = None,
              date_col: str | None = None) -> dict[dt.date, int]:
        """Writes ``df`` as run ``run_id`` of ``kind``, not yet published.

        All rows belong to ``report_date``, or, with ``date_col``, each row to
        the date in that column.  Returns the rows written per date.
        """
        path = self._data_path(kind, run_id)
        if date_col is None:
            # One date: the write itself counts its rows.
            seen = Observation(f"rows-{kind}-{run_id}")
            out = df.withColumn(DATE_PARTITION, F.lit(report_date).cast("date")).observe(
                seen, F.count(F.lit(1)).alias("rows"))
            out.write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(path)
            return {report_date: int(seen.get["rows"])}
        # Rows of a date meet in one task, or in a few when they are many, so each date gets few files.
        out = df.withColumn(DATE_PARTITION, F.col(date_col)).hint("rebalance", F.col(DATE_PARTITION))
        out.write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(path)
        written = self.spark.read.schema(out.schema).parquet(path)
        return {r[0]: r[1] for r in written.groupBy(DATE_PARTITION).count().collect()}

    def commit(self, kind: str, run_id: str, dates: Iterable[dt.date], schema: T.StructType,
               counts: Mapping[dt.date, int], adds: bool = False) -> None:
        """Publishes run ``run_id`` of ``kind`` for each of ``dates``.

        A date without rows is published as empty, replacing earlier rows.  A run that
        ``adds`` leaves the date's earlier runs current, see :meth:`read_record`.
        """
        for d in dates:
            marker = {"run_id": run_id, "rows": int(counts.get(d, 0)), "schema": schema.json(), "adds": adds}
            self._fs.write_text(f"{self._commit_dir(kind, d)}/{run_id}.json", json.dumps(marker))

    def commit_together(self, run_id: str, report_date: dt.date,
                        outputs: Mapping[str, tuple[T.StructType, Mapping[dt.date, int]]]) -> None:
        """Publishes several kinds of one run and date at the same moment.

        ``outputs`` maps each kind to its schema and the rows written per date.
        """
        markers = {kind: {"run_id": run_id, "rows": int(counts.get(report_date, 0)), "schema": schema.json()}
                   for kind, (schema, counts) in outputs.items()}
        self._fs.write_text(f"{self._commit_dir(None, report_date)}/{run_id}.json", json.dumps(markers))

    def publish(self, kind: str, df: DataFrame, report_date: dt.date,
                run_id: str | None = None, adds: bool = False) -> DataFrame:
        """Writes and publishes ``df`` as the output of ``kind`` for one date.

        Returns the rows this run wrote (not whatever is latest, should
        another run publish the same date at the same time).
        """
        run_id = run_id or new_run_id()
        counts = self.write(kind, df, run_id, report_date=report_date)
        self.commit(kind, run_id, [report_date], df.schema, counts, adds)
        return self.read_run(kind, run_id, report_date, df.schema)

    def read_run(self, kind: str, run_id: str, report_date: dt.date | None,
                 schema: T.StructType) -> DataFrame:
        """Rows written by run ``run_id`` of ``kind``, published or not.

        With ``report_date`` only that date's rows; otherwise every date's,
        with the ``report_date`` column.
        """
        path = self._data_path(kind, run_id)
        if report_date is None:
            full = T.StructType(schema.fields + [T.StructField(DATE_PARTITION, T.DateType())])
            return self.spark.read.schema(full).parquet(path)
        part = f"{path}/{DATE_PARTITION}={report_date.isoformat()}"
        if not self._fs.exists(part):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(part)

    def published(self, kind: str, report_date: dt.date) -> Iterator[dict]:
        """The commit markers of a date's runs, latest first."""
        found = sorted(((name, folder) for folder in (self._commit_dir(kind, report_date),
                                                      self._commit_dir(None, report_date))
                        for name in self._fs.list_names(folder)
                        if name.endswith(".json") and not name.startswith(".")), reverse=True)
        for name, folder in found:
            marker = json.loads(self._fs.read_text(f"{folder}/{name}"))
            marker = marker if "run_id" in marker else marker.get(kind)
            if marker is not None:
                yield marker

    def read_record(self, kind: str, report_date: dt.date, schema: str) -> DataFrame:
        """The rows of every published run of a date, with the ``run`` that wrote each.

        For kinds whose runs add to each other instead of replacing.
        """
        paths = [f"{self._data_path(kind, m['run_id'])}/{DATE_PARTITION}={report_date.isoformat()}"
                 for m in self.published(kind, report_date) if m["rows"]]
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, run string")
        run = F.regexp_extract(F.col("_metadata.file_path"), "/run=([^/]+)/", 1)
        return self.spark.read.schema(schema).parquet(*paths).withColumn("run", run)

    def latest(self, kind: str, report_date: dt.date) -> dict | None:
        """The commit marker of the published run of a date, or None."""
        return next(self.published(kind, report_date), None)

    def superseded(self, kinds: Iterable[str], report_date: dt.date) -> DataFrame:
        """The versions of a date that later runs replaced; nothing reads their paths any more."""
        rows = []
        for kind in kinds:
            markers = list(self.published(kind, report_date))
            rows += [(kind, report_date, old["run_id"], old["rows"], new["run_id"],
                      f"{self._data_path(kind, old['run_id'])}/{DATE_PARTITION}={report_date.isoformat()}")
                     for new, old in zip(markers, markers[1:])]
        return self.spark.createDataFrame(
            rows, "kind string, date date, run_id string, rows bigint, superseded_by string, path string")

    def read(self, kind: str, report_date: dt.date) -> DataFrame:
        """The published output of ``kind`` for ``report_date``."""
        marker = self.latest(kind, report_date)
        if marker is None:
            raise FileNotFoundError(f"no published {kind} for {report_date}")
        schema = T.StructType.fromJson(json.loads(marker["schema"]))
        path = f"{self._data_path(kind, marker['run_id'])}/{DATE_PARTITION}={report_date.isoformat()}"
        if marker["rows"] == 0 or not self._fs.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)
