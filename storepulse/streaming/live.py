"""Streaming jobs over the sales table read as a stream in load order.

Late rows need no watermark: a row is added to its own bill date's key
whenever it arrives, even weeks later, and never dropped.  The state store
therefore keeps one entry per key (store day or employee day).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from storepulse.config import CODE_ALIASES, STORE_CUTOFF
from storepulse.operators.daily import employee_daily_sales, store_daily_sales
from storepulse.operators.extracts import sales_rows
from storepulse.plans.employee_report import employee_scorecard
from storepulse.schemas import SALES_DETAILS
from storepulse.session import shared_dir
from storepulse.sources.snapshots import SnapshotStore, HadoopFiles
from storepulse.sources.warehouse import Warehouse, table_path
from storepulse.streaming.tables import KeyedStreamTable


def sales_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """``sales_details`` of ``root`` as a stream with the declared schema.

    Files are taken oldest first, so rows arrive in load order;
    ``files_per_batch`` bounds each micro-batch.  Files count however old they
    are; Spark's default would skip those a week older than the newest.
    """
    path = table_path(root, "sales_details")
    reader = (spark.readStream.schema(SALES_DETAILS).option("latestFirst", "false")
              .option("maxFileAge", "36500d"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if HadoopFiles(spark).is_dir(path):
        return reader.parquet(path)
    # A single-file table: stream its folder, admitting only that file.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_folders(spark: SparkSession, job: str, root: str, base: str | None = None,
                   **params) -> tuple[str, str]:
    """Checkpoint and table folders of a streaming job over the tables of ``root``.

    They lie below ``base`` (by default the session's shared folder), keyed
    by the source and the job's parameters, so rerunning the same job
    resumes where it stopped, while a job with other parameters starts its
    own state.
    """
    base = (base or f"{shared_dir(spark)}/storepulse/streams").rstrip("/")
    key = repr((root.rstrip("/"), sorted((k, repr(v)) for k, v in params.items())))
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{base}/{job}-{tag}/checkpoint", f"{base}/{job}-{tag}/table"


def check_source_grows_by_files(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Refuses a single-file sales table that was rewritten since the stream first read it.

    A stream reads every file once, so rows added by rewriting a file would be lost.
    """
    path, files = table_path(root, "sales_details"), HadoopFiles(spark)
    if files.is_dir(path):
        return
    now = json.dumps(files.stamp(path))
    seen = f"{checkpoint}/source.json"
    if not files.exists(seen):
        files.write_text(seen, now)
    elif files.read_text(seen).strip() != now:
        raise ValueError(f"{path} was rewritten since the stream read it; streamed tables must be "
                         "folders that grow by new files")


def stream_table(spark: SparkSession, folder: str, checkpoint: str, keys: list[str]) -> KeyedStreamTable:
    """The table of the query that owns ``checkpoint``.

    A new checkpoint starts counting anew, so it gets a table of its own.
    """
    query = json.loads(HadoopFiles(spark).read_text(f"{checkpoint}/metadata"))["id"]
    return KeyedStreamTable(spark, f"{folder}/{query}", keys)


def _run(agg: DataFrame, checkpoint: str, on_batch) -> None:
    query = (agg.writeStream.outputMode("update").foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def store_daily_sales_stream(spark: SparkSession, root: str, base: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Store daily totals kept current from the sales stream; returns the table."""
    checkpoint, table_dir = stream_folders(spark, "store_daily_sales", root, base)
    check_source_grows_by_files(spark, root, checkpoint)
    keys = ["billdate", "store"]
    agg = store_daily_sales(sales_rows(sales_stream(spark, root, files_per_batch)))
    _run(agg, checkpoint, lambda batch, batch_id: stream_table(
        spark, table_dir, checkpoint, keys).append(batch, batch_id))
    return stream_table(spark, table_dir, checkpoint, keys).read(agg.schema)


def _keep_employee_totals(spark: SparkSession, root: str, aliases: Mapping[str, str], store_cutoff: int,
                          base: str | None, files_per_batch: int | None,
                          after_batch: Callable[[Callable[[], DataFrame]], None] | None = None) -> Callable[[], DataFrame]:
    """Takes new sales into the employee day sums and returns a function that reads them.

    All jobs over employees share this one stream, so each sales file is read
    once however many of them run.  ``after_batch`` is called with it after every micro-batch.
    """
    checkpoint, table_dir = stream_folders(spark, "employee_daily_sales", root, base,
                                           aliases=dict(aliases), store_cutoff=store_cutoff)
    check_source_grows_by_files(spark, root, checkpoint)
    keys = ["billdate", "store", "empcode"]
    agg = employee_daily_sales(sales_rows(sales_stream(spark, root, files_per_batch)),
                               aliases, store_cutoff)

    def read() -> DataFrame:
        return stream_table(spark, table_dir, checkpoint, keys).read(agg.schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream_table(spark, table_dir, checkpoint, keys).append(batch, batch_id)
        if after_batch is not None:
            after_batch(read)

    _run(agg, checkpoint, on_batch)
    return read


def employee_daily_sales_stream(spark: SparkSession, root: str,
                                aliases: Mapping[str, str] = CODE_ALIASES,
                                store_cutoff: int = STORE_CUTOFF, base: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Employee daily totals per company store kept current from the sales stream."""
    return _keep_employee_totals(spark, root, aliases, store_cutoff, base, files_per_batch)()


def live_employee_scorecard(spark: SparkSession, root: str, report_date: dt.date,
                            aliases: Mapping[str, str] = CODE_ALIASES,
                            store_cutoff: int = STORE_CUTOFF, base: str | None = None,
                            output_root: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """The employee scorecard of ``report_date`` kept current from the sales stream.

    It is drawn from the employee day sums that the stream keeps for all
    dates, so a further report date reads only sales that are new.  After each
    micro-batch it is published as the live scorecard of the date,
    replacing the previous version.
    """
    wh = Warehouse(spark, root)
    snapshots = SnapshotStore(
        spark, output_root or f"{shared_dir(spark)}/storepulse/reports")
    published: list[DataFrame] = []

    def publish(read: Callable[[], DataFrame]) -> None:
        scorecard = employee_scorecard(read(), wh.employeedata, wh.store_master, report_date, aliases)
        published.append(snapshots.publish("live_employee_scorecard", scorecard, report_date))

    read = _keep_employee_totals(spark, root, aliases, store_cutoff, base, files_per_batch, publish)
    if not published:  # no new sales
        publish(read)
    return published[-1]
