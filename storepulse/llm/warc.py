"""Web archives: writes pages as WARC records and reads them back as a data source.

Equal payloads are stored once; later captures become revisit records that refer to the
first. The reader plans one partition per archive file, takes filters on the record type
and other headers, parses headers first and skips payloads that nobody asked for.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from storepulse.session import shared_dir

#: Output columns and the record headers they come from.
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
    "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
_ARROW = pa.schema([*((name, pa.string()) for name in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
ROWS_PER_BATCH, BYTES_PER_BATCH = 5000, 8_000_000


def base32(hexadecimal):
    """Upper-case base32 of a 40-digit hexadecimal column: each 5 digits make 4 characters."""
    return F.concat(*(F.translate(F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0"),
                                  "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
                      for i in range(1, 41, 5)))


def write_warc(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", least_bytes: int = 0) -> None:
    """Writes one WARC record per page below ``folder``, one archive file per task.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id
    is the response and the others revisit it. A null payload counts as empty.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    firsts = f"{shared_dir(spark)}/warc-firsts-{uuid4()}"
    rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias(
        "copies")).where("copies > 1").select("digest", "first").write.parquet(firsts)
    # read from files, its size is known: if small it is broadcast, and no payload is shuffled
    records = rows.join(spark.read.parquet(firsts), "digest", "left").withColumn("revisit", F.expr("first <> id"))
    revisit = F.coalesce("revisit", F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    "size", F.lit("\r\n\r\n"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    text = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Date: "), F.date_format(
            F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32(F.col("digest")),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), "first", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), block,
        F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("html")))
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").text(folder)


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archive files in ``folder``; without ``payload`` that column is null.

    Files whose names end in ``.gz`` are unpacked. A record that is cut short raises an error; a
    folder without records gives no rows.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcDataSource(DataSource):
    """``warc``: records of the WARC files in a folder, plain or gzipped."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")


class WarcReader(DataSourceReader):
    """Reads records, testing pushed header filters before anything of a payload is read."""

    def __init__(self, folder: str, payload: bool):
        self.folder = re.sub("^file:/+", "file:///", folder)
        self.payload = payload
        self.tests: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for given in filters:
            name = given.attribute[0] if isinstance(given, (EqualTo, In)) else None
            if name in HEADERS and len(given.attribute) == 1:
                self.tests.append((name, (given.value,) if isinstance(given, EqualTo) else tuple(given.value)))
            else:
                yield given

    def partitions(self) -> list[ArchiveFile]:
        files, path = fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(fs.FileSelector(path, recursive=True))
        names = [x.path for x in found if x.is_file and x.size and not x.base_name.startswith(("_", "."))]
        return [ArchiveFile(name) for name in sorted(names)]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark's one partition of a folder without records
            return
        files, _ = fs.FileSystem.from_uri(self.folder)
        rows, size = [], 0
        with io.BufferedReader(files.open_input_file(partition.path), 1 << 20) as stored:
            packed = partition.path.endswith(".gz")
            for row in self.records(gzip.GzipFile(fileobj=stored) if packed else stored, partition.path):
                rows.append(row)
                size += len(row["payload"] or b"")
                if len(rows) >= ROWS_PER_BATCH or size >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def records(self, file: io.BufferedIOBase, path: str) -> Iterator[dict]:
        while line := file.readline():
            if not line.startswith(b"WARC/"):  # the empty lines between records
                continue
            headers = _headers(file)
            end = file.tell() + int(headers.get("content-length", 0))
            row = {name: headers.get(header) for name, header in HEADERS.items()}
            if all(row[name] in values for name, values in self.tests):
                row |= {"payload_bytes": end - file.tell(), "payload": None}
                if headers.get("content-type", "").startswith("application/http"):
                    file.readline()
                    row["payload_bytes"] = int(_headers(file).get("content-length", end - file.tell()))
                if self.payload and row["record_type"] != "revisit":
                    row["payload"] = file.read(end - file.tell())
                yield row
            file.seek(end - 1)
            if not file.read(1):  # a record holds its headers at least
                raise ValueError(f"{path}: the record {headers.get('warc-record-id')} is cut short")


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    out = {}
    while line := file.readline():
        if not line.strip():
            return out
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    raise ValueError("the archive ends within a record's headers")
