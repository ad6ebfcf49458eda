"""A table kept current by a streaming aggregation, one row per key.

A streaming aggregation in update mode emits, per micro-batch, the new
totals of the keys the batch touched; the aggregation's state store holds
the running totals, updated in place by key and checkpointed with the
query.  This sink appends each batch's emitted rows under
``batch=<id>/attempt=<uuid>`` and then a commit marker; the current table
is the row of each key from its latest committed batch.  A batch replayed
after a stop finds its marker and is skipped, or, if it stopped before its
marker, is written again under a new attempt, so no row is lost or counted
twice.

Every ``compact_every`` batches the current table is written whole as a base
(``base=<id>/attempt=<uuid>`` and a marker); reads then take the latest
base and the batches after it, so a read never grows with the stream's age.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from storepulse.sources.snapshots import HadoopFiles

BATCH = "_batch"


class KeyedStreamTable:
    """Latest-row-per-key table fed by ``foreachBatch``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 compact_every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self._fs = HadoopFiles(spark)

    def _markers(self, folder: str = "_batches") -> dict[int, str]:
        """Committed batch (or base) ids with the attempt that committed each.

        Only file names are listed; a marker's content is read when needed.
        """
        found: dict[int, str] = {}
        for name in sorted(self._fs.list_names(f"{self.path}/{folder}")):
            if name.endswith(".json") and not name.startswith("."):
                batch, attempt = name[:-len(".json")].split("-", 1)
                found.setdefault(int(batch), attempt)
        return found

    def _data_path(self, prefix: str, batch: int, attempt: str) -> str:
        return f"{self.path}/{prefix}={batch:012d}/attempt={attempt}"

    def _schema(self, folder: str, batch: int, attempt: str) -> T.StructType:
        marker = json.loads(self._fs.read_text(f"{self.path}/{folder}/{batch:012d}-{attempt}.json"))
        return T.StructType.fromJson(json.loads(marker["schema"]))

    def base_batches(self) -> list[int]:
        """The batches through which a compacted base has been written."""
        return sorted(self._markers("_bases"))

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._markers()

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Writes one micro-batch of updated rows.

        A committed batch is not written again, but still executed: Spark
        commits the state store only for batches that ran.
        """
        if self.committed(batch_id):
            batch.write.format("noop").mode("overwrite").save()
            return
        attempt = uuid.uuid4().hex[:12]
        data = self._data_path("batch", batch_id, attempt)
        batch.write.mode("errorifexists").parquet(data)
        marker = {"batch": batch_id, "path": data, "schema": batch.schema.json()}
        self._fs.write_text(f"{self.path}/_batches/{batch_id:012d}-{attempt}.json", json.dumps(marker))
        bases = self._markers("_bases")
        since = [b for b in self._markers() if b > max(bases, default=-1)]
        if len(since) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Writes the current table whole as a base for later reads."""
        through = max(self._markers(), default=None)
        if through is None:
            return
        current = self.read()
        attempt = uuid.uuid4().hex[:12]
        data = self._data_path("base", through, attempt)
        current.write.mode("errorifexists").parquet(data)
        marker = {"batch": through, "path": data, "schema": current.schema.json()}
        self._fs.write_text(f"{self.path}/_bases/{through:012d}-{attempt}.json", json.dumps(marker))

    def read(self, empty_schema: T.StructType | None = None) -> DataFrame:
        """The current table: each key's row from its latest committed batch.

        Before any batch is committed the table is empty, with ``empty_schema``.
        """
        markers = self._markers()
        if not markers:
            if empty_schema is None:
                raise FileNotFoundError(f"no committed batch in {self.path}")
            return self.spark.createDataFrame([], empty_schema)
        last = max(markers)
        schema = self._schema("_batches", last, markers[last])
        bases = self._markers("_bases")
        through = max(bases, default=-1)
        paths = [self._data_path("batch", b, a) for b, a in sorted(markers.items()) if b > through]
        parts = []
        if paths:
            parts.append(self.spark.read.schema(schema).parquet(*paths).withColumn(
                BATCH, F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)/", 1)
                .cast("long")))
        if through >= 0:
            base = self._data_path("base", through, bases[through])
            parts.append(self.spark.read.schema(schema).parquet(base)
                         .withColumn(BATCH, F.lit(through).cast("long")))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in schema.names if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("row"))
        return latest.select(*self.keys, *[F.col(f"row.{c}").alias(c) for c in values])
