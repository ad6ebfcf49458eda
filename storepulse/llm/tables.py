"""Helpers for joins and for groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a written table is broadcast; ids and positions of 8 to 40 bytes.
BROADCAST_ROWS = 500_000


def bounded(small: DataFrame) -> DataFrame:
    """A checkpointed table of short rows, marked for broadcast if it is counted to be small."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores after it until no column is called so."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables of at least ``least`` rows that don't cut a group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) > least:
            table = pa.Table.from_batches(waiting)
            keys = table.column(key).to_numpy()
            end = int(np.searchsorted(keys, keys[-1]))
            if end:
                yield table.slice(0, end)
                waiting = table.slice(end).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)
