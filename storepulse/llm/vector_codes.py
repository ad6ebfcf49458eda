"""Compresses vectors to one byte per part, by codebooks learned in whole numbers.

A vector is cut into equal parts; each part is stored as the number of its nearest entry
in that position's codebook. All arithmetic is exact: components are whole numbers, and
their dot products come from floating-point matrix products. For that, numbers are broken
into limbs so short that no product exceeds 2^53, and the results are put together again
as 64-bit integers. So codes and codebooks are the same on any machine and in any order.

Codebooks are small and travel with the tasks; tasks return one sum per entry they used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import bounded

#: Vectors that are compared with the codebooks at a time.
ROWS = 8192


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """The values as sums of limb i times 2^(bits * i), each at most 2^bits in size."""
    out = []
    while np.abs(values).max(initial=0) > 1 << bits:
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows of two whole-number matrices, exact if they fit 64 bits."""
    bits = (53 - left.shape[1].bit_length()) // 2
    out = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(limbs(right, bits)):
            if bits * (i + j) < 64:  # what lies above cancels out in a result that fits
                out += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each part and its squared distance."""
    scores = (entries * entries).sum(axis=1) - 2 * exact_products(parts, entries)
    first = scores.argmin(axis=1)
    return first, scores[np.arange(len(parts)), first] + (parts * parts).sum(axis=1)


def usable(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """The rows whose vector and all its components are present and finite."""
    return vectors.where(f"`{vector_column}` IS NOT NULL AND forall(`{vector_column}`, "
                         "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")


def _whole(values: np.ndarray, scale: int, width: int) -> np.ndarray:
    """Every component x as floor(scale * x), a vector per row."""
    if len(values) % max(width, 1):
        raise ValueError(f"all vectors must have {width} components")
    whole = np.floor(scale * values.astype(np.float64))
    if width * 4 * np.abs(whole).max(initial=0) ** 2 >= 1 << 63:
        raise ValueError("components are too large: their squared distances don't fit 64 bits")
    return whole.astype(np.int64).reshape(-1, width)


def _portions(batches: Iterable[pa.RecordBatch], scale: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches whose last column is a vector, with the vectors as whole numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            some = batch.slice(start, ROWS)
            column = some.column(some.num_columns - 1)
            if set(column.value_lengths().to_pylist()) != {width}:
                raise ValueError(f"all vectors must have {width} components")
            yield some, _whole(column.flatten().to_numpy(), scale, width)


def learn(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
          id_column: str = "vec_id", vector_column: str = "embedding") -> np.ndarray:
    """Codebooks of ``vectors`` as an array [part, entry, component].

    Component x counts as floor(scale * x). The codebooks start as the parts of the vectors
    with the smallest ids (all vectors, if there are fewer than ``entries``). Each round
    moves every entry to the floor of the mean of its parts; unused entries stay. Vectors
    are ``usable`` ones of one length, a multiple of ``parts``. Without any, the codebooks are empty.
    """
    first = vectors.orderBy(F.asc_nulls_last(id_column), vector_column).limit(entries).select(vector_column).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0][0])
    if width % parts:
        raise ValueError(f"{width} components can't be cut into {parts} equal parts")
    books = _whole(np.array([x for row in first for x in row[0]]), scale, width).reshape(
        len(first), parts, width // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for _, whole in _portions(batches, scale, width):
                cut = whole.reshape(len(whole), parts, -1)
                for part in range(parts):
                    chosen, _ = nearest(cut[:, part], books[part])
                    np.add.at(total[part], chosen, cut[:, part])
                    count[part] += np.bincount(chosen, minlength=len(first))
            part, entry = np.nonzero(count)
            yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                                   pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                                  ["part", "entry", "count", "sums"])

        partial = vectors.select(vector_column).mapInArrow(sums, "part long, entry long, count long, sums array<long>")
        found = (partial.select("part", "entry", "count", F.posexplode("sums").alias("at", "sum"))
                 .groupBy("part", "entry", "at").agg(F.sum("sum"), F.sum("count")))
        for part, entry, at, total, count in found.collect():
            books[part, entry, at] = total // count
    return books


def encode(vectors: DataFrame, books: np.ndarray, scale: int = 256, id_column: str = "vec_id",
           vector_column: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """The id column, those to ``keep``, ``code`` (one byte per part) and ``error``, the
    squared distance between the vector and what its code stands for."""
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("a part's code is one byte, for at most 256 entries")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in _portions(batches, scale, parts * width):
            cut = whole.reshape(len(whole), parts, -1)
            found = [nearest(cut[:, part], books[part]) for part in range(parts)]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([*batch.columns[:-1], pa.array([x.tobytes() for x in codes], pa.binary()),
                                   pa.array(np.sum([distance for _, distance in found], axis=0))],
                                  [*batch.schema.names[:-1], "code", "error"])

    chosen = vectors.select(id_column, *keep, vector_column)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(run, f"{fields}, code binary, error long")


def with_group_error(coded: DataFrame, group_column: str) -> DataFrame:
    """Adds ``group_error``, the summed error of all rows with the same group; nulls are one group."""
    sums = bounded(coded.groupBy(F.col(group_column).alias("group")).agg(F.sum("error").alias("group_error")).checkpoint())
    return coded.join(sums, coded[group_column].eqNullSafe(sums["group"])).drop(sums["group"])
