"""Packs tokenized documents into fixed-size training sequences with little padding.

Documents longer than a sequence are first cut into full windows. What remains is
placed best-fit decreasing: longest piece first, each into the open sequence with
the least room that still holds it, found by a segment tree over the room left.
Only piece lengths are shuffled, never token ids; every task packs its own share, in
packs that hold pieces of all lengths.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from storepulse.llm.batches import (
    Remembered, binary_column, buffer_of, in_portions, mapped_runs, spaced_parts,
)

#: Pieces that are packed together; sequences left open then are closed.
PIECES_PER_PACK = 200_000
#: Words whose ids a Python worker keeps, about 200 bytes each, and bytes of text it tokenizes together.
WORDS_KEPT, PORTION_BYTES = 1_000_000, 5_000_000


@lru_cache(maxsize=1)
def _word_encoder(model: str, most: int) -> Remembered:
    """A function from distinct words (UTF-8) to their token ids, as bytes; it keeps up to ``most``.

    Workers serve many tasks, and later ones find most words known.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    full, plain = Tokenizer.from_str(model), Tokenizer.from_str(model)
    full.encode_special_tokens = plain.encode_special_tokens = True
    plain.normalizer = normalizers.Sequence([])  # for lower-case ASCII, which normalizing leaves alone

    def encode(words: list[bytes]) -> list[bytes]:
        out: dict[bytes, bytes] = {}
        for tokenizer, some in ((plain, [x for x in words if x.isascii()]),
                                (full, [x for x in words if not x.isascii()])):
            texts = [x.decode() for x in some]
            for start in range(0, len(texts), 20_000):
                found = [x.ids for x in tokenizer.encode_batch_fast(texts[start:start + 20_000], add_special_tokens=False)]
                ends = np.cumsum([0, *map(len, found)])
                ids = np.fromiter(chain.from_iterable(found), "<u4", ends[-1]).tobytes()
                ends = (4 * ends).tolist()
                out.update(zip(some[start:], [ids[a:b] for a, b in zip(ends, ends[1:])]))
        return [out[word] for word in words]

    return Remembered(encode, most)


def tokenize(texts: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id",
             text_column: str = "text", words_kept: int = WORDS_KEPT, portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """One row per input row: its id column and ``ids``, the text's token ids and then
    ``end_id``, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizers file that drops white space and case. A null text
    counts as empty and has the end id alone. Fewer ``words_kept`` and smaller portions take less
    memory and more time; the result is the same.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = texts.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_encoder(model.value, words_kept)
        for batch in in_portions(batches, most=portion_bytes):
            values, bounds = buffer_of(batch.column(1))
            values = np.where((values >= 65) & (values < 91), values + 32, values).astype(np.uint8)
            ids, at = mapped_runs(values, spaced_parts(values, bounds), bounds, encoder, "<u4")
            ids = np.insert(ids, at[1:], end_id)
            yield pa.record_batch([batch.column(0), binary_column(ids, at + np.arange(len(at)))], [id_column, "ids"])

    chosen = texts.select(id_column, text_column)
    return chosen.mapInArrow(run, f"`{id_column}` {chosen.schema[0].dataType.simpleString()}, ids binary")


def windows(tokens: DataFrame, size: int, id_column: str = "doc_id") -> DataFrame:
    """Cuts each document's ids into full windows of ``size`` and a rest.

    Returns the id column, ``start`` (ids of the document before the window),
    ``length``, ``ids`` and ``doc_tokens``.
    """
    return (tokens.select(id_column, "ids", (F.length("ids") / 4).cast("long").alias("doc_tokens"))
            .select(id_column, "ids", "doc_tokens",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(size).cast("long")))
                    .alias("start"))
            .select(id_column, "start", F.least(F.lit(size), F.col("doc_tokens") - F.col("start")).alias("length"),
                    F.expr(f"substring(ids, cast(4 * start + 1 as int), {4 * size})").alias("ids"), "doc_tokens"))


class _Rooms:
    """Open sequences by the room they have left, under a segment tree of counts."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, sequence: int, filled: int) -> None:
        if room:
            self.open[room].append((sequence, filled))
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The tightest open sequence with room for ``length``: its room, number and tokens."""
        node = length + self.leaves
        if not self.counts[node]:  # up until a subtree further right has any
            while node % 2 or not self.counts[node + 1]:
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, *self.open[room].pop()


def best_fit(lengths: Iterable[int], size: int) -> list[tuple[int, int]]:
    """Places lengths in the given order: each one's sequence number and offset there."""
    rooms, placed, sequences = _Rooms(size), [], 0
    for length in lengths:
        found = rooms.take(length)
        if found is None:
            found, sequences = (size, sequences, 0), sequences + 1
        room, sequence, filled = found
        placed.append((sequence, filled))
        rooms.put(room - length, sequence, filled + length)
    return placed


def pack(pieces: DataFrame, size: int, id_column: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``start`` and a ``length`` of
    at most ``size``; other columns travel along, so leave out token ids.

    Equal rows are separate pieces. Sequence ids are unique, not consecutive.
    """
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    # in the order of a hash, any stretch of rows holds long and short pieces
    spread = pieces.select(*columns).repartition(id_column, "start").sortWithinPartitions(
        F.xxhash64(id_column, "start"), id_column, "start", F.desc("length"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            if not waiting:
                return
            table = pa.Table.from_batches(waiting)
            lengths = table.column("length").to_numpy()
            falling = np.argsort(-lengths, kind="stable")
            placed = np.empty((len(lengths), 2), np.int64)
            placed[falling] = best_fit(lengths[falling].tolist(), size)
            yield from (table.append_column("sequence_id", pa.array(first + placed[:, 0]))
                        .append_column("offset", pa.array(placed[:, 1])).to_batches())
            first += int(placed[:, 0].max()) + 1
            waiting.clear()

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(x.num_rows for x in waiting) >= PIECES_PER_PACK:
                yield from packed()
        yield from packed()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spread.schema)
    return spread.mapInArrow(run, f"{fields}, sequence_id long, offset long")
