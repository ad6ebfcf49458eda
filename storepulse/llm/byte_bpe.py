"""Byte-level BPE: encoding by recursive queries, decoding by lookup.

Texts are cut by the vocabulary's split pattern. Inside each task the distinct
pieces become rows of (piece, position, token) in DuckDB, and a recursive query
joins neighbouring tokens to the merge table and contracts each piece's leftmost
pair of lowest rank until none is left. Decoding looks each id up in the vocabulary
and strings the bytes together in order. Only the vocabulary is sent to the tasks;
the texts never leave their partition.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from storepulse.llm.batches import (
    Remembered, binary_column, buffer_of, in_portions, mapped_runs, spaced_parts,
)

#: How texts are cut into pieces before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

#: Rows that one encoding query may make: a piece of n bytes makes up to n * n / 2.
ROWS_PER_QUERY = 4_000_000

#: Bytes of text encoded, or of ids decoded, at a time; the arrays made on the way take many times as much.
PORTION_BYTES = 1_000_000

#: Words whose ids a Python worker keeps; about 150 bytes each.
WORDS_KEPT = 600_000

#: Pieces of more bytes are contracted in spans of about ``SPAN`` bytes; cuts between spans
#: that find no place in so many sweeps are given up.
LONGEST, SPAN, SWEEPS = 256, 64, 20

#: A row holds its token ``t``, the position ``n`` of the next token and that token ``u``.
#: ``best`` packs rank, position and next position (23 bits each), so that one minimum
#: finds the leftmost pair of lowest rank.
CONTRACT_SQL = """
WITH RECURSIVE state AS (
  SELECT w, p, t, n, u, true AS live FROM tokens
  UNION ALL (
    WITH best AS (
      SELECT w, min((merged::BIGINT << 46) | (p::BIGINT << 23) | n) AS best
      FROM state JOIN merges ON pair = ((t::BIGINT << 20) | u)
      WHERE live AND u >= 0 GROUP BY w
    ), pairs AS (
      SELECT b.w, (best >> 46)::INT AS merged, ((best >> 23) & 8388607)::INT AS place,
             (best & 8388607)::INT AS gone, s.n AS next_n, s.u AS next_u
      FROM best b JOIN state s ON s.w = b.w AND s.p = (best & 8388607) WHERE s.live
    )
    SELECT s.w, s.p,
           CASE WHEN s.p = place THEN merged ELSE t END,
           CASE WHEN s.p = place THEN next_n ELSE n END,
           CASE WHEN s.p = place THEN next_u WHEN n = place THEN merged ELSE u END,
           merged IS NOT NULL
    FROM state s LEFT JOIN pairs USING (w)
    WHERE s.live AND (merged IS NULL OR s.p <> gone)
  )
)
SELECT w, t FROM state WHERE NOT live ORDER BY w, p
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: each token's bytes and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _connection() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})


def _numbered(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and position of each element of consecutive runs of these lengths."""
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return owner, (np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)


class _Encoder:
    """Encodes texts; each distinct word of a batch is cut and contracted once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.bytes = np.array([ranks[bytes([x])] for x in range(256)], np.int32)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 20) | right)
                    merged.append(rank)
        self.db = _connection()
        self.db.register("given", pa.table({"pair": pa.array(pairs, pa.int64()),
                                            "merged": pa.array(merged, pa.int32())}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")
        self.parts = Remembered(self.cut, WORDS_KEPT)

    def contract(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece, as bytes."""
        out = {piece: self.ranks[piece].to_bytes(4, "little") for piece in pieces & self.ranks.keys()}
        rest = pieces - out.keys()
        long = {piece for piece in rest if len(piece) > LONGEST}
        return out | self.merge(rest - long) | self.merge_long(list(long))

    def merge(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece, merged from its single bytes."""
        todo, out = sorted(pieces, key=len), {}
        sizes = np.fromiter(map(len, todo), np.int64, len(todo))
        ends = np.flatnonzero(np.diff(np.cumsum(sizes * sizes) // (2 * ROWS_PER_QUERY), append=-1)) + 1
        for start, end in pairwise([0, *ends.tolist()]):
            some = todo[start:end]
            w, p = _numbered(sizes[start:end])
            t = self.bytes[np.frombuffer(b"".join(some), np.uint8)]
            last = np.append(w[1:] != w[:-1], True)
            self.db.register("tokens", pa.table({
                "w": w, "p": p, "t": t, "n": np.where(last, -1, p + 1).astype(np.int32),
                "u": np.where(last, -1, np.roll(t, -1)).astype(np.int32)}))
            done = self.db.sql(CONTRACT_SQL).to_arrow_table()
            ids = done.column("t").to_numpy().astype("<u4").tobytes()
            bounds = 4 * np.cumsum(np.bincount(done.column("w").to_numpy(), minlength=len(some)))
            out.update(zip(some, [ids[a:b] for a, b in pairwise([0, *bounds.tolist()])]))
        return out

    def merge_long(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The same for long pieces, in time that grows with their length and not its square.

        A piece is cut into spans, and every two neighbouring spans are merged as one string. If
        no merge crosses the cut in any of these, none crosses it in the whole piece either: up to
        the first that did, each span would have changed as it does beside its neighbour alone.
        Cuts that are crossed move to the nearest end of a token.
        """
        cuts = {piece: [*range(0, len(piece), SPAN), len(piece)] for piece in pieces}
        known: dict[bytes, bytes] = {}
        moving, sweep = list(cuts), 0
        while moving:
            pairs = {piece[a:b] for piece in moving for a, b in zip(cuts[piece], cuts[piece][2:])}
            known |= self.merge(pairs - known.keys())
            moving = [piece for piece in moving if self.move_cuts(piece, cuts[piece], known, sweep < SWEEPS)]
            sweep += 1
        spans = {piece: [piece[a:b] for a, b in pairwise(cuts[piece])] for piece in pieces}
        known |= self.merge({span for some in spans.values() for span in some} - known.keys())
        return {piece: b"".join([known[span] for span in some]) for piece, some in spans.items()}

    def move_cuts(self, piece: bytes, cuts: list[int], known: dict[bytes, bytes], keep: bool) -> bool:
        """Moves the cuts that a merge crosses, or drops them unless ``keep``; whether any is still unproven."""
        unproven, at = False, 1
        while at < len(cuts) - 1:
            before, cut, after = cuts[at - 1:at + 2]
            ids = known.get(piece[before:after])
            if ids is None:  # a cut beside this one has just moved
                unproven = True
            else:
                ends = before + np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])[:-1]
                nearest = int(ends[np.abs(ends - cut).argmin()]) if len(ends) else None
                if nearest != cut:
                    unproven = True
                    if nearest is None or not keep:
                        del cuts[at]
                        continue
                    cuts[at] = nearest
            at += 1
        return unproven

    def cut(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part of a text, cut into pieces by the pattern."""
        pieces = [[x.encode() for x in self.split(part.decode())] for part in parts]
        ids = self.contract({piece for found in pieces for piece in found})
        return [ids[found[0]] if len(found) == 1 else b"".join([ids[piece] for piece in found]) for found in pieces]

    def encode(self, texts: pa.Array) -> pa.Array:
        values, bounds = buffer_of(texts)
        return binary_column(*mapped_runs(values, spaced_parts(values, bounds), bounds, self.parts, "<u4"))


class _Decoder:
    """Turns ids back into bytes, by the bytes of each id's token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = np.full(max(ranks.values()) + 1, None, object)
        self.tokens[list(ranks.values())] = list(ranks)
        self.sizes = np.zeros(len(self.tokens), np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids, bounds = buffer_of(sequences, "<u4")
        sizes = self.sizes[ids]
        if not sizes.all():
            raise IndexError(f"the vocabulary has no token {ids[sizes == 0][0]}")
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return binary_column(np.frombuffer(b"".join(self.tokens[ids].tolist()), "u1"), ends[bounds])


_ENCODERS: dict[int, _Encoder] = {}


def _kept_encoder(ranks: dict[bytes, int]) -> _Encoder:
    """The Python worker's own encoder; later tasks find its tables made and most words known."""
    key = hash(frozenset(ranks.items()))
    if key not in _ENCODERS:
        _ENCODERS[key] = _Encoder(ranks)
    return _ENCODERS[key]


def _free_unused() -> None:
    """Hands back what Arrow keeps of freed memory; workers live on, and many share a machine."""
    pa.default_memory_pool().release_unused()


def encode(texts: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """One row per input row: its id column and ``ids``, the text's token ids as
    little-endian unsigned 32-bit integers, without special tokens.

    A null text counts as empty and has no ids. Repeated rows are each encoded;
    other columns are not read.
    """
    vocabulary = texts.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _kept_encoder(vocabulary.value)
        for batch in in_portions(batches, most=PORTION_BYTES):
            yield pa.record_batch([batch.column(0), encoder.encode(batch.column(1))], [id_column, "ids"])
            _free_unused()

    chosen = texts.select(id_column, text_column)
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_column}` {kind}, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """The rows of ``encode`` with ``bytes``, the text's bytes in UTF-8.

    A null ``ids`` counts as empty. Ids that the vocabulary lacks raise IndexError.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(vocabulary.value)
        for batch in in_portions(batches, most=PORTION_BYTES):
            yield pa.record_batch([batch.column(0), batch.column(1), decoder.decode(batch.column(1))],
                                  [id_column, "ids", "bytes"])
            _free_unused()

    chosen = encoded.select(id_column, "ids")
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_column}` {kind}, ids binary, bytes binary")
