"""Helpers for functions that map Arrow batches of texts inside tasks.

Texts are handled as one buffer with offsets, so that work on single words can be
done once for each distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of about this many bytes are handed to an operator at a time.
BATCH_BYTES = 2_000_000

_ASCII_WHITE = np.zeros(256, bool)
_ASCII_WHITE[[*range(9, 14), *range(28, 33)]] = True
#: Punctuation but for the apostrophe, which can belong to the letters around it.
_MARK = np.zeros(256, bool)
_MARK[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_ASCII_WORD = np.zeros(256, bool)
_ASCII_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def texts_of(column: pa.Array) -> list[str]:
    """The column's strings; null counts as the empty text."""
    return ["" if x is None else x for x in column.to_pylist()]


def in_portions(batches: Iterable[pa.RecordBatch], text_at: int = 1,
                most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def buffer_of(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """The values of a string or binary column in one array, and each row's bounds in it.

    Row i lies between bounds i and i + 1. Null counts as empty.
    """
    wide = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    offsets = np.frombuffer(wide.buffers()[1], np.int32)[wide.offset:wide.offset + len(wide) + 1].astype(np.int64)
    data = wide.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the values between bounds i and i + 1."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def white_bytes(text: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space."""
    white = _ASCII_WHITE[text]
    for first in np.flatnonzero((text == 0xC2) | (text >= 0xE1) & (text <= 0xE3)).tolist():
        if text[first] == 0xC2:
            size = 2 * (text[first + 1] in (0x85, 0xA0))
        else:
            size = 3 * bytes(text[first:first + 3]).decode("utf-8", "replace").isspace()
        white[first:first + size] = True
    return white


def spaced_parts(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the parts of each text start, cutting before every single space between words
    and before a mark that follows a letter or digit.

    A space next to other white space doesn't cut, so each part keeps its own runs.
    Tokenizers that separate words and marks give the same for a text as for its parts.
    """
    white = white_bytes(text)
    cut = np.zeros(len(text) + 1, bool)
    if len(text) > 2:
        cut[1:-2] = (text[1:-1] == 32) & ~white[:-2] & ~white[2:]
        word = _ASCII_WORD[text]
        word[1:] |= (text[:-1] == 0xC3) & (text[1:] != 0x97) & (text[1:] != 0xB7)
        cut[1:-1] |= _MARK[text[1:]] & word[:-1]
    cut[bounds[:-1]] = True
    return np.flatnonzero(cut[:len(text)])


def word_parts(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the parts of each text start, cutting before every word.

    A part is a word with the white space after it; a text that starts with white space
    has a part for that.
    """
    white = white_bytes(text)
    cut = np.zeros(len(text) + 1, bool)
    cut[1:-1] = ~white[1:] & white[:-1]
    cut[bounds[:-1]] = True
    return np.flatnonzero(cut[:len(text)])


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of integers; run i begins at starts[i], none is empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    terms = (values.astype(np.uint64) + np.uint64(1)) * powers[place]
    return np.add.reduceat(terms, starts) ^ (lengths.astype(np.uint64) << np.uint64(40))


def distinct_runs(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups equal runs of integers: the first run of each group, and each run's group.

    Runs follow each other; run i begins at starts[i]. They are grouped by a 64-bit
    hash, then compared with their group's first run.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = np.diff(starts, append=len(values))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    _, first, group = np.unique(run_hashes(values, starts), return_index=True, return_inverse=True)
    same = np.repeat(starts[first][group], lengths) + place
    if not np.array_equal(lengths[first][group], lengths) or not np.array_equal(values[same], values):
        runs = [values[a:a + n].tobytes() for a, n in zip(starts.tolist(), lengths.tolist())]
        _, first, group = np.unique(np.array(runs, object), return_index=True, return_inverse=True)
    return first, group


def joined_runs(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``values`` after each other, and the bounds of each."""
    starts, sizes = (np.cumsum(lengths) - lengths)[chosen], lengths[chosen]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds


class Remembered:
    """Maps byte strings by a function of many at once; keeps up to ``most`` results, the latest ones."""

    def __init__(self, function: Callable[[list[bytes]], list[bytes]], most: int = 300_000):
        self.function, self.most, self.known = function, most, {}

    def __call__(self, keys: list[bytes]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        known = self.known
        new = list(dict.fromkeys([key for key in keys if key not in known]))
        known.update(zip(new, self.function(new)))
        return [known[key] for key in keys]


def mapped_runs(values: np.ndarray, starts: np.ndarray, bounds: np.ndarray, function: Remembered,
                dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Replaces each run by what ``function`` gives for its bytes; also the new bounds of the rows."""
    first, group = distinct_runs(values, starts)
    ends = np.append(starts, len(values))
    data, size = values.tobytes(), values.itemsize
    found = function([data[a:b] for a, b in zip((size * ends[first]).tolist(), (size * ends[first + 1]).tolist())])
    lengths = np.fromiter(map(len, found), np.int64, len(found)) // np.dtype(dtype).itemsize
    out, at = joined_runs(np.frombuffer(b"".join(found), dtype), lengths, group)
    return out, at[np.searchsorted(starts, bounds)]
