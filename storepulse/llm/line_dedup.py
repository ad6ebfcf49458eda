"""Removes lines that repeat an earlier line exactly or but for a few characters.

Lines within t edits of each other share one of t + 1 segments unchanged. Each line is
indexed by its segments and probes, for every length it could match, the few substrings
where such a segment can lie. Lines that meet in an index entry are compared by banded
bit-parallel edit distance. Texts stay in place until then: the index holds hashes only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import in_portions, texts_of
from storepulse.llm.tables import bounded, unused, whole_groups
from storepulse.session import shared_dir

#: Lines that a task remembers having indexed, pairs compared at a time, lines of an entry in one part.
REMEMBERED, PAIRS, PART = 500_000, 50_000, 500

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _lines(batches: Iterable[pa.RecordBatch], shortest: int,
           filled: bool = False) -> Iterator[tuple[list, list[int], list[str]]]:
    """Document ids, line numbers and lines of at least ``shortest`` characters; with
    ``filled``, also shorter ones that aren't blank."""
    for batch in in_portions(batches):
        ids, numbers, lines = [], [], []
        for id_, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            for number, line in enumerate(text.split("\n")):
                if len(line) >= shortest or filled and line.strip():
                    ids.append(id_)
                    numbers.append(number)
                    lines.append(line)
        yield ids, numbers, lines


def _keys(lines: list[str]) -> np.ndarray:
    """128 bits for each line, as two signed numbers."""
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(line.encode()) for line in lines), np.int64).reshape(-1, 2)


def _flat(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All characters after each other as numbers, and each line's start and length."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    return np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32), np.cumsum(lengths) - lengths, lengths


def segment_probes(edits: int) -> list[tuple[int, int, int]]:
    """Which substrings to look up: (length difference, segment, shift of its start).

    A line that is d characters longer than another and within ``edits`` of it holds one of
    the other's segments at one of these shifts.
    """
    return [(longer, segment, shift) for longer in range(edits + 1) for segment in range(edits + 1)
            for shift in range(max(-segment, longer - edits + segment), min(segment, longer + edits - segment) + 1)]


def signatures(lines: list[str], edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Index entries: each probe's hashes, the lines they belong to, and whether the lines
    also own those entries as their segments."""
    chars, starts, lengths = _flat(lines)
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(chars), _BASE, np.uint64)), dtype=np.uint64)
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(chars), _INVERSE, np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64))
    for longer, segment, shift in segment_probes(edits):
        other = lengths - longer
        begin = segment * other // (edits + 1)
        end = (segment + 1) * other // (edits + 1) + shift
        begin = begin + shift
        fits = np.flatnonzero((begin >= 0) & (end <= lengths) & (end > begin))
        a, b = (starts + begin)[fits], (starts + end)[fits]
        code = (sums[b] - sums[a]) * inverse[a] + (other[fits] * (edits + 1) + segment).astype(np.uint64) * np.uint64(
            0xD6E8FEB86659FD93)
        code = (code ^ (code >> np.uint64(32))) * np.uint64(_BASE)
        yield code.view(np.int64), fits, longer == 0 and shift == 0


def within_edits(chars: np.ndarray, a: np.ndarray, a_lengths: np.ndarray, b: np.ndarray, b_lengths: np.ndarray,
                 edits: int) -> np.ndarray:
    """Which pairs of strings in ``chars`` are at most ``edits`` edits apart.

    Strings start at a and b; those at a are at least as long, and longer than ``edits``.
    The band of the distance matrix around its diagonal lies in the top bits of one word
    per pair, and moves one row down with every character of the string at b.
    """
    one, top = np.uint64(1), np.uint64(1 << 63)
    down = np.full(len(a), ((1 << (edits + 1)) - 1) << (63 - edits), np.uint64)
    up, distance, bottom = np.zeros(len(a), np.uint64), np.full(len(a), edits), np.full(len(a), 1 << 62, np.uint64)
    live = (a_lengths - b_lengths <= edits)
    out = np.zeros(len(a), bool)
    rows = np.flatnonzero(live)
    down, up, distance, bottom = down[rows], up[rows], distance[rows], bottom[rows]
    for at in range(int(b_lengths.max(initial=0))):
        over = b_lengths[rows] <= at
        if over.any():
            out[rows[over]] = distance[over] <= edits
            rows, down, up, distance, bottom = (x[~over] for x in (rows, down, up, distance, bottom))
        char, same = chars[b[rows] + at], np.zeros(len(rows), np.uint64)
        for bit in range(2 * edits + 1):  # the band's rows around this column
            row = at + edits - bit
            inside = (row >= 0) & (row < a_lengths[rows])
            equal = inside & (chars[np.where(inside, a[rows] + row, 0)] == char)
            same |= equal.astype(np.uint64) << np.uint64(63 - bit)
        zero = (((same & down) + down) ^ down) | same | up
        right, left = up | ~(zero | down), zero & down
        diagonal = at < a_lengths[rows] - edits
        distance = distance + np.where(diagonal, (zero & top) == 0,
                                       ((right & bottom) != 0).astype(int) - ((left & bottom) != 0))
        bottom = np.where(diagonal, bottom, bottom >> one)
        shifted = zero >> one
        down, up = left | ~(shifted | right), shifted & right
        if at % 16 == 15:
            near = distance <= 2 * edits  # the last rows can take back at most ``edits``
            rows, down, up, distance, bottom = (x[near] for x in (rows, down, up, distance, bottom))
        if not len(rows):
            break
    out[rows] = distance <= edits
    return out


def _pairs(group: np.ndarray, owns: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows that meet in a group, about ``PAIRS`` pairs at a time: one owns the entry, and
    they come from two parts (0 and 1) or from a group that is whole (2)."""
    bounds = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1))
    left, right, size = [], [], 0
    for first, end in zip(bounds.tolist(), bounds[1:].tolist()):
        holders = first + np.flatnonzero(owns[first:end])
        step = max(1, PAIRS // (end - first))
        for start in range(0, len(holders), step):
            some = holders[start:start + step]
            a, b = np.repeat(some, end - first), np.tile(np.arange(first, end), len(some))
            fit = (part[a] != part[b]) | (part[a] == 2)
            left.append(a[fit])
            right.append(b[fit])
            size += len(left[-1])
            if size >= PAIRS:
                yield np.concatenate(left), np.concatenate(right)
                left, right, size = [], [], 0
    if size:
        yield np.concatenate(left), np.concatenate(right)


def _near_later(lines: list[str], order: np.ndarray, row: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]],
                edits: int) -> np.ndarray:
    """Distinct lines that are near another one before them in ``order``.

    ``pairs`` are pairs of rows, and row i holds line row[i]; each pair of lines is compared once
    per portion.
    """
    chars, starts, lengths = _flat(lines)
    later = np.zeros(len(lines), bool)
    for a, b in pairs:
        a, b = row[a], row[b]
        a, b = np.where(order[a] < order[b], a, b), np.where(order[a] < order[b], b, a)
        fit = (a != b) & ~later[b] & (np.abs(lengths[a] - lengths[b]) <= edits)
        a, b = np.divmod(np.unique(a[fit] * len(lines) + b[fit]), len(lines))
        swap = lengths[a] < lengths[b]
        near = within_edits(chars, starts[np.where(swap, b, a)], np.maximum(lengths[a], lengths[b]),
                            starts[np.where(swap, a, b)], np.minimum(lengths[a], lengths[b]), edits)
        later[b[near]] = True
    return np.flatnonzero(later)


def repeated_lines(texts: DataFrame, edits: int = 2, shortest: int = 20, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The lines to remove: id, ``line`` (number from 0) and ``near``, false for exact repeats.

    A line is removed if an equal line comes first by document id and line number, or, among
    lines of at least ``shortest`` characters, one at most ``edits`` edits away. In shorter
    lines, such as years or names, so many edits make another line. Short blank lines stay.
    """
    shared_dir(texts.sparkSession)
    docs = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers, lines in _lines(batches, shortest, filled=True):
            keys = _keys(lines)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), pa.array(keys[:, 0]),
                                   pa.array(keys[:, 1])], ["id", "line", "key", "check"])

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, _, lines in _lines(batches, shortest):
            seen = set() if len(seen) > REMEMBERED else seen
            fresh = {key: line for key, line in zip(_keys(lines)[:, 0].tolist(), lines) if key not in seen}
            seen.update(fresh)
            keys = np.fromiter(fresh, np.int64, len(fresh))
            for code, of, owner in signatures(list(fresh.values()), edits):
                yield pa.record_batch([pa.array(code), pa.array(keys[of]), pa.array(np.full(len(of), owner))],
                                      ["entry", "key", "owns"])

    def shared_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "entry", 100_000):
            entry, key, owns = (x.to_numpy() for x in table.columns)
            first = np.flatnonzero(np.diff(entry, prepend=entry[0] - 1))
            some = (np.minimum.reduceat(key, first) != np.maximum.reduceat(key, first)) & np.logical_or.reduceat(owns, first)
            yield from table.filter(pa.array(np.repeat(some, np.diff(first, append=len(entry))))).to_batches()

    found = docs.mapInArrow(find, "id long, line long, key long, check long").checkpoint()
    firsts = found.groupBy("key", "check").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("copies"))
    again = firsts.where("copies > 1").select("key", "check", "first").checkpoint()
    exact = (found.join(bounded(again), ["key", "check"]).where("struct(id, line) <> first")
             .select("id", "line", F.lit(False).alias("near")))

    entries = docs.mapInArrow(index, "entry long, key long, owns boolean").repartition("entry").sortWithinPartitions("entry")
    meeting = (entries.mapInArrow(shared_entries, "entry long, key long, owns boolean")
               .groupBy("entry", "key").agg(F.max("owns").alias("owns")).checkpoint())
    near = _near_keys(docs, found, meeting, edits, shortest)
    return exact.union(found.join(bounded(near), "key").join(exact.select("id", "line"), ["id", "line"], "left_anti")
                       .select("id", "line", F.lit(True))).withColumnRenamed("id", id_column)


def _near_keys(docs: DataFrame, found: DataFrame, meeting: DataFrame, edits: int, shortest: int) -> DataFrame:
    """Keys of the lines that are near an earlier one, among those that meet in an entry."""
    keys = meeting.select("key").distinct().checkpoint()
    firsts = found.join(bounded(keys), "key").groupBy("key").agg(F.min(F.struct("id", "line")).alias("first")).checkpoint()
    wanted = firsts.groupBy(F.col("first.id").alias("id")).agg(F.collect_list("first.line").alias("lines")).checkpoint()
    lines = (docs.join(bounded(wanted), "id").select("id", F.explode("lines").alias("line"), F.split("text", "\n").alias("all"))
             .select(F.struct("id", "line").alias("first"), F.expr("all[cast(line AS int)]").alias("text")))
    texts = firsts.join(lines, "first").select("key", "text", F.xxhash64("first").alias("place"), "first")
    sizes = meeting.groupBy("entry").count().where(F.col("count") > PART).select(
        "entry", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    # large entries are cut into parts; every two parts meet in one group, as in (least, greatest)
    dealt = (meeting.join(sizes, "entry", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod("key", "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("key", "owns", F.xxhash64("entry", F.least("part", "other"), F.greatest("part", "other")).alias("group"),
                     F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1)
                     .alias("part")))
    rows = dealt.join(texts, "key").select("group", "key", "text", "first.id", "first.line", "owns", "part")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", 20_000):
            group, key, id_, line, owns, part = (table.column(x).to_numpy() for x in ("group", "key", "id", "line", "owns", "part"))
            distinct, first, row = np.unique(key, return_index=True, return_inverse=True)
            order = np.empty(len(distinct), np.int64)
            order[np.lexsort((line[first], id_[first]))] = np.arange(len(distinct))
            later = _near_later(table.column("text").take(pa.array(first)).to_pylist(), order, row,
                                _pairs(group, owns, part), edits)
            yield pa.record_batch([pa.array(distinct[later])], ["key"])

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "key long").distinct().checkpoint()


def without_repeated_lines(texts: DataFrame, edits: int = 2, shortest: int = 20, id_column: str = "doc_id",
                           text_column: str = "text", count_column: str = "removed_lines") -> DataFrame:
    """The same rows and columns without repeated lines, and ``count_column``, how many went.

    Null texts stay null. Ids are whole numbers; rows that share an id lose the same lines.
    A column that is already called ``count_column`` is replaced.
    """
    lines = unused("lines", texts.columns)
    gone = (repeated_lines(texts, edits, shortest, id_column, text_column).distinct().groupBy(id_column)
            .agg(F.collect_set(F.col("line").cast("int")).alias(lines)).checkpoint())
    kept = F.expr(f"array_join(filter(split(`{text_column}`, '\\n'), (x, i) -> NOT array_contains({lines}, i)), '\\n')")
    return (texts.join(bounded(gone), id_column, "left")
            .withColumn(text_column, F.when(F.col(lines).isNull(), F.col(text_column)).otherwise(kept))
            .select(*(F.col(f"`{name}`") for name in texts.columns if name.lower() != count_column.lower()),
                    F.coalesce(F.size(lines), F.lit(0)).alias(count_column)))
