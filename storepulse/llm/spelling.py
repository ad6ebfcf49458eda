"""Groups spelling variants: rare words that are one letter away from a much commoner one.

Two words at least 7 letters long that differ by one letter share their first three or
their last three letters, so words are dealt by both. Words dealt together are held as a
bit-sliced index: for every position and letter, one bit per word that has it there. A word
looks up all others at once. Going through its letters, it keeps the set of words that agree
so far, and the sets that have used up their one error: a replaced letter, or one too many on
either side, after which positions are compared shifted by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import bounded, whole_groups
from storepulse.session import shared_dir

#: Words in one index; words with a common beginning or end beyond it are spread over several.
WORDS = 4096
#: Letters at the beginning and end by which words are dealt, and the least length that allows it.
AFFIX, SHORTEST = 3, 7
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(texts: DataFrame, least: int = 2, slips: int = 31, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``word`` and ``n``: words of Latin letters that occur at least ``least`` times.

    Only A to Z are put in lower case. About one in ``slips`` combinations of document and word
    loses a letter, as if mistyped: which one, the CRC-32 of ``<id>:<word>`` decides. Words
    under 7 letters are left out. Null texts have no words; a null id counts as empty.
    """
    found = texts.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.explode(
        F.regexp_extract_all(text_column, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{SHORTEST},}}"), F.lit(0))).alias("run"))
    lower = found.select("id", F.translate("run", UPPER, LOWER).alias("run")).selectExpr(
        "run", "crc32(encode(concat(id, ':', run), 'UTF-8')) AS h")
    words = lower.selectExpr(f"""CASE WHEN h % {slips} <> 0 THEN run
        ELSE concat(left(run, int(h % length(run))), substr(run, int(h % length(run)) + 2)) END AS word""")
    return (words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))


def _bits(chosen: np.ndarray) -> np.ndarray:
    """Rows of truth values as 64-bit words."""
    packed = np.packbits(chosen, axis=-1, bitorder="little")
    short = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, short)]).view(np.uint64)


def one_error_pairs(words: list[str], asked: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an asked and a held word that differ by one inserted, deleted or replaced letter.

    Words have letters up to U+00FF; ``asked`` and ``held`` are their numbers.
    """
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    asked = asked[np.argsort(-lengths[asked], kind="stable")]
    asked_lengths, held_lengths = lengths[asked], lengths[held]
    codes = np.unique(letters)
    rank = np.zeros(256, np.int64)
    rank[codes] = np.arange(len(codes))

    def index(position: int) -> np.ndarray:
        """Bits of the held words by the letter they have at this position."""
        some = np.flatnonzero(held_lengths > position) if position >= 0 else np.zeros(0, np.int64)
        at = np.zeros((len(codes), len(held)), bool)
        at[rank[letters[starts[held[some]] + position]], some] = True
        return _bits(at)

    agree = np.tile(_bits(np.ones(len(held), bool)), (len(asked), 1))
    replaced, asked_longer, held_longer = (np.zeros_like(agree) for _ in range(3))
    of_length = {n: _bits(held_lengths == n) for n in np.unique(held_lengths).tolist()}
    none = np.zeros_like(agree[:1])
    before, here, after = index(-1), index(0), index(1)
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for position in range(int(asked_lengths.max(initial=0))):
        active = int(np.searchsorted(-asked_lengths, -position, side="left"))  # longer than the position
        own = rank[letters[starts[asked[:active]] + position]]
        same = here[own]
        e, r, a, h = (x[:active] for x in (agree, replaced, asked_longer, held_longer))
        r &= same
        r |= e & ~same
        a &= before[own]
        a |= e
        h |= e
        h &= after[own]
        e &= same
        ends = slice(int(np.searchsorted(-asked_lengths, -position - 1, side="left")), active)
        if ends.start < active:
            n = position + 1
            near = (replaced[ends] & of_length.get(n, none) | asked_longer[ends] & of_length.get(n - 1, none)
                    | (held_longer[ends] | agree[ends]) & of_length.get(n + 1, none)).view(np.uint8)
            row, byte = np.nonzero(near)
            which, bit = np.nonzero(np.unpackbits(near[row, byte][:, None], axis=1, bitorder="little"))
            pairs.append((asked[ends][row[which]], held[byte[which] * 8 + bit]))
        before, here, after = here, after, index(position + 2)
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _best_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For words sorted by cell and word: how many near words each has there, and the commonest."""
    for table in whole_groups(batches, "cell", WORDS):
        cells, counts = table.column("cell").to_numpy(), table.column("n").to_numpy()
        role, by_end = table.column("role").to_numpy(), table.column("by_end").to_numpy()
        words = table.column("word").to_pylist()
        begins = np.array([word[:AFFIX] for word in words])
        edges = np.append(np.flatnonzero(np.diff(cells, prepend=cells[0] - 1)), len(cells))
        start = 0
        while start < len(edges) - 1:  # cells together while they fit an index
            end = max(start + 1, int(np.searchsorted(edges, edges[start] + WORDS, side="right")) - 1)
            rows = np.arange(edges[start], edges[end])
            start = end
            some = [words[i] for i in rows]
            a, b = one_error_pairs(some, np.flatnonzero(role[rows] != 1), np.flatnonzero(role[rows] != 2))
            a, b = rows[a], rows[b]
            # words with a common beginning have met by it already
            good = (cells[a] == cells[b]) & (~by_end[a] | (begins[a] != begins[b]))
            a, b = a[good], b[good]
            order = np.lexsort((b, -counts[b], a))  # within a cell, rows are in word order
            found, first, near = np.unique(a[order], return_index=True, return_counts=True)
            best = b[order][first]
            yield pa.record_batch([pa.array([words[i] for i in found], pa.string()), pa.array(near),
                                   pa.array([words[i] for i in best], pa.string()), pa.array(counts[best])],
                                  ["word", "near", "best", "best_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Adds to ``word`` and ``n`` the number of near words, ``n_near``, and the commonest of
    them, ``best`` with ``best_n`` (ties: the first in code-point order; null if there is none).

    Words are distinct, of letters up to U+00FF, and at least 7 letters long.
    """
    sides = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end")).withColumn(
        "affix", F.expr(f"if(by_end, right(word, {AFFIX}), left(word, {AFFIX}))"))
    shared_dir(words.sparkSession)
    crowded = bounded(sides.groupBy("by_end", "affix").agg(F.ceil(F.count("*") / WORDS).cast("int").alias("parts"))
                      .where("parts > 1").checkpoint())
    # Where many words share an affix, each part of them asks each part: role 1 is asked
    # only, 2 asks only, 0 does both.
    dealt = sides.join(crowded, ["by_end", "affix"], "left").withColumn(
        "parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.expr("int(pmod(xxhash64(word), parts))"))
    cells = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).withColumn("pair", F.explode(F.expr(
        "if(other = part, array(struct(part AS held, part AS asking, 0 AS role)), "
        "array(struct(part AS held, other AS asking, 1 AS role), struct(other AS held, part AS asking, 2 AS role)))")))
    keyed = cells.select(F.xxhash64("by_end", "affix", "pair.held", "pair.asking").alias("cell"), "by_end",
                         "pair.role", "word", "n")
    found = keyed.repartition("cell").sortWithinPartitions("cell", "word").mapInArrow(
        _best_neighbours, "word string, near long, best string, best_n long")
    own = words.select("word", "n", F.lit(0).cast("long").alias("near"), F.lit(None).cast("string").alias("best"),
                       F.lit(None).cast("long").alias("best_n"))
    both = own.unionByName(found.withColumn("n", F.lit(None).cast("long")))
    commonest = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("falling"), "best")))
    return both.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), commonest.alias("top")).select(
        "word", "n", "n_near", "top.best", (-F.col("top.falling")).alias("best_n"))


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of each word: its commonest near word, if at least ``times`` as common.

    Returns ``word``, ``form`` and ``form_n`` (null without one), ``root`` (where following the
    forms ends; the word itself without one), ``n`` and ``n_near``.
    """
    shared_dir(words.sparkSession)
    usual = F.col("best_n") >= times * F.col("n")
    near = near_words(words.checkpoint()).select(
        "word", "n", "n_near", F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")).checkpoint()
    # Each form is commoner than its word, so chains are short; every round doubles the steps taken.
    steps = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = steps.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = further.drop("moved")
        if not further.where("moved").take(1):
            break
    return near.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
