"""Finds credentials in texts: known shapes, and values that are costly to guess.

Three patterns find assignments to credential names, access-key ids and long
hexadecimal runs. Beside them, every value that stands in a credential context is
priced by dynamic programming: the cheapest way to write it as words, dates,
repeats, keyboard walks and brute-force characters gives the guesses an attacker
needs. Values above a threshold that no pattern covers whole are added, and so are
cheaper ones of which a pattern covers a part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.batches import in_portions, texts_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Names whose values are priced, and the value: quoted, or up to white space.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|api_?key|access_?key|private_?key)"""
    r"""["']?\x20{0,3}[:=]\x20{0,3}(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"']{6,}))""",
    re.IGNORECASE | re.ASCII)

#: Order in which kinds that start together are listed.
KINDS = ("assign", "access", "hex", "value")

#: Words that guessers try first, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "login", "master", "dragon", "monkey", "shadow", "secret",
    "sunshine", "princess", "football", "baseball", "superman", "batman", "trustno", "hello", "freedom", "whatever",
    "test", "user", "guest", "root", "default", "changeme", "example", "token", "pass", "temp",
    "summer", "winter", "spring", "autumn", "love", "money", "computer", "internet", "server", "qwerty",
)
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:19|20)\d\d")

_COMMON = {word: math.log2(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
#: Letters of the shortest and longest words that count as such.
SHORTEST_WORD, LONGEST_WORD = 4, 20
_NEIGHBOURS = {pair for row in KEYBOARD_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
_LOOKS_LIKE = str.maketrans("@4301$5!7", "aaeoissit")


def word_costs(ranks: Mapping[bytes, int]) -> dict[str, float]:
    """What each word of a vocabulary costs to guess, in bits: the logarithm of its rank.

    ``ranks`` maps tokens to numbers that rise as tokens get rarer. Words that guessers try
    first keep their lower cost.
    """
    words = dict(_COMMON)
    for token, rank in ranks.items():
        word = token.strip().lower()
        if word.isalpha() and word.isascii() and SHORTEST_WORD <= len(word) <= LONGEST_WORD:
            name = word.decode()
            words[name] = min(words.get(name, math.inf), math.log2(rank + 2))
    return words


def _character_bits(char: str) -> float:
    if char.isdigit():
        return math.log2(10)
    return math.log2(26 if "a" <= char.lower() <= "z" else 33 if char.isascii() else 1000)


def guess_bits(value: str, words: Mapping[str, float] = _COMMON) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    ``best[i]`` is the least cost of the first i characters; each segment that ends at
    i is a brute-force character, a repeat, a keyboard walk, a date or one of ``words``.
    """
    lower = value.lower()
    plain = lower.translate(_LOOKS_LIKE)
    dates = {match.end(): match.start() for match in DATE.finditer(value)}
    best, repeat, walk = [0.0], 0, 0  # where the repeat and the walk that reach i begin
    for end in range(1, len(value) + 1):
        at = end - 1
        if at and lower[at] != lower[at - 1]:
            repeat = at
        if at and (lower[at - 1], lower[at]) not in _NEIGHBOURS:
            walk = at
        cost = best[at] + _character_bits(value[at])
        for start in {repeat, walk}:
            if end - start >= 3:
                cost = min(cost, best[start] + _character_bits(value[start]) + math.log2(end - start) + 1)
        if end in dates:
            cost = min(cost, best[dates[end]] + (15 if end - dates[end] > 4 else 7))
        for start in range(max(0, end - LONGEST_WORD), end - SHORTEST_WORD + 1):
            word = plain[start:end]
            if word in words:
                as_is = value[start:end] == word
                cost = min(cost, best[start] + words[word] + (0 if as_is else 2))
        best.append(cost)
    return best[-1]


def find_secrets(text: str, least_bits: float,
                 words: Mapping[str, float] = _COMMON) -> list[tuple[str, int, int, float | None]]:
    """Spans of ``text`` as (kind, start, end, guess bits), by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end(), guess_bits(m[2], words)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end(), None) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), None) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        covered = [(start, end) for _, start, end, _ in found]
        for match in CONTEXT.finditer(text):
            start, end = match.span(match.lastindex)
            if any(a <= start and end <= b for a, b in covered):
                continue
            bits = guess_bits(text[start:end], words)
            if bits >= least_bits or any(a < end and start < b for a, b in covered):
                found.append(("value", start, end, bits))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("guess_bits", T.DoubleType())]))


def scan(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         least_bits: float = 40.0, words: Mapping[str, float] = _COMMON) -> DataFrame:
    """One row per input row: its id column and ``secrets``, the spans found, in code points.

    A null or empty text has none. ``value`` spans take at least 2 ** ``least_bits`` guesses
    or complete a span of another kind. ``words`` are those that guessers know, with their cost in
    bits; ``word_costs`` makes them from a vocabulary.
    """
    known = texts.sparkSession.sparkContext.broadcast(words)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("guess_bits", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches):
            spans = [[dict(zip(("kind", "start", "end", "guess_bits"), x)) for x in find_secrets(text, least_bits, known.value)]
                     for text in texts_of(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], [id_column, "secrets"])

    chosen = texts.select(id_column, text_column)
    schema = T.StructType([chosen.schema[0], T.StructField("secrets", SPANS)])
    return chosen.mapInArrow(run, schema)


def redact(texts: DataFrame, text_column: str = "text", least_bits: float = 40.0,
           mark: str = "[secret]", words: Mapping[str, float] = _COMMON) -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``mark``.

    Overlapping spans are replaced together; null texts stay null.
    """
    known = texts.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, text_at=at):
            texts = batch.column(at).to_pylist()
            for row, text in enumerate(texts):
                parts, done = [], 0
                for _, start, end, _ in find_secrets(text or "", least_bits, known.value):
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                if parts:
                    texts[row] = "".join(parts) + text[done:]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    at = texts.columns.index(text_column)
    return texts.mapInArrow(run, texts.schema)


def digest(scanned: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts per kind and the spans as text, for comparing scans.

    Spans are listed as kind:start:end; ``base_sha256`` is the digest of those that
    the three patterns found.
    """
    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long")

    return scanned.select(
        id_column, *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("secrets", lambda x: x.kind != "value")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), F.expr("transform(secrets, x -> x.guess_bits)").alias("guess_bits"))
