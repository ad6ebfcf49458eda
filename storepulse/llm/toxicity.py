"""Scores texts for toxicity with a support vector machine over a subsequence kernel.

Two words are alike if they share subsequences of four characters, gaps included; wider
subsequences count less. Insults with inserted characters, added endings or look-alike
digits thus stay close to the plain ones. The kernel is approximated from landmark words
(Nyström), so that the trained machine is one weight per subsequence.

Labels are given for whole texts, so training also finds the words that make a text
toxic: it takes each toxic text's most suspicious word as an example, as it stands and with a letter
inserted, and words of clean texts as counterexamples, trains, and chooses again. A text scores as its most
toxic word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import buffer_of, distinct_runs, in_portions, joined_runs, word_parts

LENGTH, SPAN, DECAY = 4, 7, 0.7
#: Places of a subsequence's characters after its first, and its weight.
PATTERNS = [(places, DECAY ** (places[-1] - LENGTH + 1)) for places in combinations(range(1, SPAN), LENGTH - 1)]
#: Symbols: letters 1 to 26, other scripts 27 to 29, start and end of a word.
START, END = 30, 31
#: The score of a text without words.
NO_WORD = -1.0


def _symbols() -> tuple[np.ndarray, np.ndarray]:
    plain, after_c3 = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
    for letter in range(26):
        plain[[65 + letter, 97 + letter]] = letter + 1
    for char, looks_like in zip("013457@$!", "oieastasi"):
        plain[ord(char)] = ord(looks_like) - 96
    plain[128:192] = 27 + np.arange(64) % 3
    for letter, accented in {"a": "àáâãäåæ", "c": "ç", "e": "èéêë", "i": "ìíîï", "n": "ñ", "o": "òóôõöø", "u": "ùúûü",
                             "s": "ß", "y": "ýÿ"}.items():
        for char in accented + (accented.upper() if letter != "s" else ""):
            if char.encode()[0] == 0xC3:
                after_c3[char.encode()[1]] = ord(letter) - 96
    return plain, after_c3


_PLAIN, _AFTER_C3 = _symbols()


def _word_starts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words of each text start; three or more single letters in a row are one word, spelled out."""
    starts = word_parts(values, bounds)
    if not len(starts):
        return starts
    letter = ((values | 32) >= 97) & ((values | 32) <= 122)
    single = (np.add.reduceat(letter, starts, dtype=np.int64) == 1) & (
        np.add.reduceat(values > 32, starts, dtype=np.int64) == 1)
    follows = single & np.append(False, single[:-1]) & ~np.isin(starts, bounds[:-1])
    run = np.cumsum(~follows)
    return starts[~follows | (np.bincount(run)[run] < 3)]


@dataclass
class Words:
    """Words as symbols after each other; word i lies between bounds i and i + 1."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, bounds: np.ndarray) -> Words:
        """Folds UTF-8 words: case, accents and look-alike digits go, punctuation is dropped."""
        symbols = _PLAIN[values]
        accented = np.flatnonzero(values[:-1] == 0xC3) + 1
        symbols[accented] = _AFTER_C3[values[accented]]
        kept = np.concatenate([[0], np.cumsum(symbols > 0)])[bounds]
        symbols = np.insert(symbols[symbols > 0], np.repeat(kept, 2)[1:-1], np.tile([START, END], len(bounds) - 1))
        return cls(symbols.astype(np.int32), kept + 2 * np.arange(len(bounds)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, chosen: np.ndarray) -> Words:
        return Words(*joined_runs(self.symbols, np.diff(self.bounds), chosen))

    def disturbed(self, chance: np.random.Generator) -> Words:
        """The words, each with one random letter inserted between two of its own."""
        inner = np.maximum(np.diff(self.bounds) - 3, 1)
        at = self.bounds[:-1] + np.minimum(2 + chance.integers(0, inner), np.diff(self.bounds) - 1)
        return Words(np.insert(self.symbols, at, chance.integers(1, 27, len(self))),
                     self.bounds + np.arange(len(self.bounds)))

    def __add__(self, other: Words) -> Words:
        return Words(np.concatenate([self.symbols, other.symbols]),
                     np.concatenate([self.bounds, self.bounds[-1] + other.bounds[1:]]))

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each pattern: the subsequences' codes, their words, and the weight."""
        word = np.repeat(np.arange(len(self)), np.diff(self.bounds))
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(word))
        for places, weight in PATTERNS:
            at = np.flatnonzero(room > places[-1])
            code = self.symbols[at]
            for place in places:
                code = (code << 5) | self.symbols[at + place]
            yield code, word[at], weight

    def scale(self) -> np.ndarray:
        """What each word's sums are divided by: the root of its squared weights."""
        lengths = np.diff(self.bounds)
        return np.sqrt(sum(weight ** 2 * np.maximum(lengths - places[-1], 0) for places, weight in PATTERNS) + 1e-9)

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Each word's scaled sum of the weights of its subsequences."""
        total = np.zeros(len(self))
        for code, word, weight in self.subsequences():
            total += weight * np.bincount(word, weights[code], len(self))
        return total / self.scale()


def _kernel(words: Words, landmarks: Words) -> np.ndarray:
    """Kernel values between words and landmarks."""
    codes = np.unique(np.concatenate([code for code, _, _ in landmarks.subsequences()]))
    place = np.full(1 << (5 * LENGTH), -1, np.int32)
    place[codes] = np.arange(len(codes))
    table = np.zeros((len(codes), len(landmarks)), np.float32)
    for code, word, weight in landmarks.subsequences():
        np.add.at(table, (place[code], word), weight)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for code, word, weight in words.subsequences():
        at = place[code]
        known = np.flatnonzero(at >= 0)
        for start in range(0, len(known), 50_000):
            some = known[start:start + 50_000]
            first = np.flatnonzero(np.diff(word[some], prepend=-1))
            out[word[some][first]] += weight * np.add.reduceat(table[at[some]], first)
    return out / words.scale()[:, None] / landmarks.scale()


def _train_machine(features: np.ndarray, toxic: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    side, w = np.where(toxic, 1.0, -1.0), np.zeros(x.shape[1])
    for _ in range(20):
        wrong = side * (x @ w) < 1
        part, own = x[wrong], cost[wrong]
        new = np.linalg.solve(part.T @ (part * own[:, None]) + 1e-2 * np.eye(len(w)), part.T @ (own * side[wrong]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """Weight of every subsequence, the bias, and the curve from margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float = 4.0
    middle: float = 0.0

    def word_margins(self, words: Words) -> np.ndarray:
        return words.weighted(self.weights) + self.bias

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The margin of each text's most toxic word; each distinct word is scored once."""
        values, bounds = buffer_of(texts)
        starts = _word_starts(values, bounds)
        if not len(starts):
            return np.full(len(texts), NO_WORD)
        first, group = distinct_runs(values, starts)
        words = Words.of(*joined_runs(values, np.diff(starts, append=len(values)), first))
        margins = self.word_margins(words)[group]
        rows = np.searchsorted(starts, bounds)
        some = np.flatnonzero(np.diff(rows))
        out = np.full(len(texts), NO_WORD)
        out[some] = np.maximum.reduceat(margins, rows[some])
        return out

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.slope * (self.middle - margins), -50, 50)))


def _suspicion(words: Words, text_words: np.ndarray, text_of: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """A first guess at each word: how much more toxic than clean texts hold its rarest run."""
    code, word, _ = next(words.subsequences())
    by_word, count = np.argsort(word, kind="stable"), np.bincount(word, minlength=len(words))
    runs, at = joined_runs(code[by_word], count, text_words)
    pairs = np.unique((np.repeat(text_of, np.diff(at)).astype(np.int64) << 20) | runs)
    seen = [np.bincount(pairs[toxic[pairs >> 20] == kind] & 0xFFFFF, minlength=1 << 20) for kind in (False, True)]
    odds = np.log((seen[1] + 0.5) / (seen[0] * (toxic.sum() / max(1, (~toxic).sum())) + 0.5))
    out = np.full(len(words), -10.0)
    np.maximum.at(out, word, odds[code])
    return out


def train(texts: list[str], labels: list[bool], landmarks: int = 300, turns: int = 5, seed: int = 7) -> ToxicityModel:
    """Trains on labelled texts; without both kinds of label every text scores as clean."""
    toxic, chance = np.array(labels, bool), np.random.default_rng(seed)
    values, bounds = buffer_of(pa.array(texts, pa.string()))
    starts = _word_starts(values, bounds)
    if toxic.all() or not toxic.any() or not len(starts):
        return ToxicityModel(np.zeros(1 << (5 * LENGTH), np.float32), NO_WORD)
    first, group = distinct_runs(values, starts)
    words = Words.of(*joined_runs(values, np.diff(starts, append=len(values)), first))
    text_of = np.searchsorted(bounds, starts, side="right") - 1
    clean_words = np.unique(group[~toxic[text_of]])
    clean = np.zeros(len(words), bool)
    clean[clean_words] = True
    score = _suspicion(words, group, text_of, toxic)
    negatives = chance.choice(clean_words, min(len(clean_words), 6000), replace=False)
    bags = np.flatnonzero(np.diff(text_of, prepend=-1))
    for _ in range(turns):
        masked = np.where(clean, -np.inf, score)[group]
        top = np.maximum.reduceat(masked, bags)
        own = (masked == np.repeat(top, np.diff(bags, append=len(group)))) & np.isfinite(masked) & toxic[text_of]
        positives = np.unique(group[own])
        hard = clean_words[np.argsort(-score[clean_words])[:3000]]
        negatives = np.unique(np.concatenate([negatives, hard]))
        toxic_words, weight = words.take(positives), len(negatives) / len(positives)
        examples = toxic_words + toxic_words.disturbed(chance) + words.take(negatives)
        is_toxic = np.arange(len(examples)) < 2 * len(positives)
        marks = words.take(np.concatenate([
            chance.choice(positives, min(len(positives), landmarks // 2), replace=False),
            chance.choice(hard, min(len(hard), landmarks // 2), replace=False)]))
        size, turn = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
        root = turn[:, size > 1e-4] / np.sqrt(size[size > 1e-4])
        found = _train_machine(_kernel(examples, marks) @ root, is_toxic,
                               np.repeat([weight, weight / 20, 1.0], [len(positives), len(positives), len(negatives)]))
        per_mark = root @ found[:-1] / marks.scale()
        weights = np.zeros(1 << (5 * LENGTH))
        for code, word, weight in marks.subsequences():
            np.add.at(weights, code, weight * per_mark[word])
        model = ToxicityModel(weights.astype(np.float32), float(found[-1]))
        score = model.word_margins(words)
    _calibrate(model, np.maximum.reduceat(score[group], bags), toxic[text_of[bags]])
    return model


def _calibrate(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray) -> None:
    """Puts the middle of the curve where the fewest training texts fall on the wrong side."""
    order = np.argsort(margins)
    margins, toxic = margins[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(~toxic[::-1])[::-1], [0]])
    best = np.flatnonzero(wrong == wrong.min())
    cut = int(best[len(best) // 2])
    model.middle = float((margins[max(cut - 1, 0)] + margins[min(cut, len(margins) - 1)]) / 2)


def learn(texts: DataFrame, labels: DataFrame, id_column: str = "doc_id", most: int = 1500,
          most_chars: int = 10_000) -> ToxicityModel:
    """Trains on a sample of the labelled texts: up to ``most`` toxic and as many clean ones,
    none longer than ``most_chars``.

    ``labels`` has the id and ``toxic`` (1 or 0); other values and null texts are left out.
    """
    usable = texts.where(F.length("text") <= most_chars).select(id_column, "text")
    given = labels.where("toxic IN (0, 1)").select(id_column, F.col("toxic").cast("boolean").alias("toxic"))
    known = usable.select(id_column).join(given, id_column)
    some = [row for kind in (True, False)
            for row in known.where(F.col("toxic") == kind).orderBy(F.xxhash64(id_column), id_column).limit(most).collect()]
    chosen = texts.sparkSession.createDataFrame(some, known.schema)
    rows = usable.join(F.broadcast(chosen), id_column).collect()
    rows.sort(key=lambda row: row[id_column])
    return train([row["text"] for row in rows], [row["toxic"] for row in rows])


def score(texts: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id column and ``score``, 0 to 1. Null counts as empty."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches):
            found = shared.value.probabilities(shared.value.margins(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(found)], [id_column, "score"])

    chosen = texts.select(id_column, text_column)
    return chosen.mapInArrow(run, f"`{id_column}` {chosen.schema[0].dataType.simpleString()}, score double")


def without_toxic(texts: DataFrame, model: ToxicityModel, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The same rows and columns without the texts that score ``least`` or more."""
    shared, at = texts.sparkSession.sparkContext.broadcast(model), texts.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, text_at=at):
            yield batch.filter(pa.array(shared.value.probabilities(shared.value.margins(batch.column(at))) < least))

    return texts.mapInArrow(run, texts.schema)
