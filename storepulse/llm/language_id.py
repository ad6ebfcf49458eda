"""Identifies languages word by word with a linear-chain conditional random field.

Each word is described by its character n-grams, with marks at both ends so that they
cover prefixes and suffixes, and by the lexicon of common words. Learned transitions
between the languages of neighbouring words let a passage in another language stand out
from single odd words. Forward-backward gives every word's language probabilities; a
text takes the language with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.batches import buffer_of, distinct_runs, in_portions, joined_runs, run_hashes, word_parts

UNKNOWN = "und"
NGRAMS = (2, 3, 4)
BUCKETS = 1 << 17
START, END = 1, 2
#: Words that forward-backward handles in step, see ``marginals``.
BLOCK = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def _folded(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of UTF-8 words between start and end marks, and the words' bounds."""
    low = _LOWER[values]
    accented = np.flatnonzero(values[:-1] == 0xC3) + 1
    accented = accented[(low[accented] >= 0x80) & (low[accented] < 0x9F) & (low[accented] != 0x97)]
    low[accented] += 0x20
    letters = _LETTER[low]
    kept = np.concatenate([[0], np.cumsum(letters)])[bounds]
    marks = np.tile(np.array([START, END], np.uint8), len(bounds) - 1)
    return np.insert(low[letters], np.repeat(kept, 2)[1:-1], marks), kept + 2 * np.arange(len(bounds))


def _features(values: np.ndarray, bounds: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, the words that have them, and each word's letters (in bytes)."""
    low, ends = _folded(values, bounds)
    lengths = np.diff(ends)
    word = np.repeat(np.arange(len(lengths)), lengths)
    room = np.repeat(ends[1:], lengths) - np.arange(len(low))
    codes, words = [], []
    for n in NGRAMS:
        at = np.flatnonzero((room >= n) & (lengths[word] > 2))
        code = np.full(len(at), n, np.uint64)
        for place in range(n):
            code = (code * np.uint64(0x100000001B3)) ^ low[at + place]
        codes.append(((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64))
        words.append(word[at])
    if len(lexicon):
        hashes = run_hashes(low, ends[:-1])
        place = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
        known = np.flatnonzero(lexicon[place] == hashes)
        codes.append(BUCKETS + place[known])
        words.append(known)
    return np.concatenate(codes), np.concatenate(words), lengths - 2


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's label probabilities by forward-backward over many chains at once.

    ``scores`` holds exp(label score) per word, ``first`` marks the words that start a
    chain, and ``moves`` holds exp(transition score). All words are one row of steps, a
    step into a new chain forgetting the label before. The row is cut into blocks whose
    steps are multiplied side by side; the products carry the sums across blocks, so the
    result is the same as going word by word.
    """
    count, labels = scores.shape
    blocks = -(-count // BLOCK)
    own = np.ones((blocks * BLOCK, labels))
    own[:count] = scores / scores.max(axis=1, keepdims=True)
    own = own.reshape(blocks, BLOCK, labels)
    fresh = np.zeros(blocks * BLOCK, bool)
    fresh[:count], fresh[count:] = first, True
    fresh = fresh.reshape(blocks, BLOCK)
    step = np.where(fresh[..., None, None], 1.0, moves)
    product = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
    for t in range(BLOCK):
        product = (product @ step[:, t]) * own[:, t, None, :]
        product = product / product.sum(axis=(1, 2), keepdims=True)
    ahead, behind = np.ones((blocks, labels)), np.ones((blocks, labels))
    for b in range(1, blocks):
        ahead[b] = ahead[b - 1] @ product[b - 1]
        ahead[b] /= ahead[b].sum()
    for b in range(blocks - 1, 0, -1):
        behind[b - 1] = product[b] @ behind[b]
        behind[b - 1] /= behind[b - 1].sum()
    out = np.empty_like(own)
    for t in range(BLOCK):
        ahead = (ahead[:, None] @ step[:, t])[:, 0] * own[:, t]
        ahead /= ahead.sum(axis=1, keepdims=True)
        out[:, t] = ahead
    for t in range(BLOCK - 1, -1, -1):
        out[:, t] *= behind
        behind = (step[:, t] @ (own[:, t] * behind)[..., None])[..., 0]
        behind /= behind.sum(axis=1, keepdims=True)
    out = out.reshape(-1, labels)[:count]
    return out / out.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, common words, a weight per feature and language, and transition scores."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, codes: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        return np.stack([np.bincount(words, self.weights[codes, i], count) for i in range(len(self.languages))], axis=1)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Each text's language and the share of its letters in that language."""
        values, bounds = buffer_of(texts)
        starts = word_parts(values, bounds)
        shares = np.zeros((len(texts), max(1, len(self.languages))))
        if len(starts) and self.languages:
            first, group = distinct_runs(values, starts)
            codes, words, letters = _features(*joined_runs(values, np.diff(starts, append=len(values)), first), self.lexicon)
            scores = np.exp(np.clip(self.word_scores(codes, words, len(first)), -30, 30))[group]
            rows = np.searchsorted(starts, bounds)
            begins = np.zeros(len(starts) + 1, bool)
            begins[rows] = True
            found = marginals(scores, begins[:-1], np.exp(self.moves)) * letters[group][:, None]
            some = np.flatnonzero(np.diff(rows))
            shares[some] = np.add.reduceat(found, rows[some])
        best, total = shares.argmax(axis=1), shares.sum(axis=1)
        names, scores = [], []
        for row, (label, sum_) in enumerate(zip(best.tolist(), total.tolist())):
            known = sum_ > 0 and any(map(str.isalpha, texts[row].as_py()))
            names.append(self.languages[label] if known else UNKNOWN)
            scores.append(min(1.0, float(shares[row, label] / sum_)) if known else 0.0)
        return names, scores


def train(texts: list[str], languages: list[str], sequences: int = 2500, words: int = 48, turns: int = 40,
          seed: int = 5) -> LanguageModel:
    """Trains on texts of known language.

    Sequences of ``words`` words are spliced from passages of different texts, so that the
    model sees languages change, and the field's likelihood is raised by gradient steps.
    """
    names, label = np.unique(np.array(languages, object), return_inverse=True) if texts else (np.zeros(0), None)
    values, bounds = buffer_of(pa.array(texts, pa.string()))
    starts = word_parts(values, bounds)
    if not len(starts):
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    chance, rows = np.random.default_rng(seed), np.searchsorted(starts, bounds)
    low, ends = _folded(values, np.append(starts, len(values)))
    hashes, text_of = run_hashes(low, ends[:-1]), np.repeat(np.arange(len(texts)), np.diff(rows))
    pairs = np.unique(np.stack([hashes, text_of.astype(np.uint64)]), axis=1)[0]
    known, seen = np.unique(pairs, return_counts=True)
    lexicon = known[seen >= max(3, len(texts) // 100)]
    of_language = [np.flatnonzero((label == i) & (np.diff(rows) > 0)) for i in range(len(names))]
    of_language = [x for x in of_language if len(x)]
    picked = []
    while len(picked) < sequences * words:
        text = chance.choice(of_language[chance.integers(len(of_language))])
        start = chance.integers(rows[text], rows[text + 1])
        picked += range(start, min(rows[text + 1], start + chance.integers(4, 40)))
    picked = np.array(picked[:sequences * words])
    truth = label[text_of[picked]].reshape(sequences, words)
    codes, owners, _ = _features(*joined_runs(values, np.diff(starts, append=len(values)), picked), lexicon)
    model = LanguageModel(names.tolist(), lexicon, np.zeros((BUCKETS + len(lexicon), len(names))),
                          np.zeros((len(names), len(names))))
    right = np.eye(len(names))[truth]
    pairs_seen = np.einsum("sti,stj->ij", right[:, :-1], right[:, 1:])
    size, size_moves = np.full_like(model.weights, 1e-2), np.full_like(model.moves, 1e-2)
    for _ in range(turns):
        scores = np.exp(np.clip(model.word_scores(codes, owners, len(picked)), -30, 30)).reshape(right.shape)
        found, expected = _chain_expectations(scores, np.exp(model.moves))
        gap = (right - found).reshape(len(picked), -1)
        change = np.stack([np.bincount(codes, gap[owners, i], len(model.weights)) for i in range(len(names))], axis=1)
        change = change / len(picked) * 100 - 1e-3 * model.weights
        moved = (pairs_seen - expected) / len(picked) * 100 - 1e-3 * model.moves
        size += change ** 2
        size_moves += moved ** 2
        model.weights += 0.3 * change / np.sqrt(size)
        model.moves += 0.3 * moved / np.sqrt(size_moves)
    model.weights = model.weights.astype(np.float32)
    return model


def _chain_expectations(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of equally long chains, and the expected count of each transition."""
    ahead, behind = scores / scores.sum(axis=2, keepdims=True), np.ones_like(scores)
    for t in range(1, scores.shape[1]):
        ahead[:, t] = (ahead[:, t - 1] @ moves) * scores[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        behind[:, t] = (scores[:, t + 1] * behind[:, t + 1]) @ moves.T
        behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
    found = ahead * behind
    after = scores[:, 1:] * behind[:, 1:]
    total = np.einsum("sti,ij,stj->st", ahead[:, :-1], moves, after)
    expected = moves * np.einsum("sti,stj->ij", ahead[:, :-1] / total[..., None], after)
    return found / found.sum(axis=2, keepdims=True), expected


def learn(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
          most: int = 400, most_chars: int = 20_000) -> LanguageModel:
    """Trains on up to ``most`` texts of each language, none longer than ``most_chars``.

    Rows without a text or a language are left out.
    """
    usable = texts.where(F.col(language_column).isNotNull() & (F.length(text_column) <= most_chars))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = (usable.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"))
           .withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= most).select("id").collect())
    chosen = F.broadcast(texts.sparkSession.createDataFrame(ids, texts.select(F.col(id_column).alias("id")).schema))
    rows = usable.join(chosen, usable[id_column] == chosen.id, "left_semi").select(
        id_column, text_column, language_column).collect()
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    return train([row[1] for row in rows], [row[2] for row in rows])


def identify(texts: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id column, ``lang_pred`` and ``score`` from 0 to 1.

    Texts that are null or hold no letter have the language ``und`` and score 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches):
            names, scores = shared.value.predict(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  [id_column, "lang_pred", "score"])

    chosen = texts.select(id_column, text_column)
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_column}` {kind}, lang_pred string, score double")
