"""Document fingerprints from spot signatures.

Wherever a common word stands, the content words that follow it form a chain; a
document's fingerprint is the set of its chains. Common words tie the chains to running
text, so menus and boilerplate add little. Where none stands for long, as in tables or in
languages without a word list here, every word starts a chain. Sets are compared by Jaccard likeness; in a
search, those whose lengths lie in partitions too far apart are not compared, as they can't be alike.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import in_portions, texts_of

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from has in is it of on or that the this to was were will with "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "als auf das dem den der die ein eine er es für im ist mit nicht sich sie und von zu "
    "al con del el los las lo más no para por se su y"
).split()

#: Words in a row without a common one from which every word starts a chain.
BARE = 12

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in lower-case UTF-8 text, and where each starts."""
    values = np.frombuffer(text, np.uint8)
    inside = _WORD[values]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = ends - starts
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = values[inside].astype(np.uint64) * _POWERS[place & 0xFFFF]
    return _mixed(np.add.reduceat(terms, np.cumsum(lengths) - lengths)), starts


_ANCHOR_HASHES = np.sort(word_hashes(" ".join(ANCHORS).encode())[0])


def signatures(texts: list[str], chain: int = 2) -> list[np.ndarray]:
    """Each text's distinct chains as sorted 32-bit hashes.

    A text too short for any has one signature, of its whole content.
    """
    lower = [text.lower().encode() for text in texts]
    bounds = np.cumsum([0, *(len(x) + 1 for x in lower)])
    hashes, starts = word_hashes(b"\n".join(lower))
    text_of = np.searchsorted(bounds, starts, side="right") - 1
    at = np.searchsorted(_ANCHOR_HASHES, hashes)
    anchor = _ANCHOR_HASHES[np.minimum(at, len(_ANCHOR_HASHES) - 1)] == hashes
    anchors, content = np.flatnonzero(anchor), np.flatnonzero(~anchor)
    following = np.searchsorted(content, anchors)
    anchors, following = anchors[following + chain <= len(content)], following[following + chain <= len(content)]
    whole = text_of[content[following + chain - 1]] == text_of[anchors]
    anchors, following = anchors[whole], following[whole]
    # runs of content words end at common words and at the ends of texts
    run = np.cumsum(np.append(True, anchor[:-1] | (np.diff(text_of) > 0))) if len(text_of) else text_of
    own_run, own_text = run[content], text_of[content]
    without = np.bincount(text_of[anchor], minlength=len(texts)) == 0
    bare = (np.bincount(own_run)[own_run] >= BARE) | without[own_text]
    bare = np.flatnonzero(bare[:len(content) - chain + 1] & (own_text[:len(content) - chain + 1] == own_text[chain - 1:]))
    anchors, following = np.concatenate([anchors, content[bare]]), np.concatenate([following, bare])
    code = np.where(anchor[anchors], hashes[anchors], np.uint64(0))
    for step in range(chain):
        code = _mixed(code * np.uint64(31) + hashes[content[following + step]])
    code = np.unique((text_of[anchors].astype(np.uint64) << np.uint64(32)) | (code >> np.uint64(32)))
    cut = np.searchsorted(code, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    low = code.astype(np.uint32)
    return [low[a:b] if b > a else np.frombuffer(hashlib.sha1(text.encode()).digest()[:4], np.uint32)
            for a, b, text in zip(cut.tolist(), cut[1:].tolist(), texts)]


def length_partition(length: int, least: float) -> int:
    """The partition of a set's length; sets that reach a likeness of ``least`` lie in the same or in neighbouring ones."""
    return int(math.log(length) / -math.log(least))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two sorted sets; with ``least``, 0 if it is below.

    Sets whose lengths alone keep them below ``least`` aren't compared.
    """
    if least and (abs(length_partition(len(a), least) - length_partition(len(b), least)) > 1
                  or min(len(a), len(b)) < least * max(len(a), len(b))):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (len(a) + len(b) - shared)
    return found if found >= least else 0.0


def fingerprint_text(signature: np.ndarray) -> str:
    """A set of signatures as text: base64 of its sorted 32-bit numbers."""
    return base64.b64encode(signature.astype("<u4").tobytes()).decode()


def beside_next(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Deals the rows so that each stands before the one with the next smaller id.

    Ids are cut into ranges. Each range is followed by the first row of the next one,
    marked ``ahead``, and the last range by the very first row. Rows are sorted in their
    partition by ``bucket``, ``ahead`` and falling id. Only one id per range is collected.
    """
    spark = texts.sparkSession
    rows = texts.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("key"),
                        F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    limits = ", ".join(f"{int(cut)}L" for cut in cuts if cut > -(1 << 63))
    dealt = rows.withColumn("bucket", F.expr(f"size(filter(array({limits}), cut -> cut <= key))" if limits else "0"))
    tops = sorted(dealt.groupBy("bucket").agg(F.max("key")).collect())
    ahead = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    also = F.broadcast(spark.createDataFrame(ahead, "top long, above int"))
    return (dealt.join(also, dealt.key == also.top, "left")
            .select("key", "id", "text", F.explode(F.expr(
                "filter(array(struct(bucket, false AS ahead), struct(above AS bucket, true AS ahead)),"
                " x -> x.bucket IS NOT NULL)")).alias("place"))
            .select("id", "text", "key", "place.*").repartition("bucket")
            .sortWithinPartitions("bucket", "ahead", F.desc("key"), "text").select("id", "text", "ahead"))


def compare_with_edit(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      chain: int = 2) -> DataFrame:
    """Fingerprints every text and an edited version of it, and tells how alike they are.

    The edit replaces the second half of a text (rounded down) by as many characters
    from the start of the next text, in falling order of id; the last is followed by the
    first. ``near_edited`` and ``near_next`` are the likeness of the text's fingerprint to
    those of the edited and of the next text. Null texts count as empty.
    """
    spread = beside_next(texts, id_column, text_column)
    names = [id_column, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before, waiting for the next one's text
        for batch in in_portions(batches):
            texts = texts_of(batch.column(1))
            rows = list(zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), signatures(texts, chain)))
            pairs = [(a, b) for a, b in zip([last, *rows], rows) if a and not a[2]]
            last = rows[-1]
            edited = [a[1][:len(a[1]) - len(a[1]) // 2] + b[1][:len(a[1]) // 2] for a, b in pairs]
            found = [(a[0], len(a[1]), hashlib.sha256(text.encode()).hexdigest(), fingerprint_text(a[3]),
                      fingerprint_text(own), likeness(a[3], own), likeness(a[3], b[3]))
                     for (a, b), text, own in zip(pairs, edited, signatures(edited, chain))]
            if found:
                columns = list(zip(*found))
                yield pa.record_batch([pa.array(columns[0], batch.column(0).type), *map(pa.array, columns[1:])], names)

    kind = texts.schema[id_column].dataType.simpleString()
    return spread.mapInArrow(run, f"`{id_column}` {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double")
