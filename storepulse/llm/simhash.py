"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint takes each bit's majority over the hashes of its word
shingles. Fingerprints within a few bits of each other agree on at least one of as many
blocks of bits plus one, so they meet in a shard keyed by a block's value. Each shard
is a BK-tree: a node's children are keyed by their Hamming distance to it, and a search
follows only edges within the radius of its own distance. Shards above a task's share
are cut into parts whose trees are searched by every other part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import in_portions, texts_of
from storepulse.llm.components import connected_components
from storepulse.llm.tables import whole_groups
from storepulse.session import shared_dir

SEED = 42
#: For each byte value, its bits in eight byte-wide lanes.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()
#: Rows of a shard that are searched at a time, and pairs of query and node held at once.
SHARD_ROWS, FRONTIER = 100_000, 200_000


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words in the text, A-Z lower-cased; of all words if fewer."""
    found = text.encode().lower().split()
    if not found:
        return []
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = (ends - [len(x) + 1 for x in found]).tolist()
    ends = (ends - 1).tolist()[min(words, len(found)) - 1:]
    return list(map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in zip(starts, ends)], repeat(SEED)))


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes."""
    if not len(hashes):
        return 0
    lanes = _LANES[hashes.astype("<u8").view(np.uint8)].reshape(-1, 8)
    groups = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)  # lanes hold up to 255
    counts = groups.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id column and ``fingerprint``, a signed 64-bit number.

    Texts that are null or hold no word have fingerprint 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches):
            found = [majority_bits(np.array(shingle_hashes(text, words), np.uint64)) for text in texts_of(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  [id_column, "fingerprint"])

    chosen = texts.select(id_column, text_column)
    return chosen.mapInArrow(run, f"`{id_column}` {chosen.schema[0].dataType.simpleString()}, fingerprint long")


class BKForest:
    """One BK-tree per group over fingerprints, built and searched level by level."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.prints = prints
        _, self.roots, own = np.unique(group, return_index=True, return_inverse=True)
        node, moving, keys, children = self.roots[own], np.arange(len(prints)), [], []
        moving = moving[node != moving]
        node = node[moving]
        while len(moving):
            key = node * 65 + self.distance(moving, node)
            edges, first, at = np.unique(key, return_index=True, return_inverse=True)
            keys.append(edges)
            children.append(moving[first])
            node = moving[first][at]
            node, moving = node[node != moving], moving[node != moving]
        self.keys = np.concatenate([np.zeros(0, np.int64), *keys])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.children = self.keys[order], np.concatenate([np.zeros(0, np.int64), *children])[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def near(self, queries: np.ndarray, prints: np.ndarray, roots: np.ndarray,
             radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query and node at most ``radius`` bits apart, in portions.

        Queries are places in ``prints``; each starts at its root.
        """
        waiting = [(queries[i:i + 5000], roots[i:i + 5000]) for i in range(0, len(queries), 5000)]
        while waiting:
            query, node = waiting.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            yield query[apart <= radius], node[apart <= radius]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            count = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), side="right") - low
            total = int(count.sum())
            if total:
                at = np.arange(total) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                waiting.append((np.repeat(query, count), self.children[at]))


def _spanning_links(prints: np.ndarray, group: np.ndarray, tree: np.ndarray, probe: np.ndarray,
                    radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of a group that are within ``radius``: each row and its
    component's first row. ``tree`` rows form the group's BK-tree, ``probe`` rows search it."""
    label = np.arange(len(prints))
    inside = np.flatnonzero(tree)
    forest = BKForest(prints[inside], group[inside])
    probes = np.flatnonzero(probe)
    at = np.searchsorted(group[inside][forest.roots], group[probes])
    at[at == len(forest.roots)] = 0
    hit = group[inside][forest.roots][at] == group[probes] if len(forest.roots) else np.zeros(len(probes), bool)
    for query, node in forest.near(probes[hit], prints, forest.roots[at[hit]], radius):
        links = np.stack([label[query], label[inside[node]]])
        links = np.unique(np.sort(links[:, links[0] != links[1]], axis=0), axis=1)
        while links.shape[1]:  # hook larger labels onto smaller ones until all links are inside one
            np.minimum.at(label, links[1], links[0])
            while not np.array_equal(label, label[label]):
                label = label[label]
            links = label[links]
            links = np.unique(np.sort(links[:, links[0] != links[1]], axis=0), axis=1)
    rows = np.flatnonzero(label != np.arange(len(label)))
    return rows, label[rows]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of ids that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has one row per distinct ``fingerprint`` with its ``id``, a long. Not every
    pair is listed, but each is reachable through those listed.
    """
    spark = prints.sparkSession
    bounds = [64 * i // (distance + 1) for i in range(distance + 2)]
    blocks = [F.struct(F.lit(i).alias("block"),
                       F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1).alias("value"))
              for i, (a, b) in enumerate(zip(bounds, bounds[1:]))] if distance else [
              F.struct(F.lit(0).alias("block"), F.col("fingerprint").alias("value"))]
    rows = prints.select("id", "fingerprint", F.explode(F.array(*blocks)).alias("shard")).select(
        "id", "fingerprint", "shard.*")
    sizes = rows.groupBy("block", "value").count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    share = max(250, total // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    large = sizes.where(F.col("count") > share).select("block", "value", F.ceil(F.col("count") / share).alias("parts"))
    # a row of part c meets every other part x in the group (least, greatest) of the two
    dealt = (rows.join(large, ["block", "value"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("block", "value", F.least("part", "other"), F.greatest("part", "other")).alias("shard"),
                     "fingerprint", "id", (F.col("part") <= F.col("other")).alias("tree"),
                     (F.col("part") >= F.col("other")).alias("probe")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", SHARD_ROWS):
            shard, fingerprint, ids, tree, probe = (x.to_numpy() for x in table.columns)
            a, b = _spanning_links(fingerprint.view(np.uint64), shard, tree, probe, distance)
            yield pa.record_batch([pa.array(ids[b]), pa.array(ids[a])], ["a", "b"])

    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a long, b long")


def near_duplicates(texts: DataFrame, words: int = 3, distance: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``fingerprint`` and ``component_id``.

    Fingerprints at most ``distance`` bits apart are linked, and a component holds all
    that are reachable over links; its id is its smallest document id. Ids are whole
    numbers; rows that repeat an id are kept and each counted.
    """
    shared_dir(texts.sparkSession)
    prints = fingerprints(texts, words, id_column, text_column).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("id")).checkpoint()
    components = connected_components(links(distinct.where("id IS NOT NULL"), distance))
    found = distinct.join(components, distinct.id == components.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(found, "fingerprint").select(id_column, "fingerprint", "component_id")
