"""Exact top-k search by inner product, block at a time.

Vectors are dealt into shards and each shard into blocks of consecutive ids. A block
keeps the greatest and least value of every component; summed against a query they
bound its scores there. Each query visits blocks in falling order of that bound and
scores their vectors until the next bound is below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block and in a shard, and queries that search a shard together.
BLOCK, SHARD, QUERIES = 128, 8192, 2048


def whole_vectors(vectors: DataFrame, scale: int = 1024, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` with every component x as floor(scale * x), in rows whose
    vector and components are all present and finite."""
    finite = f"forall(`{vector_column}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return vectors.where(f"`{vector_column}` IS NOT NULL AND {finite}").select(
        F.col(id_column).alias("id"),
        F.expr(f"transform(`{vector_column}`, x -> floor({scale} * cast(x AS double)))").alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones count as ending in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each query's k best (ids, scores) among vectors sorted by id, without its own id."""
    largest = int(np.abs(queries).max(initial=1)) * int(np.abs(vectors).max(initial=1)) * vectors.shape[1]
    if largest < 1 << 53:  # then doubles hold every sum exactly
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    edges = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(vectors, edges), np.minimum.reduceat(vectors, edges)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    kth = np.full(len(queries), -np.inf if queries.dtype == np.float64 else np.iinfo(np.int64).min, queries.dtype)
    active = np.arange(len(queries))
    for turn in range(len(edges)):
        active = active[bounds[active, order[active, turn]] >= kth[active]]
        turns = order[active, turn]
        for block in np.unique(turns).tolist():
            some, start = active[turns == block], block * BLOCK
            scores = queries[some] @ vectors[start:start + BLOCK].T
            good = (scores >= kth[some, None]) & (query_ids[some, None] != ids[start:start + BLOCK])
            for row in np.flatnonzero(good.any(axis=1)).tolist():
                query, own = some[row], np.flatnonzero(good[row])
                found = np.concatenate([best[query][0], ids[start + own]])
                score = np.concatenate([best[query][1], scores[row, own].astype(np.int64)])
                first = np.lexsort((found, -score))[:k]
                best[query] = found[first], score[first]
                if len(first) == k:
                    kth[query] = score[first[-1]]
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` vectors with the highest inner products.

    Both take ``id`` and ``vector`` (whole numbers), as ``whole_vectors`` gives them. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query doesn't find its own id. With fewer vectors all are returned.
    """
    shards = max(1, -(-vectors.count() // SHARD))
    groups = max(1, -(-queries.count() // QUERIES))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        held = held.sort_values("id")
        width = max(asked.vector.map(len).max(), held.vector.map(len).max(), 1)
        found = search_blocks(_matrix(asked.vector, width), asked.id.to_numpy(), _matrix(held.vector, width),
                              held.id.to_numpy(), k)
        return pd.DataFrame({"query_id": np.repeat(asked.id.to_numpy(), [len(ids) for ids, _ in found]),
                             "vec_id": np.concatenate([ids for ids, _ in found]),
                             "score": np.concatenate([scores for _, scores in found])})

    asked = dealt(queries, "part", groups, "shard", shards).groupBy("part", "shard")
    held = dealt(vectors, "shard", shards, "part", groups).groupBy("part", "shard")
    found = asked.cogroup(held).applyInPandas(search, "query_id long, vec_id long, score long")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
