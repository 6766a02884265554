"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots,
nearest first.  Every vector is posted in the inverted files of its nearest pivots
together with the pivot's place in its order; a query adds up, over the files of its own
nearest pivots, how far the places differ (Spearman's footrule).  The vectors
with the smallest sums are then ranked by their true distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertflow.llm.store import stored

PIVOTS = 512
POSTED = 128
RERANKED = 0.35
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 1_000


def _orders(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """The ``posted`` nearest pivots of each vector, nearest first."""
    distance = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :posted]


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, pivots: np.ndarray, k: int, posted: int, reranked: float) -> pd.DataFrame:
    """The ``k`` nearest of one block's ``vectors`` found for each of ``queries``."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("vec_id", kind="stable")
        ids, x, q = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]), np.stack(queries["embedding"])
        posted = min(posted, len(pivots))
        seen = _orders(x, pivots, posted)
        by_pivot = np.argsort(seen.ravel(), kind="stable")
        rows, places = (by_pivot // posted).astype(np.int32), (by_pivot % posted).astype(np.int32)
        files = np.searchsorted(seen.ravel()[by_pivot], np.arange(len(pivots) + 1))
        keep = min(len(x), max(math.ceil(reranked * len(x)), 20 * k))
        for query, vector, order in zip(queries["vec_id"], q, _orders(q, pivots, posted)):
            lists = [slice(files[p], files[p + 1]) for p in order]
            who = np.concatenate([rows[s] for s in lists])
            # a pivot missing from a vector's files counts as standing at place ``posted``
            saved = np.concatenate([posted - i - np.abs(places[s] - i) for i, s in enumerate(lists)])
            near = np.bincount(who, saved, len(x))
            near[ids == query] = -1
            chosen = np.sort(np.argpartition(-near, keep - 1)[:keep])
            chosen = chosen[ids[chosen] != query]
            score = np.sqrt(((x[chosen] - vector) ** 2).sum(1))
            best = np.argsort(score, kind="stable")[:k]
            found["query_id"].append(np.full(len(best), query))
            found["vec_id"].append(ids[chosen[best]])
            found["score"].append(score[best])
    kinds = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
    return pd.DataFrame({c: np.concatenate(v) if v else np.zeros(0) for c, v in found.items()}).astype(kinds)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS, posted: int = POSTED, reranked: float = RERANKED
) -> DataFrame:
    """For every query its ``k`` nearest vectors found: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean
    distance in double precision; ties go to the smaller ``vec_id``.  A query's own ``vec_id`` is
    no candidate, and repeated rows count once.  Vectors that are null, all zero,
    hold null or non-finite components, or differ in length from most others take no part.

    The ``pivots`` are the only sample, of that many vectors; every vector is
    posted.  Vectors and queries meet in blocks of bounded size, each with its own inverted
    files, in which the share ``reranked`` of the vectors is compared exactly.
    Of equal vectors only those with the ``k + 1`` smallest ids are posted: no other copy can be a result.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return df.where(F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)).distinct()

    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    posts = stored(usable(vectors).withColumn("copy", rank).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    usual = posts.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0
    posts = posts.where(F.size("embedding") == size)
    asked = stored(usable(queries).where(F.size("embedding") == size), "queries")
    sample = np.array([r[0] for r in posts.orderBy(F.xxhash64("vec_id", "embedding")).limit(pivots).select("embedding").collect()]).reshape(-1, max(size, 1))

    vector_blocks, query_blocks = max(1, math.ceil(posts.count() / BLOCK_VECTORS)), max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    spread = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    left = posts.withColumn("v", spread(vector_blocks)).withColumn("q", every(query_blocks))
    right = asked.withColumn("q", spread(query_blocks)).withColumn("v", every(vector_blocks))
    search = lambda a, b: search_block(a, b, sample, k, posted, reranked)
    found = left.groupBy("v", "q").cogroup(right.groupBy("v", "q")).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
