"""Exact search for the vectors with the highest inner product.

Components are the terms of a query, and each has a posting list: its value in every vector of
a shard.  The most a list can add to a score is known.  A query's components are ordered by that
bound and split where the rest together can't reach the query's k-th best score any more.  The
lists before the split are summed up for all vectors; the others are looked up only for vectors
that can still get into the result.  At last the results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.sources.tables import read_table

# Vectors in a shard, and queries that meet a shard at once: what one task holds.
SHARD_VECTORS = 1 << 16
BLOCK_QUERIES = 1 << 14
# Vectors that are scored in full to get the first bound of a query.
FIRST_VECTORS = 1 << 11
# Posting lists that are looked up between two checks of the bound.
STEP = 8

# Number types with the size up to which they hold whole numbers exactly.
_EXACT = [(np.float32, 2**24), (np.float64, 2**53)]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


class Shard:
    """Posting lists of a set of vectors, with what each can add to a score at most."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest_query: float):
        # No sum of products is larger than this, so the chosen type rounds nothing.
        limit = vectors.shape[1] * float(np.abs(vectors).max()) * largest_query
        self.type = next((t for t, most in _EXACT if limit < most), np.int64)
        self.ids = ids
        self.lists = np.ascontiguousarray(vectors.T.astype(self.type))
        self.low, self.high = vectors.min(axis=0).astype(float), vectors.max(axis=0).astype(float)
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))

    def first_bounds(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query a score that its ``k`` best vectors reach."""
        sample = slice(0, FIRST_VECTORS)
        if len(self.ids) <= k:
            return np.full(len(ids), -np.inf)
        scores = (queries.astype(self.type) @ self.lists[:, sample]).astype(float)
        scores[ids[:, None] == self.ids[sample]] = -np.inf
        return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)

    def best(self, own: int, query: np.ndarray, k: int, reached: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best vectors that score at least ``reached``."""
        bounds = np.maximum(query * self.low, query * self.high)
        order = np.argsort(-bounds)
        # What the lists from each place on can add: for any vector, and per length of a vector.
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        share = np.sqrt(np.append(np.cumsum(query[order][::-1].astype(float) ** 2)[::-1], 0))
        query = query.astype(self.type)
        split = int(np.argmax(np.minimum(rest, share * self.length.max()) < max(reached, 0.5)))
        essential = order[:split]
        scores = query[essential] @ self.lists[essential]
        places = np.flatnonzero(self.ids != own)
        scores = scores[places]
        while True:
            # One is added so that rounded bounds never drop a vector.
            able = scores + np.minimum(rest[split], share[split] * self.length[places]) + 1 >= reached
            places, scores = places[able], scores[able]
            if split == len(order):
                break
            terms = order[split : split + STEP]
            scores = scores + query[terms] @ self.lists[np.ix_(terms, places)]
            split += len(terms)
        top = np.lexsort((self.ids[places], -scores))[:k]
        return places[top], scores[top]


def _searcher(k: int) -> Callable:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "version": [], "id": [], "score": []}
        if len(vectors) and len(queries):
            asked, ids = _matrix(queries["vector"]), queries["id"].to_numpy()
            shard = Shard(vectors["id"].to_numpy(), _matrix(vectors["vector"]), float(np.abs(asked).max()))
            reached = shard.first_bounds(ids, asked, k)
            for own, version, query, bound in zip(ids, queries["version"].to_numpy(), asked, reached):
                places, scores = shard.best(own, query, k, bound)
                found["query_id"].append(np.full(len(places), own))
                found["version"].append(np.full(len(places), version))
                found["id"].append(shard.ids[places])
                found["score"].append(scores.astype(np.int64))
        none = [np.zeros(0, np.int64)]
        return pa.table({name: np.concatenate(parts or none) for name, parts in found.items()})

    return search


def whole_vectors(table: DataFrame, id: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector``, whose components are floor(``scale`` * x); incomplete vectors are left out."""
    x = F.col("vector")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = table.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & usable)
    return rows.select("id", F.transform("vector", lambda v: F.floor(v * scale)).alias("vector"))


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (array of long); other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, fewer rows only where there are
    fewer vectors; equal scores rank by ``id``.  Vectors with the query's own id take no part,
    nor do vectors of another length.  Equal rows count once; an id that has several vectors is
    found once for each, and asks once for each.

    Every block of queries meets every shard of vectors in one group of a shuffle, so what a task
    holds doesn't grow with the tables.
    """
    both = []
    for table in (vectors, queries):
        both.append(table.select("id", "vector").distinct().withColumns({"version": F.xxhash64("vector"), "length": F.size("vector")}))
    vectors, queries = both
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    n = vectors.count()
    # Small tables are dealt to all cores, but not into shards that cost more than they save.
    shards = max(-(-n // SHARD_VECTORS), min(tasks, -(-n // FIRST_VECTORS)), 1)
    blocks = max(-(-queries.count() // BLOCK_QUERIES), 1)

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Deals rows to ``parts`` by a hash, with a copy for each part of the other table."""
        part = F.pmod(F.xxhash64("version", "id"), F.lit(parts)).cast("int").alias(own)
        return table.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    group = ["length", "shard", "block"]
    left = dealt(vectors, "shard", shards, "block", blocks)
    right = dealt(queries, "block", blocks, "shard", shards)
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(_searcher(k), "query_id long, version long, id long, score long")
    order = Window.partitionBy("query_id", "version").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def closest_embeddings(spark: SparkSession, root: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` embeddings with the highest inner product for each one whose id ``every`` divides."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding", scale=256)
    found = highest_products(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
