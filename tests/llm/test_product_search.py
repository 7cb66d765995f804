"""Search by inner product against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot.llm import product_search
from earshot.llm.product_search import closest_embeddings, highest_products, whole_vectors


def best(vectors: list[tuple[int, list[int]]], queries: list[tuple[int, list[int]]], k: int) -> list[tuple]:
    found = []
    for own, query in queries:
        scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != own and len(v) == len(query)]
        found += [(own, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("largest", [3, 300, 10**7, 10**9])
def test_equals_search_over_all_pairs(spark, monkeypatch, largest):
    # Small shards, so that queries meet several ones and lists are looked up in steps.
    monkeypatch.setattr(product_search, "SHARD_VECTORS", 150)
    monkeypatch.setattr(product_search, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(largest)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.integers(-largest, largest + 1, (700, 24)))]
    # A vector that many ids share, and vectors of another length.
    rows += [(i, rows[0][1]) for i in range(700, 900)] + [(i, [i % 5, 1, -1]) for i in range(900, 908)]
    rows += [(910, [0] * 24), (911, [-5])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>").withColumn("score", F.lit("x"))
    found = highest_products(vectors, vectors.where("id % 9 = 0 OR id > 900"), 5)
    assert sorted(map(tuple, found.collect())) == best(rows, [r for r in rows if r[0] % 9 == 0 or r[0] > 900], 5)


def test_incomplete_and_repeated_vectors(spark):
    rows = [(1, [0.5, -0.001]), (1, [0.5, -0.001]), (2, [0.5, None]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, None)]
    rows += [(6, []), (None, [1.0, 1.0]), (7, [1.0, 1.0]), (8, [-1.0, 0.25])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec long, e array<float>"), "vec", "e", 256)
    assert sorted(map(tuple, vectors.distinct().collect())) == [(1, [128, -1]), (7, [256, 256]), (8, [-256, 64])]
    found = sorted(map(tuple, highest_products(vectors, vectors, 2).collect()))
    assert found == best([(1, [128, -1]), (7, [256, 256]), (8, [-256, 64])], [(1, [128, -1]), (7, [256, 256]), (8, [-256, 64])], 2)
    assert highest_products(vectors.limit(0), vectors.limit(0), 2).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_all_embeddings(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows.items() if v and None not in v and np.isfinite(v).all()]
    found = sorted(map(tuple, closest_embeddings(spark, root).collect()))
    assert found == best(rows, [r for r in rows if r[0] % 50 == 0], 5)
