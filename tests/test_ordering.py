"""Skew-safe ranks, running totals and quantiles against brute-force versions."""

from __future__ import annotations

import math
import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from earshot.functions import columns as C
from earshot.operators import ordering


def test_dense_index_matches_sorted_order(spark):
    rng = random.Random(3)
    rows = [(f"id{rng.randrange(500)}", rng.randrange(20)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "id string, n int").groupBy("id").agg(F.sum("n").alias("n")).repartition(7)
    out = ordering.dense_index(df, [F.col("n").desc(), F.col("id").asc()], "code").collect()
    got = {r.id: r.code for r in out}
    expected = sorted({r.id: r.n for r in out}.items(), key=lambda kv: (-kv[1], kv[0]))
    assert got == {k: i for i, (k, _) in enumerate(expected)}


def test_rank_within_groups_with_a_hot_group(spark):
    # One group holds most rows, and some draws tie.
    rows = [("hot", f"k{i}", (i % 50) / 50.0) for i in range(2000)] + [("cold", f"c{i}", i / 10.0) for i in range(10)]
    rows.append((None, "n1", 0.5))
    df = spark.createDataFrame(rows, "g string, k string, d double").repartition(5)
    out = ordering.rank_within_groups(df, "g", "d", "k", "rank", buckets=16).collect()
    assert len(out) == len(rows)
    by = {}
    for g, k, d in rows:
        by.setdefault(g, []).append((d, k))
    expected = {(g, k): i + 1 for g, items in by.items() for i, (_, k) in enumerate(sorted(items))}
    assert {(r.g, r.k): r["rank"] for r in out} == expected


def test_running_totals_and_quantile(spark):
    rng = random.Random(5)
    values = [rng.randrange(1000) for _ in range(5000)] + [7] * 1500
    df = spark.createDataFrame([(v,) for v in values], "x int")
    counts = df.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    cum = {r.x: r.c_cum for r in ordering.running_totals(counts, "x", "c", buckets=8).collect()}
    acc = 0
    for v in sorted(set(values)):
        acc += values.count(v)
        assert cum[v] == acc
    for p in (0.0, 0.25, 0.5, 0.9, 1.0):
        assert math.isclose(ordering.exact_quantile(df, "x", p), float(np.quantile(values, p)), rel_tol=1e-12)
    assert ordering.exact_quantile(spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int"), "x", 0.25) == 1.75
    assert ordering.exact_quantile(spark.createDataFrame([(None,)], "x int"), "x", 0.25) is None


def test_keyed_draw_matches_duckdb(spark):
    keys = [("u1", "s1"), ("u2", "s2"), ("ab", "cd")]
    df = spark.createDataFrame(keys, "u string, s string")
    got = {(r.u, r.s): r.d for r in df.select("u", "s", C.keyed_draw(1000, "u", "s").alias("d")).collect()}
    con = duckdb.connect()
    for u, s in keys:
        want = con.sql(
            f"SELECT ('0x' || substr(md5('1000:{u}:{s}'), 1, 8))::BIGINT / 4294967296.0"
        ).fetchall()[0][0]
        assert math.isclose(got[(u, s)], want, rel_tol=1e-12)
        assert 0.0 <= got[(u, s)] < 1.0


def test_ranked_ids_top_k_and_thresholds(spark):
    df = spark.createDataFrame(
        [([(3, 0.5), (1, 0.9), (2, 0.5), (4, 0.1)],)], "pairs array<struct<id:int,score:double>>"
    )
    r = df.select(C.ranked_ids("pairs").alias("all"), C.top_k_ids("pairs", 2).alias("top")).first()
    assert r.all == [1, 2, 3, 4] and r.top == [1, 2]
    p = spark.createDataFrame([(0.5,), (0.51,), (None,)], "p double").select(C.predict_at("p", 0.5).alias("y"))
    assert [x.y for x in p.collect()] == [0, 1, None]
    idcg = spark.createDataFrame([(0,), (1,), (3,), (20,)], "n int").select(C.ideal_dcg("n", 10).alias("v"))
    vals = [x.v for x in idcg.collect()]
    assert vals[0] == 0.0 and vals[1] == 1.0
    assert math.isclose(vals[2], 1 + 1 / math.log2(3) + 0.5)
    assert math.isclose(vals[3], sum(1 / math.log2(i + 1) for i in range(1, 11)))
