"""Splits, resampling and metrics: SQL checks, known answers and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from earshot.operators import metrics, sampling
from earshot.plans import evaluation as jobs
from tests.oracle import assert_matches_sql

CASES = [
    "binary_metrics_report",
    "exact_auroc",
    "genre_confusion_matrix",
    "multiclass_metrics_report",
    "genre_classification_report",
    "cold_start_test_rows",
    "listen_id_encoding",
    "play_prediction_rmse",
    "held_out_relevant_songs",
    "popularity_top10_baseline",
    "popularity_recommendation_hits",
    "popularity_ranking_metrics",
]


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(jobs, name.upper() + "_SQL"), rel_tol=1e-6)


def test_binary_metrics_known_answer(spark):
    rows = [(1, 1)] * 27 + [(0, 1)] * 123 + [(1, 0)] * 7986 + [(0, 0)] * 74426
    r = metrics.binary_metrics(spark.createDataFrame(rows, "label int, prediction int")).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (27, 123, 7986, 74426)
    assert math.isclose(r.precision, 0.18) and math.isclose(r.recall, 0.003370, rel_tol=1e-3)
    assert math.isclose(r.accuracy, 0.901783, rel_tol=1e-6)
    none = metrics.binary_metrics(spark.createDataFrame([(1, 0)] * 3 + [(0, 0)] * 5, "label int, prediction int")).first()
    assert none.precision is None and none.recall == 0.0


def test_auroc_ties_count_half(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5)]
    r = metrics.auroc(spark.createDataFrame(rows, "label int, score double")).first()
    # Brute force over all positive-negative pairs.
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(r.auroc, brute)
    one_class = metrics.auroc(spark.createDataFrame([(1, 0.3)], "label int, score double")).first()
    assert one_class.auroc is None


def test_ranking_known_answer(spark):
    rec = [("a", i + 1, s) for i, s in enumerate([1, 2, 3])] + [("b", 1, 4)] + [("c", i + 1, s) for i, s in enumerate([1, 2, 3])]
    rel = [("a", s) for s in [1, 3, 7, 8, 9]] + [("b", s) for s in [4, 5]]
    users = spark.createDataFrame([("a",), ("b",), ("c",)], "user_id string")
    hits = metrics.ranking_hits(
        users,
        spark.createDataFrame(rec, "user_id string, rank int, song_id int"),
        spark.createDataFrame(rel, "user_id string, song_id int"),
        k=3,
    )
    s = metrics.ranking_summary(hits, 3).first()
    assert math.isclose(s.precision_at_3, 1 / 3, rel_tol=1e-6)
    assert math.isclose(s.ndcg_at_3, 0.439022, rel_tol=1e-5)
    assert math.isclose(s.mean_average_precision, 0.277778, rel_tol=1e-5)


def test_exact_split_counts(spark):
    df = spark.range(0, 1000).select(
        F.col("id").cast("string").alias("k"), F.when(F.col("id") < 100, 1).otherwise(0).alias("label")
    )
    out = sampling.exact_stratified_split(df, "label", ["k"], 0.8, seed=7)
    counts = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert counts[(0, "train")] == math.ceil(900 * 0.8) - 1
    assert counts[(1, "train")] == math.ceil(100 * 0.8) - 1
    assert out.count() == 1000
    again = sampling.exact_stratified_split(df.repartition(5), "label", ["k"], 0.8, seed=7)
    assert sorted(out.collect()) == sorted(again.collect())


def test_stratified_and_downsample_laws(spark, sf001):
    split = jobs.genre_stratified_split(spark, sf001)
    for r in split.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "train").alias("t")).collect():
        assert abs(r.t - 0.8 * r.n) <= 3 * math.sqrt(r.n * 0.8 * 0.2) + 1
    down = jobs.electronic_downsampled_training(spark, sf001)
    lab = jobs.features.labelled(spark, sf001)
    p = lab.where("label = 1").count()
    n = lab.where("label = 0").count()
    rate = min(1.0, 2 * p / n)
    kept_neg = down.where("label = 0").count()
    assert down.where("label = 1").count() == p
    assert abs(kept_neg - n * rate) <= 3 * math.sqrt(n * rate * (1 - rate)) + 1
    exact = jobs.electronic_exact_stratified_split(spark, sf001)
    for r in exact.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "train").alias("t")).collect():
        assert r.t == math.ceil(0.8 * r.n) - 1


def test_user_covering_split_laws(spark, sf001):
    src = jobs.support_pruned(spark, sf001)
    # Thin to at most two rows per listener so that test-only listeners exist.
    thin = src.withColumn("_r", F.row_number().over(__import__("pyspark.sql").sql.Window.partitionBy("user_id").orderBy("song_id", "plays"))).where("_r <= 2").drop("_r")
    out = sampling.user_covering_split(thin, 0.7, seed=1000)
    assert out.count() == thin.count()
    test_users = out.where("split = 'test'").select("user_id").distinct()
    train_users = out.where("split = 'train'").select("user_id").distinct()
    assert test_users.join(train_users, "user_id", "left_anti").count() == 0
    base = sampling.random_split(thin, ["user_id", "song_id"], 0.7, 1000)
    had_train = base.where("split = 'train'").select("user_id").distinct()
    a = base.join(had_train, "user_id", "left_semi").groupBy("split").count().collect()
    b = out.join(had_train, "user_id", "left_semi").groupBy("split").count().collect()
    assert sorted(a) == sorted(b)


def test_random_user_sample_is_stable(spark, sf001):
    a = sorted(r.user_id for r in jobs.random_user_sample(spark, sf001).collect())
    assert len(a) == 5 and len(set(a)) == 5
    b = sorted(r.user_id for r in jobs.random_user_sample(spark, sf001).collect())
    assert a == b


def test_listens_random_split_share(spark, sf001):
    out = jobs.listens_random_split(spark, sf001)
    keys = out.select("user_id", "song_id", "split").distinct()
    k = keys.count()
    share = keys.where("split = 'train'").count() / k
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / k)
    assert keys.groupBy("user_id", "song_id").count().where("count > 1").count() == 0
