"""Feature, label and description-file jobs against their DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.operators import correlation
from earshot.plans import features as jobs
from tests.oracle import assert_matches_sql

CASES = [
    "clean_genre_labels",
    "genre_distribution",
    "labelled_moment_features",
    "label_feature_coverage",
    "genre_index",
    "genre_feature_summary",
    "electronic_class_balance",
    "electronic_class_weights",
    "repeated_track_ids",
    "moment_feature_summary",
    "moment_feature_correlation",
    "correlated_moment_pairs",
    "rhythm_feature_correlation",
    "feature_schema_catalog",
    "sidecar_type_domain",
    "sidecar_preview",
    "source_line_counts",
]


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(jobs, name.upper() + "_SQL"), rel_tol=1e-5)


@pytest.mark.parametrize("name", ["labelled_moment_features", "repeated_track_ids", "genre_distribution"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches_sql(df, odd, getattr(jobs, name.upper() + "_SQL"), rel_tol=1e-5)


def test_greedy_pruning_on_recorded_matrix():
    # A 10 x 10 matrix whose strong pairs are (1,2), (2,3), (3,4), (6,7), (8,9), zero-based.
    strong = {(1, 2), (2, 3), (3, 4), (6, 7), (8, 9)}
    m = [[1.0 if i == j else (0.9 if (min(i, j), max(i, j)) in strong else 0.1) for j in range(10)] for i in range(10)]
    assert correlation.greedy_prune(m, 0.8) == [2, 3, 6, 8]


def test_pruned_features_leave_no_strong_pair(spark, sf001):
    kept = jobs.pruned_moment_features(spark, sf001).where("kept").select("feature").collect()
    names = {r.feature for r in kept}
    pairs = jobs.correlated_moment_pairs(spark, sf001).collect()
    assert pairs, "the tables hold correlated moment features"
    assert not [p for p in pairs if p.feature_i in names and p.feature_j in names]


def test_rhythm_pairs_always_lose_a_side(spark, sf001):
    rows = jobs.correlated_rhythm_pairs(spark, sf001).collect()
    assert all(r.removed_i or r.removed_j for r in rows)


def test_schema_check_matches_names(spark, sf001):
    rows = jobs.feature_schema_check(spark, sf001).collect()
    moments = [r for r in rows if r.dataset == "moments-v1"]
    assert len(moments) == 11 and all(r.name_match and r.type_match for r in moments)


def test_catalog_rejects_unknown_token(spark, sf001):
    catalog = jobs.feature_schema_catalog(spark, sf001)
    bad = catalog.where(~F.col("family_valid")).select("dataset").distinct().collect()
    assert len(bad) >= 1
    with pytest.raises(ValueError, match="unknown type token"):
        from earshot.sources.sidecars import family_schema

        family_schema(catalog, bad[0].dataset)


def test_dataset_sizes_total_is_sum(spark, sf001):
    rows = {r.dataset: r for r in jobs.dataset_sizes(spark, sf001).collect()}
    assert rows["total"].bytes == sum(r.bytes for k, r in rows.items() if k != "total")
