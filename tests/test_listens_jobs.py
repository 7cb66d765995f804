"""Listens jobs against their DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from earshot.plans import listens as jobs
from tests.oracle import assert_matches_sql

CASES = [
    "parse_mismatch_log",
    "parse_accepted_log",
    "unresolved_mismatches",
    "clean_listens",
    "cleaning_stage_counts",
    "mismatch_impact_by_song",
    "user_listening_stats",
    "song_listening_stats",
    "user_activity_share",
    "song_popularity_share",
    "distinct_listen_counts",
    "activity_summary",
    "activity_first_quartiles",
    "user_play_histogram",
    "song_play_histogram",
    "cleaned_top_songs",
    "top_users_by_plays",
    "top_songs_by_listeners",
    "heaviest_user_history",
    "heaviest_user_songs_described",
    "top_artists_by_plays",
    "song_metadata_coverage",
    "repeated_listen_keys",
    "typed_song_metadata",
    "low_activity_users",
    "low_activity_songs",
    "activity_pruned_listens",
    "support_pruned_listens",
    "pruning_stage_counts",
]


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["clean_listens", "user_listening_stats", "repeated_listen_keys", "typed_song_metadata"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches_sql(df, odd, getattr(jobs, name.upper() + "_SQL"))


def test_repeated_keys_are_shuffled_once(spark, sf0001):
    plan = jobs.repeated_listen_keys(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_pairs_are_shuffled_once_for_both_stages(spark, sf0001):
    plan = jobs.distinct_listen_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_digits") == 1 and plan.count("Exchange hashpartitioning(user_id") == 1
