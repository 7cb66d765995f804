"""Pruning until every listener and song has enough rows, and quantile sketches."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from earshot.operators import activity, pruning, sampling
from earshot.operators.pruning import support_core
from earshot.plans import listens


def core(rows: list[tuple], user_above: int, song_above: int) -> list[tuple]:
    while True:
        users, songs = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
        kept = [r for r in rows if users[r[0]] > user_above and songs[r[1]] > song_above]
        if len(kept) == len(rows):
            return sorted(rows, key=str)
        rows = kept


def test_core_equals_repeated_removal(spark):
    draw = random.Random(4)
    rows = [(f"u{int(draw.paretovariate(0.7)) % 60}", f"s{int(draw.paretovariate(0.6)) % 80}", draw.choice([None, 0, 1, 5])) for _ in range(900)]
    table = spark.createDataFrame(rows, "user_id string, song_id string, plays int")
    for limits in ((1, 1), (6, 4), (10**6, 0)):
        assert sorted(map(tuple, support_core(table, *limits).collect()), key=str) == core(rows, *limits)


def test_one_removal_leads_to_the_next(spark):
    rows = [("a", "x", 1), ("a", "y", 1), ("b", "x", 1), ("b", "y", 1), ("c", "y", 1), ("c", "z", 1)]
    found = support_core(spark.createDataFrame(rows, "user_id string, song_id string, plays int"), 1, 1)
    assert sorted(map(tuple, found.collect())) == rows[:4]


def test_core_of_all_listens(spark, sf0001):
    clean = [tuple(r) for r in listens.clean_listens(spark, sf0001).collect()]
    found = sorted(map(tuple, listens.support_core_listens(spark, sf0001, 20, 3).collect()), key=str)
    assert found == core(clean, 20, 3)


def test_merged_sketches_are_as_good_as_one(spark):
    values = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("x"), F.lit(None).cast("int").alias("none"))
    halves = [activity.quantile_sketches(values.where(F.col("x") % 2 == part), ["x", "none"]) for part in (0, 1)]
    found = activity.approx_quantiles(activity.merge_sketches(halves[0].unionByName(halves[1])))
    rows = {(r.measure, r.p): r.value for r in found.collect()}
    assert all(abs(rows["x", p] - p * 20_000) <= 200 for p in activity.QUARTILES)
    assert all(rows["none", p] is None for p in activity.QUARTILES)


def test_only_removed_ids_are_written_after_the_first_pass(spark, monkeypatch):
    """In a chain, every removal brings down the next song; the rows that stay aren't written again."""
    written, write = [], pruning.materialize
    monkeypatch.setattr(pruning, "materialize", lambda df: written.append(write(df)) or written[-1])
    block = [(f"u{i}", f"s{j}", 1) for i in range(20) for j in range(20)]
    chain = [(f"c{i}", f"t{i + j}", 1) for i in range(4) for j in range(2)]
    rows = spark.createDataFrame(block + chain, "user_id string, song_id string, plays int")
    kept = pruning.support_core(rows, 1, 1)
    assert sorted(tuple(r) for r in kept.collect()) == sorted(block)
    assert sum(table.count() >= len(block) for table in written) == 1


def test_split_is_drawn_once(spark):
    rows = spark.createDataFrame([(f"u{i % 9}", f"s{i}", 1) for i in range(90)], "user_id string, song_id string, plays int")
    split = sampling.user_covering_split(rows)
    assert split.count() == 90
    assert "md5" not in split._jdf.queryExecution().optimizedPlan().toString()


def test_artists_are_ranked_by_song_totals(spark, sf0001, monkeypatch):
    joined, join = [], listens.join_small
    monkeypatch.setattr(listens, "join_small", lambda df, *rest: joined.append(df) or join(df, *rest))
    assert listens.top_artists_by_plays(spark, sf0001).count() == 10
    assert joined[0].count() == joined[0].select("song_id").distinct().count()
