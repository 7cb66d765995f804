"""Pruning of light listeners and rarely played songs before matrix factorisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.activity import song_stats, user_stats
from earshot.operators.joins import filter_by_keys
from earshot.operators.ordering import exact_quantile
from earshot.sources.storage import materialize


def low_activity(stats: DataFrame, below) -> DataFrame:
    """Rows of a statistics table whose ``play_count`` is strictly below ``below``.

    A null ``play_count`` is never below.
    """
    if below is None:
        return stats.where(F.lit(False))
    return stats.where(F.col("play_count") < F.lit(float(below)))


def first_quartiles(listens: DataFrame) -> tuple[float | None, float | None]:
    """Exact first quartiles of plays per listener and per song (the default cut-offs)."""
    return (
        exact_quantile(user_stats(listens), "play_count", 0.25),
        exact_quantile(song_stats(listens), "play_count", 0.25),
    )


def prune_low_activity(listens: DataFrame, min_user_plays=None, min_song_plays=None) -> DataFrame:
    """Drops rows of listeners and songs whose total plays fall below the limits.

    Both totals come from the unpruned input, so removing listeners does not
    change song totals or the reverse.  Limits default to the first quartiles.
    """
    if min_user_plays is None or min_song_plays is None:
        q_user, q_song = first_quartiles(listens)
        min_user_plays = q_user if min_user_plays is None else min_user_plays
        min_song_plays = q_song if min_song_plays is None else min_song_plays
    light_users = low_activity(user_stats(listens), min_user_plays).select("user_id")
    rare_songs = low_activity(song_stats(listens), min_song_plays).select("song_id")
    kept = filter_by_keys(listens, light_users, "user_id", keep=False)
    kept = filter_by_keys(kept, rare_songs, "song_id", keep=False)
    return kept.select(*listens.columns)


def limit_by_support(listens: DataFrame, user_above: int = 34, song_above: int = 5) -> DataFrame:
    """Keeps listeners with more than ``user_above`` rows, then songs with more
    than ``song_above`` rows among those listeners, in one pass.

    Counts are rows, repeats included.  There is no second pass, so a listener
    may end with ``user_above`` rows or fewer.
    """
    users = (
        listens.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > user_above)
        .select("user_id")
    )
    step1 = filter_by_keys(listens, users, "user_id", keep=True)
    songs = (
        step1.groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > song_above)
        .select("song_id")
    )
    return filter_by_keys(step1, songs, "song_id", keep=True).select(*listens.columns)


def support_core(listens: DataFrame, user_above: int = 34, song_above: int = 5) -> DataFrame:
    """The largest part of ``listens`` in which every listener has more than ``user_above`` rows and
    every song more than ``song_above``, both counted within that part.

    Light listeners and rare songs are peeled off until none are left, as each removal may push
    others below their limit.  One pass of support pruning removes most of them.  What it keeps is
    written once; after that only the few ids that go are collected, and rows are never shuffled to
    remove them.  Rows without an id are left out.
    """
    first = materialize(limit_by_support(listens, user_above, song_above))
    left, gone, settled = first, {}, False
    while not settled:
        settled = True
        for key, above in (("user_id", user_above), ("song_id", song_above)):
            few = materialize(left.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= above).select(key))
            if few.isEmpty():
                continue
            settled = False
            gone[key] = materialize(gone[key].unionByName(few)) if key in gone else few
            left = first
            for name, ids in gone.items():
                left = filter_by_keys(left, ids, name, keep=False)
    return left.select("user_id", "song_id", *(c for c in listens.columns if c not in ("user_id", "song_id")))
