"""Key-set filters with a checked broadcast.

Most filters in the jobs keep or drop the rows of a big table whose key is in a
derived key set (blocked songs, light listeners, supported songs).  When the
key set is provably small it is broadcast, so the big side is never shuffled
and a hot key (one listener may hold a third of all rows) costs nothing extra.
Beyond the bound the join is a plain shuffle join; adaptive execution then
splits skewed partitions of the big side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources.storage import materialize

# Distinct keys below which a key set is broadcast (about 100 MB of short ids).
BROADCAST_KEY_ROWS = 2_000_000


def _key_set(keys: DataFrame, on: list[str]) -> tuple[DataFrame, bool]:
    distinct = materialize(keys.select(*on).distinct())
    small = distinct.limit(BROADCAST_KEY_ROWS + 1).count() <= BROADCAST_KEY_ROWS
    return distinct, small


def filter_by_keys(df: DataFrame, keys: DataFrame, on, keep: bool = True) -> DataFrame:
    """Keeps (``keep=True``) or drops the rows of ``df`` whose key is in ``keys``.

    Keys compare with SQL equality, so a null key never matches: a semi join
    drops such rows and an anti join keeps them.
    """
    on = [on] if isinstance(on, str) else list(on)
    key_set, small = _key_set(keys, on)
    right = F.broadcast(key_set) if small else key_set
    return df.join(right, on=on, how="left_semi" if keep else "left_anti")


def flag_keys(df: DataFrame, keys: DataFrame, on, flag: str) -> DataFrame:
    """Adds a boolean column ``flag``: whether the row's key is in ``keys``."""
    on = [on] if isinstance(on, str) else list(on)
    key_set, small = _key_set(keys, on)
    marked = key_set.withColumn(flag, F.lit(True))
    right = F.broadcast(marked) if small else marked
    return df.join(right, on=on, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def small_side(df: DataFrame, max_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """``df`` materialised once and marked for broadcast when it has at most ``max_rows`` rows."""
    df = materialize(df)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_small(df: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Joins ``df`` to a derived table that is usually small (a dictionary, a key map).

    The small side is materialised once and counted; within ``max_rows`` it is
    broadcast, so ``df`` is not shuffled and its hot keys cost nothing extra.
    Otherwise the join shuffles both sides and adaptive execution splits
    skewed partitions.
    """
    on = [on] if isinstance(on, str) else list(on)
    return df.join(small_side(small, max_rows), on=on, how=how)
