"""Repeatable splits and resampling.

Every random choice is a keyed draw (``earshot.functions.keyed_draw``): a hash
of the seed and the row's key.  Results therefore do not depend on
partitioning, row order or task retries, which ``rand()`` cannot promise once an
executor is lost and a partition is recomputed.  Splits return one DataFrame
with a ``split`` column, so the parts are disjoint and complete by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import keyed_draw, row_fingerprint
from earshot.operators.joins import filter_by_keys, join_small, small_side
from earshot.operators.ordering import rank_within_groups
from earshot.sources.storage import materialize

TRAIN, TEST = "train", "test"


def _keys(keys):
    return [keys] if isinstance(keys, str) else list(keys)


def random_split(df: DataFrame, keys, train: float = 0.8, seed=1000) -> DataFrame:
    """Unstratified split: a row trains when its keyed draw is below ``train``.

    Rows with equal keys share a draw and so a split.
    """
    draw = keyed_draw(seed, *_keys(keys))
    return df.withColumn("split", F.when(draw < F.lit(train), TRAIN).otherwise(TEST))


def stratified_split(df: DataFrame, label: str, fractions: dict, keys, seed=1000) -> DataFrame:
    """Each class trains with its own fraction; classes not listed all go to test."""
    draw = keyed_draw(f"{seed}:stratified", *_keys(keys))
    frac = F.element_at(
        F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))]), F.col(label)
    )
    return df.withColumn("split", F.when(draw < F.coalesce(frac, F.lit(0.0)), TRAIN).otherwise(TEST))


def exact_stratified_split(df: DataFrame, label: str, keys, train: float = 0.8, seed=1000) -> DataFrame:
    """Each class of n rows sends exactly ``ceil(n * train) - 1`` rows to training.

    Rows are put in a random order within their class and numbered from 1;
    numbers strictly below ``n * train`` train.  Class sizes come from the
    input.  Ranking is bucketed (see ``rank_within_groups``), so a class
    holding most rows does not land on one task.
    """
    keys = _keys(keys)
    with_draw = df.withColumn("_draw", keyed_draw(f"{seed}:exact", *keys)).withColumn(
        "_tie", row_fingerprint(keys)
    )
    sizes = df.groupBy(F.col(label).alias("_cls")).agg(F.count(F.lit(1)).alias("_class_n"))
    ranked = rank_within_groups(with_draw, label, "_draw", "_tie", name="_rank")
    ranked = ranked.join(small_side(sizes), F.col(label).eqNullSafe(F.col("_cls"))).drop("_cls")
    return ranked.withColumn(
        "split",
        F.when(F.col("_rank") < F.col("_class_n") * F.lit(train), TRAIN).otherwise(TEST),
    ).drop("_draw", "_tie", "_rank", "_class_n")


def downsample_to_ratio(df: DataFrame, label: str, keys, ratio: float = 2.0, seed=1000, positive=1) -> DataFrame:
    """Keeps every positive row and each other row with probability ``min(1, ratio * P / N)``.

    Only the two class counts reach the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(F.col(label) == F.lit(positive)).count().collect()}
    p, n = counts.get(True, 0), counts.get(False, 0)
    rate = 1.0 if n == 0 else min(1.0, ratio * p / n)
    draw = keyed_draw(f"{seed}:downsample", *_keys(keys))
    return df.where((F.col(label) == F.lit(positive)) | (draw < F.lit(rate)))


def downsample_classes(df: DataFrame, label: str, fractions: dict, keys, seed=1000) -> DataFrame:
    """Thins the listed classes to their fractions and keeps the others whole."""
    draw = keyed_draw(f"{seed}:thin", *_keys(keys))
    frac = F.element_at(
        F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))]), F.col(label)
    )
    return df.where(draw < F.coalesce(frac, F.lit(1.0)))


def user_covering_split(
    listens: DataFrame,
    train: float = 0.7,
    seed=1000,
    user: str = "user_id",
    item: str = "song_id",
) -> DataFrame:
    """Random split by (listener, song) key, repaired so every test listener also trains.

    A listener with n test rows and no training row moves
    ``max(1, ceil(train * n) - 1)`` of them, chosen at random, to training.
    Listeners that already train keep their splits; songs seen only in test are
    left as they are.  Only listeners without training rows are ranked, and the
    ranking is bucketed, so no listener's rows gather on one task.
    """
    # Written once, as the listens are read several times from here on.
    split = materialize(random_split(listens, [user, item], train, seed))
    per_user = split.groupBy(user).agg(
        F.count_if(F.col("split") == TRAIN).alias("_train_rows"), F.count(F.lit(1)).alias("_n")
    )
    test_only = per_user.where(F.col("_train_rows") == 0).select(user, "_n")
    kept = filter_by_keys(split, test_only, user, keep=False)
    lonely = join_small(filter_by_keys(split, test_only, user, keep=True), test_only, user)
    other_cols = [c for c in listens.columns if c not in (user, item)]
    ranked = rank_within_groups(
        lonely.withColumn("_draw", keyed_draw(f"{seed}:repair", user, item, *other_cols)),
        user,
        "_draw",
        [item, *other_cols],
        name="_rank",
    )
    move = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(train)).cast("bigint") - 1)
    repaired = ranked.withColumn("split", F.when(F.col("_rank") <= move, TRAIN).otherwise(TEST))
    cols = listens.columns + ["split"]
    # The repaired rows are few and written once; a union of two inputs that
    # report the same hash partitioning can otherwise be zipped partition by
    # partition, which fails when adaptive execution sized them differently.
    return kept.select(*cols).unionByName(materialize(repaired.select(*cols)))

