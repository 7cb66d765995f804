"""Listening activity and popularity statistics.

All per-key statistics are plain ``groupBy`` aggregates: Spark combines partial
sums on the map side, so a listener with a third of all rows adds one partial
row per input partition to the shuffle, not a third of the data.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import ratio
from earshot.operators.joins import flag_keys


def user_stats(listens: DataFrame) -> DataFrame:
    """Per listener: ``song_count`` (rows with a song, repeats counted) and ``play_count``."""
    return listens.groupBy("user_id").agg(
        F.count("song_id").alias("song_count"),
        F.sum("plays").cast("bigint").alias("play_count"),
    )


def song_stats(listens: DataFrame) -> DataFrame:
    """Per song: ``user_count`` (rows with a listener, repeats counted) and ``play_count``."""
    return listens.groupBy("song_id").agg(
        F.count("user_id").alias("user_count"),
        F.sum("plays").cast("bigint").alias("play_count"),
    )


def distinct_count(df: DataFrame, col: str) -> int:
    """Exact number of distinct non-null values of ``col`` (one scalar to the driver)."""
    return int(df.agg(F.count_distinct(col)).first()[0])


def with_share(stats: DataFrame, count_col: str, total: int, share_col: str) -> DataFrame:
    """Adds ``count_col / total``; no rows when ``total`` is 0."""
    if not total:
        return stats.where(F.lit(False)).withColumn(share_col, F.lit(None).cast("double"))
    return stats.withColumn(share_col, ratio(count_col, F.lit(total)))


def user_activity(listens: DataFrame) -> DataFrame:
    """:func:`user_stats` plus ``song_share``: rows per distinct song of the catalogue played."""
    return with_share(user_stats(listens), "song_count", distinct_count(listens, "song_id"), "song_share")


def song_popularity(listens: DataFrame) -> DataFrame:
    """:func:`song_stats` plus ``user_share``: rows per distinct listener."""
    return with_share(song_stats(listens), "user_count", distinct_count(listens, "user_id"), "user_share")


def top_n(df: DataFrame, order, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best ``n``); the numbering window then runs on those ``n`` rows only.
    """
    best = df.orderBy(*order).limit(n)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def distinct_counts(listens: DataFrame, blocked: DataFrame) -> DataFrame:
    """Distinct listeners, songs and pairs, rows and plays, with (``raw``) and without (``clean``) blocked songs.

    Both stages are counted at once, as a pair is blocked or not by its song.  Listeners and songs
    are reduced to one row each before the shuffle, so only the pairs travel in full.
    """
    flagged = flag_keys(listens, blocked, "song_id", "_blocked")
    kept = ~F.col("_blocked")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("raw_row_count"),
        F.count_if(kept).alias("clean_row_count"),
        F.sum("plays").alias("raw_play_count"),
        F.sum(F.when(kept, F.col("plays"))).alias("clean_play_count"),
    )
    # Ids of lower-case hexadecimal digits take half the room as bytes; the flag keeps them apart from others.
    digits = F.col("user_id").rlike(r"\A([0-9a-f]{2})+\z")
    user = F.when(digits, F.unhex("user_id")).otherwise(F.col("user_id").cast("binary"))
    packed = flagged.dropna(subset=["user_id", "song_id"]).select(digits.alias("_digits"), user.alias("_user"), "song_id", "_blocked")
    for name, rows, keys in (
        ("users", flagged.dropna(subset=["user_id"]), ["user_id"]),
        ("songs", flagged.dropna(subset=["song_id"]), ["song_id"]),
        ("pairs", packed, ["_digits", "_user", "song_id"]),
    ):
        known = rows.groupBy(*keys).agg(F.bool_or(kept).alias("kept"))
        sizes = known.agg(F.count(F.lit(1)).alias(f"raw_{name}"), F.count_if("kept").alias(f"clean_{name}"))
        counts = counts.crossJoin(sizes)
    columns = ("users", "songs", "pairs", "row_count", "play_count")
    stages = [
        F.struct(F.lit(stage).alias("stage"), *(F.col(f"{stage}_{c}").cast("bigint").alias(c) for c in columns))
        for stage in ("raw", "clean")
    ]
    return counts.select(F.inline(F.array(*stages)))


def stage_sizes(df: DataFrame, stage: str) -> DataFrame:
    """Rows, distinct listeners and distinct songs of one stage, as one row."""
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("song_id").alias("songs"),
    )


def describe_measures(df: DataFrame, measures, labels: dict | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measure column.

    One aggregate computes all of them; the result is reshaped to one row per
    measure with numeric (not string) values.  NaN values are excluded from all
    statistics, like nulls.
    """
    labels = labels or {}
    aggs = []
    for i, m in enumerate(measures):
        v = F.when(~F.isnan(F.col(m).cast("double")), F.col(m).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(labels.get(m, m)).alias("measure"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, m in enumerate(measures)
    ]
    return row.select(F.inline(F.array(*structs)))


QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
# Size of a quantile sketch.  Ranks are then off by about 0.4 % of the rows.
SKETCH_SIZE = 800


def quantile_sketches(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with a quantile sketch of the non-null values of each whole-number column.

    Sketches can be stored, and ``merge_sketches`` makes one of many, so new data need no second
    look at the old.
    """
    return df.agg(*(F.kll_sketch_agg_bigint(F.col(c).cast("bigint"), SKETCH_SIZE).alias(c) for c in columns))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One row with the sketches of all rows' data together."""
    return sketches.agg(*(F.kll_merge_agg_bigint(c, SKETCH_SIZE).alias(c) for c in sketches.columns))


def approx_quantiles(sketches: DataFrame, probs: tuple[float, ...] = QUARTILES) -> DataFrame:
    """``measure``, ``p`` and ``value``: quantiles from one row of sketches; null where there were no values."""
    rows = []
    for c in sketches.columns:
        for p in probs:
            value = F.when(F.kll_sketch_get_n_bigint(c) > 0, F.kll_sketch_get_quantile_bigint(c, F.lit(p)))
            rows.append(F.struct(F.lit(c).alias("measure"), F.lit(float(p)).alias("p"), value.cast("double").alias("value")))
    return sketches.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, col: str, bins: int = 300) -> DataFrame:
    """Equal-width histogram of the non-null values of ``col``, empty bins included.

    Bins run from the minimum to the maximum and are half-open except the last,
    which holds the maximum.  When all values are equal they fall in bin 1.
    The values are persisted while two aggregates run (min and max, then the
    per-bin counts); only those and the ``bins`` counts reach the driver.
    """
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, item_count bigint"
    values = (
        df.where(F.col(col).isNotNull())
        .select(F.col(col).cast("double").alias("x"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        lo, hi = values.agg(F.min("x"), F.max("x")).first()
        if lo is None:
            return spark.createDataFrame([], schema)
        width = (hi - lo) / bins
        if width > 0:
            b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
        else:
            b = F.lit(1)
        counts = dict(values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")).collect())
    finally:
        values.unpersist()
    rows = [(i, lo + (i - 1) * width, lo + i * width, int(counts.get(i, 0))) for i in range(1, bins + 1)]
    return spark.createDataFrame(rows, schema)
