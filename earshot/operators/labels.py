"""Genre labels joined to audio features, and class statistics of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import ratio, strip_quotes
from earshot.operators.ordering import dense_index


def with_track_id(features: DataFrame, ref: str = "track_ref", to: str = "track_id") -> DataFrame:
    """Replaces the quoted track reference by the plain track id, first column."""
    rest = [c for c in features.columns if c != ref]
    return features.select(strip_quotes(ref).alias(to), *rest)


def label_features(
    features: DataFrame,
    labels: DataFrame,
    feature_cols,
    positive: str = "Electronic",
) -> DataFrame:
    """Features of labelled tracks with a one-versus-rest ``label``.

    Inner join on ``track_id`` to labels with a non-null genre, then one copy
    of rows equal in every output column (Spark's grouping treats NaN as equal
    to NaN and null as equal to null).  ``label`` is 1 exactly when the genre
    equals ``positive``.
    """
    named = labels.where(F.col("genre_name").isNotNull()).select("track_id", "genre_name")
    joined = features.select("track_id", *feature_cols).join(named, "track_id")
    return joined.dropDuplicates().withColumn(
        "label", F.when(F.col("genre_name") == F.lit(positive), 1).otherwise(0).cast("int")
    )


def genre_distribution(labels: DataFrame) -> DataFrame:
    """Tracks per genre, largest first, with shares; null genres form one row of count 0.

    ``count(genre_name)`` gives the null group a count of 0, as a per-genre bar
    chart over non-null names would.  The ranking window runs over the small
    per-genre result.
    """
    counts = labels.groupBy("genre_name").agg(F.count("genre_name").alias("track_count"))
    total = F.sum("track_count").over(Window.partitionBy())
    order = Window.orderBy(F.col("track_count").desc(), F.col("genre_name").asc_nulls_last())
    return counts.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "genre_name",
        "track_count",
        ratio(F.col("track_count"), total).alias("share"),
    )


def genre_index(labelled: DataFrame) -> DataFrame:
    """Class codes from 0 by rows descending, ties by genre name; no gaps."""
    counts = labelled.groupBy("genre_name").agg(F.count(F.lit(1)).alias("rows"))
    indexed = dense_index(counts, [F.col("rows").desc(), F.col("genre_name").asc()], "class_code")
    return indexed.select("genre_name", F.col("class_code").cast("int"), "rows")


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and share per class, with the total; the window runs on the per-class result."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", ratio(F.col("rows"), total).alias("share"), total.alias("total"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights ``total / (classes * rows)`` per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    weight = F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))
    return counts.select(label, "rows", weight.cast("double").alias("weight"))


def with_class_weight(df: DataFrame, weights: DataFrame, label: str = "label", col: str = "weight") -> DataFrame:
    """Attaches the class weight to every row (the weight table has one row per class)."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(col))), label)


def coverage(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Overlap of feature tracks and labelled tracks, as one row of counts.

    Both sides are reduced to distinct track ids before one full outer join;
    every count comes from a single aggregate.
    """
    f = features.select("track_id").where(F.col("track_id").isNotNull()).distinct().withColumn("_f", F.lit(True))
    lab = (
        labels.where(F.col("genre_name").isNotNull() & F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count_distinct("genre_name").alias("_genres"))
        .withColumn("_l", F.lit(True))
    )
    j = f.join(lab, "track_id", "full")
    in_f, in_l = F.col("_f").isNotNull(), F.col("_l").isNotNull()
    return j.agg(
        F.count_if(in_f).alias("feature_tracks"),
        F.count_if(in_l).alias("labelled_tracks"),
        F.count_if(in_f & in_l).alias("both"),
        F.count_if(in_f & ~in_l).alias("features_only"),
        F.count_if(in_l & ~in_f).alias("labels_only"),
        F.count_if(F.col("_genres") >= 2).alias("multi_genre_tracks"),
    )


def repeated_keys(df: DataFrame, key: str, source: str) -> DataFrame:
    """Keys on two or more rows, with their rows and distinct whole rows.

    Rows are first grouped by every column (NaN equal to NaN, null to null),
    then by key.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        whole.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(F.lit(source).alias("source"), F.col(key).alias("track_id"), "row_count", "distinct_rows")
    )
