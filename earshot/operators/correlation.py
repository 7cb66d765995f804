"""Pearson correlation of feature columns and greedy pruning of correlated features.

One pass takes each column's mean and deviation, a second MLlib's Gram matrix of the
standardised columns.  Only the d x d result reaches the driver, and the pruning choice
works on it alone.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, cols) -> DataFrame:
    """Rows with no null and no NaN in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def correlation_matrix(df: DataFrame, cols) -> list[list[float | None]]:
    """The Pearson matrix over rows complete in every column, as nested lists.

    Null where a column is constant or fewer than two rows are complete.  Columns are
    standardised first, so those of tiny variance keep their correlation.
    """
    complete = complete_rows(df.select(*cols), cols)
    stats = complete.agg(
        *(f(F.col(c)).alias(f"{name}_{i}") for i, c in enumerate(cols)
          for name, f in (("low", F.min), ("high", F.max), ("mean", F.mean), ("sd", F.stddev_samp)))
    ).first()
    varied = [i for i in range(len(cols)) if stats[f"low_{i}"] != stats[f"high_{i}"] and stats[f"sd_{i}"]]
    matrix: list[list[float | None]] = [[None] * len(cols) for _ in cols]
    if not varied:
        return matrix
    scaled = complete.select(*(((F.col(cols[i]) - stats[f"mean_{i}"]) / stats[f"sd_{i}"]).alias(f"c{i}") for i in varied))
    vectors = VectorAssembler(inputCols=scaled.columns, outputCol="_v").transform(scaled).select("_v")
    found = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    for i, row in zip(varied, found):
        for j, r in zip(varied, row):
            matrix[i][j] = 1.0 if i == j else float(r)
    return matrix


def long_form(spark, cols, matrix) -> DataFrame:
    """One row per ordered pair (i, j), positions from 1."""
    rows = [
        (i + 1, j + 1, cols[i], cols[j], matrix[i][j])
        for i in range(len(cols))
        for j in range(len(cols))
    ]
    return spark.createDataFrame(rows, "i int, j int, feature_i string, feature_j string, r double")


def correlation_long(df: DataFrame, cols) -> DataFrame:
    """The labelled Pearson matrix in long form."""
    return long_form(df.sparkSession, list(cols), correlation_matrix(df, cols))


def correlated_pairs(corr_long: DataFrame, threshold: float = 0.8, absolute: bool = False) -> DataFrame:
    """Pairs ``i < j`` whose r (or |r|) is strictly above ``threshold``; null r never qualifies."""
    r = F.abs(F.col("r")) if absolute else F.col("r")
    return corr_long.where((F.col("i") < F.col("j")) & (r > F.lit(threshold)))


def greedy_prune(matrix, threshold: float = 0.8, absolute: bool = False) -> list[int]:
    """Order in which features are removed until no pair exceeds ``threshold``.

    Each step counts, for every remaining feature, its remaining partners
    above the threshold, and removes the feature with the most, the earliest
    position on a tie.  Works on the d x d matrix only.
    """
    d = len(matrix)

    def strong(i, j):
        r = matrix[i][j]
        if r is None:
            return False
        return (abs(r) if absolute else r) > threshold

    remaining = list(range(d))
    removed: list[int] = []
    while True:
        counts = [(sum(1 for j in remaining if j != i and strong(i, j)), i) for i in remaining]
        best = max(counts, key=lambda t: (t[0], -t[1])) if counts else (0, None)
        if best[0] <= 0:
            return removed
        removed.append(best[1])
        remaining.remove(best[1])


def pruning_table(spark, cols, matrix, threshold: float = 0.8, absolute: bool = False) -> DataFrame:
    """One row per feature: position, kept, and removal step (null if kept)."""
    order = greedy_prune(matrix, threshold, absolute)
    step = {f: k + 1 for k, f in enumerate(order)}
    rows = [(cols[i], i + 1, i not in step, step.get(i)) for i in range(len(cols))]
    return spark.createDataFrame(rows, "feature string, position int, kept boolean, removal_step int")


def feature_summary(df: DataFrame, cols) -> DataFrame:
    """Per feature: position, valid count, null and NaN counts, mean, sample sd, min, max."""
    aggs = []
    for k, c in enumerate(cols):
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [
            F.count(v).alias(f"n{k}"),
            F.count_if(F.col(c).isNull()).alias(f"z{k}"),
            F.count_if(F.isnan(F.col(c))).alias(f"nan{k}"),
            F.avg(v).alias(f"a{k}"),
            F.stddev_samp(v).alias(f"s{k}"),
            F.min(v).alias(f"lo{k}"),
            F.max(v).alias(f"hi{k}"),
        ]
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(k + 1).alias("position"),
            F.col(f"n{k}").cast("bigint").alias("n"),
            F.col(f"z{k}").cast("bigint").alias("null_count"),
            F.col(f"nan{k}").cast("bigint").alias("nan_count"),
            F.col(f"a{k}").alias("mean"),
            F.col(f"s{k}").alias("stddev"),
            F.col(f"lo{k}").alias("min"),
            F.col(f"hi{k}").alias("max"),
        )
        for k, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def grouped_feature_summary(df: DataFrame, group: str, cols) -> DataFrame:
    """Per group and feature: n, mean and sample sd over values neither null nor NaN."""
    aggs = []
    for k, c in enumerate(cols):
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"n{k}"), F.avg(v).alias(f"a{k}"), F.stddev_samp(v).alias(f"s{k}")]
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"n{k}").cast("bigint").alias("n"),
            F.col(f"a{k}").alias("mean"),
            F.col(f"s{k}").alias("stddev"),
        )
        for k, c in enumerate(cols)
    ]
    return df.groupBy(group).agg(*aggs).select(group, F.inline(F.array(*structs)))

