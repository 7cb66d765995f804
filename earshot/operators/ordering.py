"""Ranks and running totals that do not funnel a big group into one task.

A window with no partition, or partitioned by a key that holds a third of all
rows, runs on a single task.  These helpers split the order into many ranges,
compute a small table of per-range totals, and add those offsets to ranks or
sums computed inside each range:

* :func:`dense_index`       0-based position of every row in a global order.
* :func:`rank_within_groups` 1-based position inside each group, for a random
  order given by a draw in [0, 1).
* :func:`running_totals`    cumulative sums over a numeric order.
* :func:`exact_quantile`    an interpolated quantile from value counts.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.joins import small_side
from earshot.sources.storage import materialize

DEFAULT_BUCKETS = 64


def _buckets_for(spark, buckets):
    if buckets:
        return int(buckets)
    return max(DEFAULT_BUCKETS, 4 * spark.sparkContext.defaultParallelism)


def dense_index(df: DataFrame, order, name: str = "index") -> DataFrame:
    """Adds the 0-based position of each row in ``order``.

    ``order`` must be total (break ties with a key).  The rows are range
    partitioned and sorted; each row's position is its partition's offset (from
    a table with one row per partition) plus its place inside the partition.
    The sorted, tagged rows are written once first, so the partition layout
    the offsets describe cannot change on recomputation.
    """
    spark = df.sparkSession
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    sizes = sorted(tuple(r) for r in tagged.groupBy("_part").count().collect())
    offsets, acc = [], 0
    for part, count in sizes:
        offsets.append((int(part), acc))
        acc += int(count)
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offset_df), "_part")
        .withColumn(name, F.col("_offset") + within)
        .drop("_part", "_mono", "_offset")
    )


def rank_within_groups(
    df: DataFrame,
    groups,
    draw: str,
    tie_keys,
    name: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Adds the 1-based position of each row in its group, ordered by ``draw``.

    ``draw`` is a column of values in [0, 1); ``tie_keys`` break equal draws.
    Each group is cut into ``buckets`` draw ranges.  A window runs per
    (group, range), and each range's offset comes from a table of range sizes,
    so a group holding most rows still spreads over ``buckets`` tasks.  The
    offset table has at most groups x ``buckets`` rows; it is broadcast when
    its size check allows, so the rows are shuffled only once, for the window.
    """
    groups = [groups] if isinstance(groups, str) else list(groups)
    tie_keys = [tie_keys] if isinstance(tie_keys, str) else list(tie_keys)
    b = _buckets_for(df.sparkSession, buckets)
    bucketed = df.withColumn(
        "_bucket", F.least(F.floor(F.col(draw) * F.lit(b)).cast("int"), F.lit(b - 1))
    )
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    sizes = bucketed.groupBy(*renamed, F.col("_bucket").alias("_gb")).agg(F.count(F.lit(1)).alias("_n"))
    gcols = [f"_g{i}" for i in range(len(groups))]
    before = Window.partitionBy(*gcols).orderBy("_gb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*groups, "_bucket").orderBy(F.col(draw), *[F.col(k) for k in tie_keys])
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)] + [F.col("_bucket") == F.col("_gb")]
    joined = bucketed.join(small_side(offsets), on=cond).drop(*gcols, "_gb")
    return joined.withColumn(name, F.col("_offset") + F.row_number().over(inside)).drop(
        "_bucket", "_offset"
    )


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols,
    suffix: str = "_cum",
    buckets: int | None = None,
) -> DataFrame:
    """Adds inclusive cumulative sums of ``value_cols`` in ascending ``order_col``.

    ``order_col`` must be numeric, non-null and distinct per row (group by it
    first).  Range bounds come from an approximate quantile sketch; each range
    is summed, the small table of range sums is turned into offsets, and a
    window inside each range adds the rest.
    """
    value_cols = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    spark = df.sparkSession
    b = _buckets_for(spark, buckets)
    probs = [i / b for i in range(1, b)]
    bounds_row = df.select(
        F.percentile_approx(F.col(order_col).cast("double"), probs, 10 * b).alias("q")
    ).first()
    bounds = sorted({float(x) for x in (bounds_row["q"] or []) if x is not None and not math.isnan(x)})
    splits = [-math.inf] + (bounds or [0.0]) + [math.inf]  # a table without rows has no bounds
    keyed = df.withColumn("_order_d", F.col(order_col).cast("double"))
    keyed = Bucketizer(
        splits=splits, inputCol="_order_d", outputCol="_bucket", handleInvalid="keep"
    ).transform(keyed)
    sums = keyed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_s_{c}") for c in value_cols])
    rows = sorted(sums.collect(), key=lambda r: r["_bucket"])  # at most len(splits) rows
    data, acc = [], {c: 0 for c in value_cols}
    for r in rows:
        data.append(tuple([float(r["_bucket"])] + [float(acc[c]) for c in value_cols]))
        for c in value_cols:
            acc[c] += r[f"_s_{c}"] or 0
    schema = "_bucket double, " + ", ".join(f"_o_{c} double" for c in value_cols)
    offsets = spark.createDataFrame(data or [tuple([0.0] + [0.0] * len(value_cols))], schema)
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = keyed.join(F.broadcast(offsets), "_bucket")
    for c in value_cols:
        out = out.withColumn(c + suffix, F.col(f"_o_{c}") + F.sum(c).over(inside))
    return out.drop("_bucket", "_order_d", *[f"_o_{c}" for c in value_cols])


def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    """Linearly interpolated quantile of the non-null values of ``col``.

    With sorted values x1..xn and h = (n - 1) p + 1 the result is
    x[floor h] + (h - floor h)(x[ceil h] - x[floor h]).  Values are first
    reduced to (value, count) pairs, ranked with :func:`running_totals`, and
    only the one or two rows at ranks floor h and ceil h reach the driver.
    The value counts are persisted while their several small jobs run, so
    the input is scanned once.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_c"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        n = counts.agg(F.sum("_c")).first()[0]
        if not n:
            return None
        h = (n - 1) * p + 1
        lo_k, hi_k = math.floor(h), math.ceil(h)
        ranked = running_totals(counts, col, "_c")
        start = F.col("_c_cum") - F.col("_c")
        picks = ranked.where(
            ((start < lo_k) & (F.col("_c_cum") >= lo_k)) | ((start < hi_k) & (F.col("_c_cum") >= hi_k))
        ).select(col, "_c_cum", start.alias("_start")).collect()
    finally:
        counts.unpersist()
    lo_v = next(float(r[col]) for r in picks if r["_start"] < lo_k <= r["_c_cum"])
    hi_v = next(float(r[col]) for r in picks if r["_start"] < hi_k <= r["_c_cum"])
    return lo_v + (h - lo_k) * (hi_v - lo_v)
