"""File profiling: stored bytes and file counts, and line counts per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def dataset_sizes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Files and stored bytes per dataset path, plus an overall row (dataset null).

    The ``binaryFile`` source lists files recursively; only ``path`` and
    ``length`` are selected, so file contents are never read.
    """
    parts = None
    for name, path in paths.items():
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select(F.lit(name).alias("dataset"), "path", "length")
        )
        parts = listing if parts is None else parts.unionByName(listing)
    return (
        parts.rollup("dataset")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
        .select(
            F.coalesce(F.col("dataset"), F.lit("total")).alias("dataset"),
            "files",
            "bytes",
        )
    )


def line_counts_per_file(spark: SparkSession, path: str) -> DataFrame:
    """Decoded lines per file of a text source (gzip parts are decompressed)."""
    return (
        spark.read.text(path)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def file_preview(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every file under ``path``.

    Each split of a file offers its first ``n`` lines, and the first ``n`` of those in file
    order remain, so no task holds more than ``n`` lines per split.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    in_split = Window.partitionBy("file_path", "_block").orderBy("_pos")
    in_file = Window.partitionBy("file_path").orderBy("_block", "_pos")
    return (
        lines.withColumn("_n", F.row_number().over(in_split))
        .where(F.col("_n") <= n)
        .withColumn("line_no", F.row_number().over(in_file))
        .where(F.col("line_no") <= n)
        .select("file_path", F.col("line_no").cast("int"), "line")
    )


def field_domain(spark: SparkSession, path: str, field: int = 2, sep: str = ",") -> DataFrame:
    """Sorted distinct values of one delimited field (1-based) across files."""
    return (
        spark.read.text(path)
        .select(F.split_part(F.col("value"), F.lit(sep), F.lit(field)).alias("value"))
        .distinct()
        .orderBy("value")
    )
