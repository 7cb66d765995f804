"""Laws that hold whatever the width, partitioning or input folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.operators import correlation, metrics
from earshot.plans import features, listens
from earshot.sources.files import file_preview


def test_correlation_does_not_depend_on_the_number_of_columns(spark):
    """Columns made up for the test: a constant, one of tiny variance, and filler."""
    x = F.col("id").cast("double")
    df = spark.range(200).select(
        x.alias("a"), F.lit(3.1).alias("b"), (x % 7 * 1e-7 + 1).alias("c"), *((F.sin(x * i)).alias(f"f{i}") for i in range(1, 20))
    )
    narrow = correlation.correlation_matrix(df, ["a", "b", "c"])
    wide = correlation.correlation_matrix(df, df.columns)
    assert narrow[1] == [None] * 3 and wide[1][:3] == [None] * 3
    assert narrow[0][2] == pytest.approx(wide[0][2], abs=1e-9) == pytest.approx(df.corr("a", "c"), abs=1e-6)


def test_auroc_of_no_rows(spark):
    none = spark.createDataFrame([], "label int, score double")
    assert tuple(metrics.auroc(none).first()) == (0, 0, None)


def test_results_for_two_folders_live_side_by_side(spark, sf0001, sf001):
    small, large = (listens.clean_listens(spark, root) for root in (sf0001, sf001))
    assert 0 < small.count() < large.count()


def test_preview_spans_splits(spark, tmp_path):
    lines = [f"line {i} " + "x" * 200 for i in range(50)]
    (tmp_path / "long.txt").write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
        found = file_preview(spark, str(tmp_path), 9).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in found] == lines[:9]
