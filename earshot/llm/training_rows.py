"""Labelled training rows for models that are fitted on a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, usable: Column | None = None) -> DataFrame:
    """At most ``most`` documents with their 0 or 1 ``label``, chosen by a hash of the id.

    ``usable`` may exclude ids from training.  Rows of ``labels`` without an id or label are
    ignored; an id labelled twice has the higher label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    # The sample's ids are at most ``most`` rows, whatever the size of the tables.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id")
