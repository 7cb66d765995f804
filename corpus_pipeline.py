"""Prepares a text corpus for training: from raw documents to token ids.

Each stage works on what the one before has kept and is written as Parquet in between, so a
stopped run loses one stage at most and no stage recomputes another.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import decontamination, line_dedup, near_duplicates, pieces, quality_classifier
from earshot.sources.storage import work_root
from earshot.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the co-trained classifiers take for bad ones."""
    return quality_classifier.good_documents(docs, read_table(spark, root, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves each line where it comes first; a document that loses all its text goes."""
    left = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_repeated_lines") > 0) & F.col("text").rlike(r"^\s*$")
    return left.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    return near_duplicates.one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts out passages of the benchmark, and drops documents that mostly consist of them."""
    return decontamination.remove_contamination(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turns every text into piece ids, with the digest of the text that they decode to."""
    restored = pieces.restored_documents(docs)
    return restored.select("doc_id", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``; returns ``doc_id``, ``ids`` and ``text_sha256``."""
    docs = read_table(spark, root, "documents")
    folder = f"{work_root(spark)}/corpus-pipeline/{uuid4().hex}"
    context, before = spark.sparkContext, None
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            # Nothing reads the stage before any more, so at most two copies of the corpus exist.
            done = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/{before}")
            done.getFileSystem(context._jsc.hadoopConfiguration()).delete(done, True)
        before = name
    return docs
