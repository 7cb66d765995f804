"""Listens cleaning and activity totals as Structured Streaming jobs.

Listens arrive as files under a folder and are read as a stream with a declared
schema.  The blocklist, parsed from the two match logs, is a static DataFrame
joined to every micro-batch.  Progress lives in a checkpoint folder, so a job
stopped at any point resumes where it left off:

* cleaning appends kept rows through the Parquet file sink, whose commit log
  makes each micro-batch land exactly once;
* per-song and per-listener totals are streaming aggregations whose state is
  checkpointed; each micro-batch's updated keys are written to a folder named
  after the batch id (replacing it on a replay), and the current table is the
  latest row per key.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from earshot.operators import cleaning
from earshot.plans import common
from earshot.sources.storage import work_root
from earshot.sources.tables import LISTENS_SCHEMA


def read_listens_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    file_name: str | None = None,
    schema: StructType = LISTENS_SCHEMA,
) -> DataFrame:
    """Parquet files under the folder ``path`` as a stream, with the declared ``schema``.

    ``file_name`` restricts the stream to files of that name (a glob), for a
    table stored as a single file beside others.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)


def cleaned(stream: DataFrame, blocked: DataFrame) -> DataFrame:
    """Stream rows whose song is not blocked (a stream-static join on ``song_id``).

    The blocklist is marked and left-joined, then marked rows are dropped;
    unmatched and null song ids pass through, as in the batch cleaning.
    """
    marks = blocked.select("song_id").distinct().withColumn("_blocked", F.lit(True))
    return stream.join(marks, "song_id", "left").where(F.col("_blocked").isNull()).select(*LISTENS_SCHEMA.fieldNames())


def run_cleaning(stream: DataFrame, blocked: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Appends cleaned rows to a Parquet table until the available input is consumed."""
    query = (
        cleaned(stream, blocked)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def running_totals_by(stream: DataFrame, key: str, count_col: str, count_of: str) -> DataFrame:
    """Rows (non-null ``count_of``) and summed plays per ``key`` over the stream."""
    return stream.groupBy(key).agg(
        F.count(count_of).alias(count_col), F.sum("plays").cast("bigint").alias("play_count")
    )


def run_totals(totals: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Writes each micro-batch's updated keys under ``batch_id=<n>``.

    A replayed batch overwrites its own folder, so restarts neither lose nor
    double-count; the aggregation state itself is restored from the checkpoint.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_totals(spark: SparkSession, out_path: str, key: str, cols) -> DataFrame:
    """The current totals: for each key, its row from the latest batch that updated it."""
    updates = spark.read.parquet(out_path)
    latest = updates.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def job_folders(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """Folders of a stream's table and of its progress."""
    # One progress folder per input folder, so streams over different inputs never share state.
    tag = hashlib.md5(root.encode("utf-8")).hexdigest()[:12]
    base = f"{work_root(spark)}/earshot-streams/{name}-{tag}"
    return f"{base}/table", f"{base}/checkpoint"


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The table ``<root>/<name>.parquet`` as a stream."""
    # A local table stored as one file is streamed from its folder with a name
    # filter; a table stored as a folder of parts is streamed from that folder.
    path = f"{root.rstrip('/')}/{name}.parquet"
    local = path.split("://", 1)[-1] if path.startswith("file:") else path
    if "://" not in path or path.startswith("file:"):
        if os.path.isfile(local):
            return read_listens_stream(spark, root, file_name=f"{name}.parquet", schema=schema)
    return read_listens_stream(spark, path, schema=schema)


def _listens_stream(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "listens", LISTENS_SCHEMA)


def _blocked(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.blocked_songs(common.unresolved(spark, root))


def listens_stream_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Cleans listens as a stream into an appended table; resumes from saved progress."""
    out, checkpoint = job_folders(spark, "clean_listens", root)
    run_cleaning(_listens_stream(spark, root), _blocked(spark, root), out, checkpoint)
    return spark.read.schema(LISTENS_SCHEMA).parquet(out)


def listens_stream_song_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-song listener rows and total plays, maintained over the cleaned listens stream."""
    out, checkpoint = job_folders(spark, "song_stats", root)
    stream = cleaned(_listens_stream(spark, root), _blocked(spark, root))
    run_totals(running_totals_by(stream, "song_id", "user_count", "user_id"), out, checkpoint)
    return latest_totals(spark, out, "song_id", ["user_count", "play_count"])


def listens_stream_user_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-listener song rows and total plays, maintained over the cleaned listens stream."""
    out, checkpoint = job_folders(spark, "user_stats", root)
    stream = cleaned(_listens_stream(spark, root), _blocked(spark, root))
    run_totals(running_totals_by(stream, "user_id", "song_count", "song_id"), out, checkpoint)
    return latest_totals(spark, out, "user_id", ["song_count", "play_count"])
