"""Streaming cleaning and totals: equal to the batch jobs, and resumable without loss."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from earshot.plans import listens as batch
from earshot.streaming import listens_stream as stream_jobs
from tests.oracle import rows_of_spark


def _bag(df):
    return sorted(rows_of_spark(df), key=repr)


def test_stream_jobs_equal_batch(spark, sf001):
    assert _bag(stream_jobs.listens_stream_cleaning(spark, sf001)) == _bag(batch.clean_listens(spark, sf001))
    assert _bag(stream_jobs.listens_stream_song_stats(spark, sf001)) == _bag(batch.song_listening_stats(spark, sf001))
    assert _bag(stream_jobs.listens_stream_user_stats(spark, sf001)) == _bag(batch.user_listening_stats(spark, sf001))


def test_stream_resumes_after_stop(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="earshot-stream-")
    source = os.path.join(scratch, "in")
    raw = spark.read.parquet(os.path.join(sf001, "listens.parquet"))
    parts = raw.withColumn("_part", F.abs(F.hash("user_id", "song_id")) % 4)
    blocked = stream_jobs._blocked(spark, sf001)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    tot_out, tot_ckpt = os.path.join(scratch, "tot"), os.path.join(scratch, "tot_ckpt")
    for step in range(4):
        # Each run sees one more delivered file, as if the job had been stopped in between.
        parts.where(F.col("_part") == step).drop("_part").write.parquet(os.path.join(source, f"part={step}"))
        files_in = os.path.join(source, "*")
        stream_jobs.run_cleaning(stream_jobs.read_listens_stream(spark, files_in, 1), blocked, out, ckpt)
        s = stream_jobs.cleaned(stream_jobs.read_listens_stream(spark, files_in, 1), blocked)
        stream_jobs.run_totals(stream_jobs.running_totals_by(s, "song_id", "user_count", "user_id"), tot_out, tot_ckpt)
    cleaned = spark.read.schema("user_id string, song_id string, plays int").parquet(out)
    assert _bag(cleaned) == _bag(batch.clean_listens(spark, sf001))
    totals = stream_jobs.latest_totals(spark, tot_out, "song_id", ["user_count", "play_count"])
    assert _bag(totals) == _bag(batch.song_listening_stats(spark, sf001))
