"""Blocklist cleaning: remove plays and labels of songs matched to the wrong track.

A song is blocked when it has a mismatch record and no manually accepted
record with the same ``song_id``; one acceptance clears every mismatch record of
that song, whatever its track.  Ids compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import filter_by_keys, flag_keys
from earshot.sources.logs import RECORD_COLUMNS


def unresolved_mismatches(mismatches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Mismatch records whose song has no accepted record (malformed ones count)."""
    return filter_by_keys(mismatches, accepted, "song_id", keep=False).select(*RECORD_COLUMNS)


def blocked_songs(unresolved: DataFrame) -> DataFrame:
    """Distinct blocked ``song_id`` values."""
    return unresolved.select("song_id").distinct()


def blocked_tracks(unresolved: DataFrame) -> DataFrame:
    """Distinct ``track_id`` values of the unresolved records."""
    return unresolved.select("track_id").distinct()


def remove_blocked(df: DataFrame, blocked: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no blocked key; columns and repeats unchanged."""
    return filter_by_keys(df, blocked, key, keep=False).select(*df.columns)


def cleaning_counts(
    listens: DataFrame, mismatches: DataFrame, accepted: DataFrame, unresolved: DataFrame, cleaned: DataFrame | None = None
) -> DataFrame:
    """Row counts at each cleaning stage, one row per stage.

    With ``cleaned``, the written result, both counts of listens come from the files' own row
    counts and no listens are read.  Otherwise they are scanned once: the blocked flag is attached
    by a key-set join and both counts come from one aggregate.
    """
    if cleaned is None:
        flagged = flag_keys(listens.select("song_id"), blocked_songs(unresolved), "song_id", "_blocked")
        listens_counts = flagged.agg(
            F.count(F.lit(1)).alias("listens_in"),
            F.count_if(~F.col("_blocked")).alias("listens_out"),
        )
    else:
        counts = [(listens.count(), cleaned.count())]
        listens_counts = listens.sparkSession.createDataFrame(counts, "listens_in bigint, listens_out bigint")

    def stage(name, df, measure):
        return df.agg(measure.alias("row_count")).select(F.lit(name).alias("stage"), "row_count")

    parts = [
        listens_counts.select(F.lit("listens_in").alias("stage"), F.col("listens_in").alias("row_count")),
        stage("mismatch_records", mismatches, F.count(F.lit(1))),
        stage("accepted_records", accepted, F.count(F.lit(1))),
        stage("unresolved_records", unresolved, F.count(F.lit(1))),
        stage("blocked_songs", unresolved, F.count_distinct("song_id")),
        listens_counts.select(F.lit("listens_out").alias("stage"), F.col("listens_out").alias("row_count")),
        listens_counts.select(
            F.lit("listens_removed").alias("stage"),
            (F.col("listens_in") - F.col("listens_out")).alias("row_count"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("row_count").cast("bigint"))


def mismatch_impact(listens: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Per blocked song: its mismatch records and the listens rows, plays and listeners removed.

    Listens are first reduced to (song, listener) pairs, so a song's repeated
    rows and a heavy listener's repeats collapse before the join.
    """
    records = unresolved.groupBy("song_id").agg(F.count(F.lit(1)).alias("mismatch_records"))
    blocked_listens = filter_by_keys(listens, records, "song_id", keep=True)
    pairs = blocked_listens.groupBy("song_id", "user_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("plays").alias("_plays")
    )
    per_song = pairs.groupBy("song_id").agg(
        F.sum("_rows").alias("removed_rows"),
        F.sum("_plays").alias("removed_plays"),
        F.count("user_id").alias("removed_listeners"),
    )
    return records.join(per_song, "song_id", "left").select(
        "song_id",
        F.col("mismatch_records").cast("bigint"),
        F.coalesce(F.col("removed_rows"), F.lit(0)).cast("bigint").alias("removed_rows"),
        F.coalesce(F.col("removed_plays"), F.lit(0)).cast("bigint").alias("removed_plays"),
        F.coalesce(F.col("removed_listeners"), F.lit(0)).cast("bigint").alias("removed_listeners"),
    )
