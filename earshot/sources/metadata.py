"""The song summary table with its numeric text columns converted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SONG_META_COLUMNS = [
    "song_id",
    "title",
    "release",
    "artist_id",
    "artist_name",
    "artist_mbid",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
    "artist_familiarity",
    "artist_hotttnesss",
    "song_hotttnesss",
    "artist_7digitalid",
    "release_7digitalid",
    "track_7digitalid",
    "artist_playmeid",
    "idx_artist_terms",
    "idx_similar_artists",
    "analyzer_version",
    "genre",
]


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c).cast("string"), r"^\s+|\s+$", "")


def text_to_double(c: str) -> Column:
    """Decimal text to double; ``NaN`` in any case to NaN; null, empty or other text to null."""
    t = _trimmed(c)
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("double"))
        .when(F.lower(t) == "nan", F.lit(float("nan")))
        .otherwise(t.try_cast("double"))
    )


def text_to_int(c: str) -> Column:
    """Optionally signed integer text within int range to int; anything else to null."""
    t = _trimmed(c)
    return F.when(
        t.rlike(r"^[+-]?[0-9]+$"),
        t.try_cast("int"),
    )


def typed_song_metadata(meta: DataFrame) -> DataFrame:
    """Every column unchanged except ``song_hotttnesss`` (double), ``track_7digitalid``
    and ``artist_playmeid`` (int)."""
    converted = {
        "song_hotttnesss": text_to_double("song_hotttnesss"),
        "track_7digitalid": text_to_int("track_7digitalid"),
        "artist_playmeid": text_to_int("artist_playmeid"),
    }
    return meta.select(
        *[converted[c].alias(c) if c in converted else F.col(c) for c in SONG_META_COLUMNS]
    )
