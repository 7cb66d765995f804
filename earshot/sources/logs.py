"""Parsers for the song-to-track match logs.

A record line looks like::

    ERROR: <SONG_ID TRACK_ID> song artist  -  song title  !=  track artist  -  track title

The accepted-matches file is a diff of such a log; an accepted record is a
removed line, ``< ERROR: ...``, so every position moves right by two.  Both
parsers are pure column expressions over ``(line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import trim_trailing_space

# Line prefixes of a mismatch record and of an accepted (removed) diff line.
MISMATCH_PREFIX = "ERROR: "
ACCEPTED_PREFIX = "< ERROR: "

# Separators inside the record text; both have two spaces on each side.
SIDES_SEPARATOR = "  !=  "
PARTS_SEPARATOR = "  -  "

# 1-based positions of the song id, track id and text in a mismatch line.
SONG_ID_POS, TRACK_ID_POS, TEXT_POS, ID_LENGTH = 9, 28, 48, 18

RECORD_COLUMNS = [
    "line_no",
    "song_id",
    "song_artist",
    "song_title",
    "track_id",
    "track_artist",
    "track_title",
    "malformed",
]


def _split_literal(c, sep: str):
    # split() takes a regex; the separators hold no special characters but are
    # quoted anyway so a caller's separator is always literal.
    return F.split(c, "\\Q" + sep + "\\E", -1)


def parse_match_log(lines: DataFrame, prefix: str = MISMATCH_PREFIX) -> DataFrame:
    """Parses record lines of a match log into one row per record.

    Lines not starting with ``prefix`` (exact case) are ignored.  Trailing white
    space is removed first.  When the text has not exactly one sides separator,
    or a side has not exactly one parts separator, the four text columns are
    null and ``malformed`` is true; the ids are still kept, so the song stays on
    the blocklist.
    """
    shift = len(prefix) - len(MISMATCH_PREFIX)
    line = trim_trailing_space(F.col("line"))
    text = F.expr(f"substr(_line, {TEXT_POS + shift})")
    sides = _split_literal(F.col("_text"), SIDES_SEPARATOR)
    song_side = _split_literal(F.get(F.col("_sides"), 0), PARTS_SEPARATOR)
    track_side = _split_literal(F.get(F.col("_sides"), 1), PARTS_SEPARATOR)
    ok = (
        (F.size("_sides") == 2)
        & (F.coalesce(F.size("_song"), F.lit(0)) == 2)
        & (F.coalesce(F.size("_track"), F.lit(0)) == 2)
    )

    def part(arr: str, i: int):
        return F.when(~F.col("malformed"), F.get(F.col(arr), i))

    return (
        lines.where(F.col("line").startswith(prefix))
        .select("line_no", line.alias("_line"))
        .withColumn("_text", text)
        .withColumn("_sides", sides)
        .withColumn("_song", F.when(F.size("_sides") == 2, song_side))
        .withColumn("_track", F.when(F.size("_sides") == 2, track_side))
        .withColumn("malformed", ~ok)
        .select(
            F.col("line_no").cast("bigint").alias("line_no"),
            F.substring("_line", SONG_ID_POS + shift, ID_LENGTH).alias("song_id"),
            part("_song", 0).alias("song_artist"),
            part("_song", 1).alias("song_title"),
            F.substring("_line", TRACK_ID_POS + shift, ID_LENGTH).alias("track_id"),
            part("_track", 0).alias("track_artist"),
            part("_track", 1).alias("track_title"),
            "malformed",
        )
    )


def parse_mismatches(lines: DataFrame) -> DataFrame:
    """Mismatch records: lines starting ``ERROR: ``."""
    return parse_match_log(lines, MISMATCH_PREFIX)


def parse_accepted(lines: DataFrame) -> DataFrame:
    """Manually accepted matches: diff lines starting ``< ERROR: ``.

    ``> ERROR: `` lines, diff headers such as ``12c12`` and ``---`` are ignored.
    """
    return parse_match_log(lines, ACCEPTED_PREFIX)
