"""Shared inputs of the jobs: tables under a root folder and the cleaned listens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import cleaning
from earshot.sources.logs import parse_accepted, parse_mismatches
from earshot.sources.tables import LISTENS_SCHEMA, read_table


def listens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listens").select(*LISTENS_SCHEMA.fieldNames())


def mismatches(spark: SparkSession, root: str) -> DataFrame:
    return parse_mismatches(read_table(spark, root, "mismatch_lines"))


def accepted(spark: SparkSession, root: str) -> DataFrame:
    return parse_accepted(read_table(spark, root, "accepted_lines"))


def unresolved(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.unresolved_mismatches(mismatches(spark, root), accepted(spark, root))


def clean_listens(spark: SparkSession, root: str) -> DataFrame:
    """Listens without plays of blocked songs (not written; see the job of that name)."""
    blocked = cleaning.blocked_songs(unresolved(spark, root))
    return cleaning.remove_blocked(listens(spark, root), blocked, "song_id")


# The DuckDB SQL below runs over the tables registered as views under
# their own names.  These common table expressions parse both match logs and
# derive the blocklist and the cleaned listens; each job's SQL builds on them.


def sql_is_nan(c: str) -> str:
    """DuckDB test for NaN on its text form (``isnan`` misbehaves inside some aggregates)."""
    return f"({c}::VARCHAR ILIKE '%nan')"


def sql_not_nan(c: str) -> str:
    """DuckDB test that a value is not NaN (true for ordinary numbers, null for null)."""
    return f"({c}::VARCHAR NOT ILIKE '%nan')"


def _parse_sql(table: str, prefix: str, shift: int) -> str:
    return f"""
    SELECT line_no,
           substr(l, {9 + shift}, 18) AS song_id,
           CASE WHEN ok THEN s[1] END AS song_artist,
           CASE WHEN ok THEN s[2] END AS song_title,
           substr(l, {28 + shift}, 18) AS track_id,
           CASE WHEN ok THEN t[1] END AS track_artist,
           CASE WHEN ok THEN t[2] END AS track_title,
           NOT ok AS malformed
    FROM (
      SELECT *, (len(sides) = 2 AND len(s) = 2 AND len(t) = 2) AS ok
      FROM (
        SELECT *,
               CASE WHEN len(sides) = 2 THEN string_split(sides[1], '  -  ') END AS s,
               CASE WHEN len(sides) = 2 THEN string_split(sides[2], '  -  ') END AS t
        FROM (
          SELECT line_no, l, string_split(substr(l, {48 + shift}), '  !=  ') AS sides
          FROM (SELECT line_no, regexp_replace(line, '\\s+$', '') AS l
                FROM {table} WHERE starts_with(line, '{prefix}'))
        )
      )
    )"""


PARSE_MISMATCH_SQL = _parse_sql("mismatch_lines", "ERROR: ", 0)
PARSE_ACCEPTED_SQL = _parse_sql("accepted_lines", "< ERROR: ", 2)

CLEAN_CTES = f"""
mism AS ({PARSE_MISMATCH_SQL}),
acc AS ({PARSE_ACCEPTED_SQL}),
unresolved AS (
  SELECT * FROM mism m WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.song_id = m.song_id)
),
blocked AS (SELECT DISTINCT song_id FROM unresolved),
clean AS (
  SELECT user_id, song_id, plays FROM listens l
  WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.song_id = l.song_id)
),
user_stats AS (
  SELECT user_id, count(song_id)::BIGINT AS song_count, sum(plays)::BIGINT AS play_count
  FROM clean GROUP BY user_id
),
song_stats AS (
  SELECT song_id, count(user_id)::BIGINT AS user_count, sum(plays)::BIGINT AS play_count
  FROM clean GROUP BY song_id
)"""
