"""Jobs over the listens table: cleaning, activity statistics and pruning.

Each job is a function of ``(spark, root)`` reading the tables under ``root``.
Where a job's result can be stated in SQL, a DuckDB query over the same tables
follows it as a ``*_SQL`` constant; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import activity, cleaning, pruning
from earshot.operators.joins import join_small
from earshot.plans import common
from earshot.plans.common import CLEAN_CTES, PARSE_ACCEPTED_SQL, PARSE_MISMATCH_SQL
from earshot.sources.metadata import typed_song_metadata as _typed_meta
from earshot.sources.storage import materialize, table_path, write_table
from earshot.sources.tables import read_table

# ---------------------------------------------------------------- match logs


def parse_mismatch_log(spark: SparkSession, root: str) -> DataFrame:
    """One record per ``ERROR: `` line of the mismatch log, malformed lines flagged."""
    return common.mismatches(spark, root)


PARSE_MISMATCH_LOG_SQL = PARSE_MISMATCH_SQL


def parse_accepted_log(spark: SparkSession, root: str) -> DataFrame:
    """One record per accepted (``< ERROR: ``) line of the accepted-matches diff."""
    return common.accepted(spark, root)


PARSE_ACCEPTED_LOG_SQL = PARSE_ACCEPTED_SQL


def unresolved_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """The blocklist: mismatch records whose song has no accepted record."""
    return common.unresolved(spark, root)


UNRESOLVED_MISMATCHES_SQL = f"WITH {CLEAN_CTES} SELECT * FROM unresolved"

# ------------------------------------------------------------------ cleaning


def clean_listens(spark: SparkSession, root: str) -> DataFrame:
    """Removes plays of blocked songs and writes the cleaned listens table.

    The table replaces earlier output, so a rerun after a stop yields the same
    table; the row counts before and after are written beside it.
    """
    cleaned = write_table(common.clean_listens(spark, root), table_path(spark, "clean_listens", root))
    write_table(cleaning_stage_counts(spark, root, cleaned), table_path(spark, "clean_listens_counts", root))
    return cleaned


CLEAN_LISTENS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean"


def cleaning_stage_counts(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Row counts at each stage of listens cleaning; ``cleaned`` is the written result, if there is one."""
    return cleaning.cleaning_counts(
        common.listens(spark, root),
        common.mismatches(spark, root),
        common.accepted(spark, root),
        common.unresolved(spark, root),
        cleaned,
    )


CLEANING_STAGE_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT 'listens_in' AS stage, (SELECT count(*) FROM listens)::BIGINT AS row_count
UNION ALL SELECT 'mismatch_records', (SELECT count(*) FROM mism)::BIGINT
UNION ALL SELECT 'accepted_records', (SELECT count(*) FROM acc)::BIGINT
UNION ALL SELECT 'unresolved_records', (SELECT count(*) FROM unresolved)::BIGINT
UNION ALL SELECT 'blocked_songs', (SELECT count(DISTINCT song_id) FROM unresolved)::BIGINT
UNION ALL SELECT 'listens_out', (SELECT count(*) FROM clean)::BIGINT
UNION ALL SELECT 'listens_removed', ((SELECT count(*) FROM listens) - (SELECT count(*) FROM clean))::BIGINT
"""


def mismatch_impact_by_song(spark: SparkSession, root: str) -> DataFrame:
    """Per blocked song: mismatch records, and listens rows, plays and listeners removed."""
    return cleaning.mismatch_impact(common.listens(spark, root), common.unresolved(spark, root))


MISMATCH_IMPACT_BY_SONG_SQL = f"""WITH {CLEAN_CTES}
SELECT r.song_id, r.n::BIGINT AS mismatch_records,
       coalesce(x.rows_, 0)::BIGINT AS removed_rows,
       coalesce(x.plays_, 0)::BIGINT AS removed_plays,
       coalesce(x.users_, 0)::BIGINT AS removed_listeners
FROM (SELECT song_id, count(*) AS n FROM unresolved GROUP BY song_id) r
LEFT JOIN (SELECT song_id, count(*) AS rows_, sum(plays) AS plays_, count(DISTINCT user_id) AS users_
           FROM listens GROUP BY song_id) x ON x.song_id = r.song_id
"""

# ---------------------------------------------------------------- statistics


def user_listening_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listener after cleaning: song rows and total plays."""
    return activity.user_stats(common.clean_listens(spark, root))


USER_LISTENING_STATS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM user_stats"


def song_listening_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per song after cleaning: listener rows and total plays."""
    return activity.song_stats(common.clean_listens(spark, root))


SONG_LISTENING_STATS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM song_stats"


def user_activity_share(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: rows as a fraction of the distinct songs in the cleaned listens."""
    return activity.user_activity(common.clean_listens(spark, root))


USER_ACTIVITY_SHARE_SQL = f"""WITH {CLEAN_CTES}
SELECT u.*, u.song_count::DOUBLE / n.n AS song_share
FROM user_stats u, (SELECT count(DISTINCT song_id) AS n FROM clean) n WHERE n.n > 0
"""


def song_popularity_share(spark: SparkSession, root: str) -> DataFrame:
    """Per song: listener rows as a fraction of the distinct listeners."""
    return activity.song_popularity(common.clean_listens(spark, root))


SONG_POPULARITY_SHARE_SQL = f"""WITH {CLEAN_CTES}
SELECT s.*, s.user_count::DOUBLE / n.n AS user_share
FROM song_stats s, (SELECT count(DISTINCT user_id) AS n FROM clean) n WHERE n.n > 0
"""


def distinct_listen_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners, songs, pairs, rows and plays before and after cleaning."""
    blocked = cleaning.blocked_songs(common.unresolved(spark, root))
    return activity.distinct_counts(common.listens(spark, root), blocked)


DISTINCT_LISTEN_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT 'raw' AS stage, count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT song_id)::BIGINT AS songs,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, song_id FROM listens
                              WHERE user_id IS NOT NULL AND song_id IS NOT NULL))::BIGINT AS pairs,
       count(*)::BIGINT AS row_count, sum(plays)::BIGINT AS play_count FROM listens
UNION ALL
SELECT 'clean', count(DISTINCT user_id)::BIGINT, count(DISTINCT song_id)::BIGINT,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, song_id FROM clean
                              WHERE user_id IS NOT NULL AND song_id IS NOT NULL))::BIGINT,
       count(*)::BIGINT, sum(plays)::BIGINT FROM clean
"""


def activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of listener and song activity."""
    clean = common.clean_listens(spark, root)
    users = activity.describe_measures(activity.user_stats(clean), ["song_count", "play_count"])
    songs = activity.describe_measures(activity.song_stats(clean), ["user_count", "play_count"])
    return (
        users.select(F.lit("user").alias("entity"), "*")
        .unionByName(songs.select(F.lit("song").alias("entity"), "*"))
    )


def _describe_sql(entity: str, table: str, measure: str) -> str:
    return f"""SELECT '{entity}' AS entity, '{measure}' AS measure, count({measure})::BIGINT AS n,
       avg({measure})::DOUBLE AS mean, stddev_samp({measure})::DOUBLE AS stddev,
       min({measure})::DOUBLE AS min, max({measure})::DOUBLE AS max FROM {table}"""


ACTIVITY_SUMMARY_SQL = f"""WITH {CLEAN_CTES}
{_describe_sql('user', 'user_stats', 'song_count')}
UNION ALL {_describe_sql('user', 'user_stats', 'play_count')}
UNION ALL {_describe_sql('song', 'song_stats', 'user_count')}
UNION ALL {_describe_sql('song', 'song_stats', 'play_count')}
"""


def activity_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate min, quartiles and max of listener and song activity, from one sketch per measure."""
    clean = common.clean_listens(spark, root)
    series = (("user", activity.user_stats(clean), "song_count"), ("song", activity.song_stats(clean), "user_count"))
    users, songs = (
        activity.approx_quantiles(activity.quantile_sketches(stats, [count, "play_count"])).select(F.lit(entity).alias("entity"), "*")
        for entity, stats, count in series
    )
    return users.unionByName(songs)


def activity_first_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact first quartiles of plays per listener and per song, the pruning cut-offs."""
    q_user, q_song = pruning.first_quartiles(common.clean_listens(spark, root))
    return spark.createDataFrame([(q_user, q_song)], "user_play_q1 double, song_play_q1 double")


ACTIVITY_FIRST_QUARTILES_SQL = f"""WITH {CLEAN_CTES}
SELECT (SELECT quantile_cont(play_count, 0.25) FROM user_stats)::DOUBLE AS user_play_q1,
       (SELECT quantile_cont(play_count, 0.25) FROM song_stats)::DOUBLE AS song_play_q1
"""


def user_play_histogram(spark: SparkSession, root: str, bins: int = 300) -> DataFrame:
    """Equal-width histogram of total plays per listener, empty bins included."""
    return activity.histogram(activity.user_stats(common.clean_listens(spark, root)), "play_count", bins)


def _histogram_sql(table: str, bins: int = 300) -> str:
    return f"""WITH {CLEAN_CTES},
v AS (SELECT play_count::DOUBLE AS x FROM {table} WHERE play_count IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins} AS w FROM v),
b AS (SELECT CASE WHEN r.w > 0 THEN least(floor((v.x - r.lo) / r.w) + 1, {bins}) ELSE 1 END::INT AS bin
      FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin::INT AS bin, r.lo + (g.bin - 1) * r.w AS lower, r.lo + g.bin * r.w AS upper,
       coalesce(c.n, 0)::BIGINT AS item_count
FROM range(1, {bins} + 1) g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
WHERE r.lo IS NOT NULL
"""


USER_PLAY_HISTOGRAM_SQL = _histogram_sql("user_stats")


def song_play_histogram(spark: SparkSession, root: str, bins: int = 300) -> DataFrame:
    """Equal-width histogram of total plays per song, empty bins included."""
    return activity.histogram(activity.song_stats(common.clean_listens(spark, root)), "play_count", bins)


SONG_PLAY_HISTOGRAM_SQL = _histogram_sql("song_stats")

# -------------------------------------------------------------------- top-k


def mismatch_review_list(spark: SparkSession, root: str) -> DataFrame:
    """How alike both sides of each unresolved mismatch read, and the plays that cleaning loses by it.

    The similarity of two texts is 1 less their edit distance, by the length of the longer one;
    case doesn't count.  Malformed records have none.
    """
    records = common.unresolved(spark, root)
    impact = cleaning.mismatch_impact(common.listens(spark, root), records).select("song_id", "removed_plays")

    def alike(what: str) -> Column:
        ours, theirs = F.lower(f"song_{what}"), F.lower(f"track_{what}")
        longer = F.greatest(F.length(ours), F.length(theirs))
        return F.when(longer == 0, 1.0).otherwise(1 - F.levenshtein(ours, theirs) / longer).alias(f"{what}_similarity")

    return records.join(impact, "song_id", "left").select(
        "line_no", "song_id", "track_id", alike("artist"), alike("title"), "removed_plays"
    )


def cleaned_top_songs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most played songs once blocked songs are removed, with each one's listener share."""
    stats = activity.song_popularity(common.clean_listens(spark, root)).withColumn(
        "play_count", F.coalesce(F.col("play_count"), F.lit(0)).cast("bigint")
    )
    top = activity.top_n(stats, [F.col("play_count").desc(), F.col("song_id").asc()], n)
    return top.select("rank", "song_id", "play_count", "user_count", "user_share")


CLEANED_TOP_SONGS_SQL = f"""WITH {CLEAN_CTES}
SELECT row_number() OVER (ORDER BY coalesce(play_count, 0) DESC, song_id)::INT AS rank, song_id,
       coalesce(play_count, 0)::BIGINT AS play_count, user_count,
       user_count::DOUBLE / (SELECT count(DISTINCT user_id) FROM clean) AS user_share
FROM song_stats ORDER BY rank LIMIT 10
"""


def top_users_by_plays(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten listeners with the most plays after cleaning."""
    stats = activity.user_stats(common.clean_listens(spark, root)).where(F.col("play_count").isNotNull())
    return activity.top_n(stats, [F.col("play_count").desc(), F.col("user_id").asc()], n)


TOP_USERS_BY_PLAYS_SQL = f"""WITH {CLEAN_CTES}
SELECT row_number() OVER (ORDER BY play_count DESC, user_id)::INT AS rank, user_id, song_count, play_count
FROM user_stats WHERE play_count IS NOT NULL ORDER BY rank LIMIT 10
"""


def top_songs_by_listeners(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten songs with the most listener rows after cleaning, with their listener share."""
    stats = activity.song_popularity(common.clean_listens(spark, root))
    order = [F.col("user_count").desc(), F.col("play_count").desc_nulls_last(), F.col("song_id").asc()]
    return activity.top_n(stats, order, n)


TOP_SONGS_BY_LISTENERS_SQL = f"""WITH {CLEAN_CTES}
SELECT row_number() OVER (ORDER BY user_count DESC, play_count DESC NULLS LAST, song_id)::INT AS rank,
       song_id, user_count, play_count,
       user_count::DOUBLE / (SELECT count(DISTINCT user_id) FROM clean) AS user_share
FROM song_stats ORDER BY rank LIMIT 10
"""


def _heaviest_user(clean: DataFrame) -> DataFrame:
    stats = activity.user_stats(clean).where(F.col("play_count").isNotNull())
    return stats.orderBy(F.col("play_count").desc(), F.col("user_id").asc()).limit(1).select("user_id")


def heaviest_user_history(spark: SparkSession, root: str) -> DataFrame:
    """All cleaned listens rows of the listener with the most plays."""
    clean = common.clean_listens(spark, root)
    # The key set is one row, a proven bound, so it is broadcast.
    return clean.join(F.broadcast(_heaviest_user(clean)), "user_id", "left_semi")


HEAVIEST_USER_HISTORY_SQL = f"""WITH {CLEAN_CTES},
top AS (SELECT user_id FROM user_stats WHERE play_count IS NOT NULL ORDER BY play_count DESC, user_id LIMIT 1)
SELECT c.* FROM clean c WHERE c.user_id IN (SELECT user_id FROM top)
"""


def heaviest_user_songs_described(spark: SparkSession, root: str) -> DataFrame:
    """The heaviest listener's songs with artist, location, release, title and hotness."""
    history = heaviest_user_history(spark, root)
    per_song = history.groupBy("song_id").agg(F.sum("plays").cast("bigint").alias("plays"))
    meta = _typed_meta(read_table(spark, root, "song_meta")).select(
        "song_id", "artist_name", "artist_location", "release", "title", "song_hotttnesss"
    )
    return per_song.join(meta, "song_id", "left").distinct()


HEAVIEST_USER_SONGS_DESCRIBED_SQL = f"""WITH {CLEAN_CTES},
top AS (SELECT user_id FROM user_stats WHERE play_count IS NOT NULL ORDER BY play_count DESC, user_id LIMIT 1),
h AS (SELECT song_id, sum(plays)::BIGINT AS plays FROM clean WHERE user_id IN (SELECT user_id FROM top) GROUP BY song_id),
m AS (SELECT song_id, artist_name, artist_location, release, title,
             CASE WHEN trim(song_hotttnesss) IS NULL OR trim(song_hotttnesss) = '' THEN NULL
                  WHEN lower(trim(song_hotttnesss)) = 'nan' THEN 'NaN'::DOUBLE
                  ELSE TRY_CAST(trim(song_hotttnesss) AS DOUBLE) END AS song_hotttnesss
      FROM song_meta)
SELECT DISTINCT h.song_id, h.plays, m.artist_name, m.artist_location, m.release, m.title, m.song_hotttnesss
FROM h LEFT JOIN m ON m.song_id = h.song_id
"""


def top_artists_by_plays(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten artists with the most plays in the cleaned listens.

    Artists are ranked by the totals of their songs, so that listeners are counted only for the
    artists in the list.
    """
    clean = common.clean_listens(spark, root)
    meta = read_table(spark, root, "song_meta").where(F.col("artist_id").isNotNull())
    song_artists = materialize(meta.select("song_id", "artist_id").distinct())
    songs = clean.groupBy("song_id").agg(F.sum("plays").alias("_plays"))
    per_artist = join_small(songs, song_artists, "song_id").groupBy("artist_id").agg(
        F.sum("_plays").cast("bigint").alias("play_count"), F.count(F.lit(1)).alias("songs")
    )
    order = [F.col("play_count").desc_nulls_last(), F.col("artist_id").asc()]
    top = F.broadcast(materialize(activity.top_n(per_artist, order, n)))
    listed = song_artists.join(top.select("artist_id"), "artist_id")
    users = join_small(clean, listed, "song_id").groupBy("artist_id").agg(F.count_distinct("user_id").alias("user_count"))
    names = meta.join(top.select("artist_id"), "artist_id", "left_semi").groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name")
    )
    return users.join(names, "artist_id").join(top, "artist_id").select(
        "rank", "artist_id", "artist_name", "play_count", "user_count", "songs"
    ).orderBy("rank")


TOP_ARTISTS_BY_PLAYS_SQL = f"""WITH {CLEAN_CTES},
sa AS (SELECT DISTINCT song_id, artist_id FROM song_meta WHERE artist_id IS NOT NULL),
nm AS (SELECT artist_id, min(artist_name) AS artist_name FROM song_meta WHERE artist_id IS NOT NULL GROUP BY artist_id),
pa AS (SELECT sa.artist_id, sum(c.plays)::BIGINT AS play_count, count(DISTINCT c.user_id)::BIGINT AS user_count,
              count(DISTINCT c.song_id)::BIGINT AS songs
       FROM clean c JOIN sa ON sa.song_id = c.song_id GROUP BY sa.artist_id)
SELECT row_number() OVER (ORDER BY pa.play_count DESC NULLS LAST, pa.artist_id)::INT AS rank,
       pa.artist_id, nm.artist_name, pa.play_count, pa.user_count, pa.songs
FROM pa LEFT JOIN nm ON nm.artist_id = pa.artist_id ORDER BY rank LIMIT 10
"""

# ------------------------------------------------------------------ coverage


def song_metadata_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many played songs have metadata, and how many catalogue songs are never played.

    Both sides are reduced to one row per song before a full outer join, and
    all seven counts come from one aggregate over the joined songs.
    """
    played = common.listens(spark, root).groupBy("song_id").agg(F.count(F.lit(1)).alias("_rows"))
    meta = read_table(spark, root, "song_meta").groupBy("song_id").agg(F.count(F.lit(1)).alias("_meta_rows"))
    p = played.where(F.col("song_id").isNotNull()).withColumn("_p", F.lit(True))
    m = meta.where(F.col("song_id").isNotNull()).withColumn("_m", F.lit(True))
    j = p.join(m, "song_id", "full")
    has_p, has_m = F.col("_p").isNotNull(), F.col("_m").isNotNull()
    rows_without = played.join(m.select("song_id"), "song_id", "left_anti").agg(
        F.sum("_rows").alias("rows_without_meta")
    )
    counts = j.agg(
        F.count_if(has_p).alias("played_songs"),
        F.count_if(has_p & has_m).alias("played_with_meta"),
        F.count_if(has_p & ~has_m).alias("played_without_meta"),
        F.count_if(has_m).alias("meta_songs"),
        F.count_if(has_m & ~has_p).alias("meta_never_played"),
        F.count_if(F.col("_meta_rows") > 1).alias("meta_repeated_songs"),
    )
    # Both sides are single-row aggregates; collecting them is bounded.
    c, r = counts.first(), rows_without.first()
    return spark.createDataFrame(
        [
            (
                c["played_songs"],
                c["played_with_meta"],
                c["played_without_meta"],
                int(r["rows_without_meta"] or 0),
                c["meta_songs"],
                c["meta_never_played"],
                c["meta_repeated_songs"],
            )
        ],
        "played_songs bigint, played_with_meta bigint, played_without_meta bigint, rows_without_meta bigint, "
        "meta_songs bigint, meta_never_played bigint, meta_repeated_songs bigint",
    )


SONG_METADATA_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT song_id FROM listens WHERE song_id IS NOT NULL),
m AS (SELECT DISTINCT song_id FROM song_meta WHERE song_id IS NOT NULL)
SELECT (SELECT count(*) FROM p)::BIGINT AS played_songs,
       (SELECT count(*) FROM p WHERE song_id IN (SELECT song_id FROM m))::BIGINT AS played_with_meta,
       (SELECT count(*) FROM p WHERE song_id NOT IN (SELECT song_id FROM m))::BIGINT AS played_without_meta,
       (SELECT count(*) FROM listens l WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.song_id = l.song_id))::BIGINT
         AS rows_without_meta,
       (SELECT count(*) FROM m)::BIGINT AS meta_songs,
       (SELECT count(*) FROM m WHERE song_id NOT IN (SELECT song_id FROM p))::BIGINT AS meta_never_played,
       (SELECT count(*) FROM (SELECT song_id FROM song_meta WHERE song_id IS NOT NULL
                              GROUP BY song_id HAVING count(*) > 1))::BIGINT AS meta_repeated_songs
"""


def repeated_listen_keys(spark: SparkSession, root: str) -> DataFrame:
    """(listener, song) pairs delivered on more than one raw listens row."""
    # Dealt by pair, the rows serve the distinct values and the totals without another shuffle.
    raw = common.listens(spark, root).repartition("user_id", "song_id")
    grouped = raw.groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("plays").alias("distinct_plays"),
        F.count("plays").alias("_non_null"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("play_count"),
    )
    identical = (F.col("_non_null") == 0) | (
        (F.col("distinct_plays") == 1) & (F.col("_non_null") == F.col("row_count"))
    )
    return grouped.where(F.col("row_count") > 1).select(
        "user_id", "song_id", "row_count", "distinct_plays", "play_count", identical.alias("identical")
    )


REPEATED_LISTEN_KEYS_SQL = """
SELECT user_id, song_id, count(*)::BIGINT AS row_count, count(DISTINCT plays)::BIGINT AS distinct_plays,
       coalesce(sum(plays), 0)::BIGINT AS play_count,
       (count(plays) = 0 OR (count(DISTINCT plays) = 1 AND count(plays) = count(*))) AS identical
FROM listens GROUP BY user_id, song_id HAVING count(*) > 1
"""


def typed_song_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The song summary with its numeric text columns converted."""
    return _typed_meta(read_table(spark, root, "song_meta"))


TYPED_SONG_METADATA_SQL = """
SELECT song_id, title, release, artist_id, artist_name, artist_mbid, artist_location, artist_latitude,
       artist_longitude, artist_familiarity, artist_hotttnesss,
       CASE WHEN trim(song_hotttnesss) IS NULL OR trim(song_hotttnesss) = '' THEN NULL
            WHEN lower(trim(song_hotttnesss)) = 'nan' THEN 'NaN'::DOUBLE
            ELSE TRY_CAST(trim(song_hotttnesss) AS DOUBLE) END AS song_hotttnesss,
       artist_7digitalid, release_7digitalid,
       CASE WHEN regexp_full_match(trim(track_7digitalid), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(track_7digitalid) AS INTEGER) END AS track_7digitalid,
       CASE WHEN regexp_full_match(trim(artist_playmeid), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(artist_playmeid) AS INTEGER) END AS artist_playmeid,
       idx_artist_terms, idx_similar_artists, analyzer_version, genre
FROM song_meta
"""

# ------------------------------------------------------------------- pruning


def low_activity_users(spark: SparkSession, root: str, below=None) -> DataFrame:
    """Listeners whose total plays fall below the cut-off (default: first quartile)."""
    clean = common.clean_listens(spark, root)
    stats = activity.user_stats(clean)
    if below is None:
        below = pruning.exact_quantile(stats, "play_count", 0.25)
    return pruning.low_activity(stats, below)


LOW_ACTIVITY_USERS_SQL = f"""WITH {CLEAN_CTES}
SELECT * FROM user_stats WHERE play_count < (SELECT quantile_cont(play_count, 0.25) FROM user_stats)
"""


def low_activity_songs(spark: SparkSession, root: str, below=None) -> DataFrame:
    """Songs whose total plays fall below the cut-off (default: first quartile)."""
    clean = common.clean_listens(spark, root)
    stats = activity.song_stats(clean)
    if below is None:
        below = pruning.exact_quantile(stats, "play_count", 0.25)
    return pruning.low_activity(stats, below)


LOW_ACTIVITY_SONGS_SQL = f"""WITH {CLEAN_CTES}
SELECT * FROM song_stats WHERE play_count < (SELECT quantile_cont(play_count, 0.25) FROM song_stats)
"""


def activity_pruned_listens(spark: SparkSession, root: str, min_user_plays=None, min_song_plays=None) -> DataFrame:
    """Drops rows of light listeners and rarely played songs and writes the pruned table."""
    pruned = pruning.prune_low_activity(common.clean_listens(spark, root), min_user_plays, min_song_plays)
    return write_table(pruned, table_path(spark, "activity_pruned_listens", root))


ACTIVITY_PRUNED_CTES = """
activity AS (
  SELECT c.* FROM clean c
  WHERE c.user_id NOT IN (SELECT user_id FROM user_stats
                          WHERE play_count < (SELECT quantile_cont(play_count, 0.25) FROM user_stats))
    AND c.song_id NOT IN (SELECT song_id FROM song_stats
                          WHERE play_count < (SELECT quantile_cont(play_count, 0.25) FROM song_stats))
)"""

ACTIVITY_PRUNED_LISTENS_SQL = f"WITH {CLEAN_CTES}, {ACTIVITY_PRUNED_CTES} SELECT * FROM activity"


def support_pruned_listens(spark: SparkSession, root: str, user_above: int = 34, song_above: int = 5) -> DataFrame:
    """Keeps listeners with enough rows, then songs with enough rows among them; writes the table."""
    pruned = support_pruned(spark, root, user_above, song_above)
    return write_table(pruned, table_path(spark, "support_pruned_listens", root))


def support_pruned(spark: SparkSession, root: str, user_above: int = 34, song_above: int = 5) -> DataFrame:
    """The support-pruned listens, not written (input of the recommender jobs)."""
    return pruning.limit_by_support(common.clean_listens(spark, root), user_above, song_above)


def support_core_listens(spark: SparkSession, root: str, user_above: int = 34, song_above: int = 5) -> DataFrame:
    """Prunes light listeners and rare songs until all that remain have enough rows among themselves."""
    core = pruning.support_core(common.clean_listens(spark, root), user_above, song_above)
    return write_table(core, table_path(spark, "support_core_listens", root))


SUPPORT_CTES = """
support_users AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 34),
step1 AS (SELECT * FROM clean c WHERE EXISTS (SELECT 1 FROM support_users u WHERE u.user_id = c.user_id)),
support_songs AS (SELECT song_id FROM step1 GROUP BY song_id HAVING count(*) > 5),
support AS (SELECT * FROM step1 s WHERE EXISTS (SELECT 1 FROM support_songs x WHERE x.song_id = s.song_id))"""

SUPPORT_PRUNED_LISTENS_SQL = f"WITH {CLEAN_CTES}, {SUPPORT_CTES} SELECT * FROM support"


def pruning_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, listeners and songs after cleaning and after each pruning rule."""
    raw = common.listens(spark, root)
    clean = common.clean_listens(spark, root)
    stages = [
        activity.stage_sizes(raw, "raw"),
        activity.stage_sizes(clean, "clean"),
        activity.stage_sizes(pruning.prune_low_activity(clean), "activity"),
        activity.stage_sizes(pruning.limit_by_support(clean), "support"),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out.select(
        "stage", F.col("row_count").cast("bigint"), F.col("users").cast("bigint"), F.col("songs").cast("bigint")
    )


def _sizes_sql(stage: str, table: str) -> str:
    return (
        f"SELECT '{stage}' AS stage, count(*)::BIGINT AS row_count, count(DISTINCT user_id)::BIGINT AS users, "
        f"count(DISTINCT song_id)::BIGINT AS songs FROM {table}"
    )


PRUNING_STAGE_COUNTS_SQL = f"""WITH {CLEAN_CTES}, {ACTIVITY_PRUNED_CTES}, {SUPPORT_CTES}
{_sizes_sql('raw', 'listens')}
UNION ALL {_sizes_sql('clean', 'clean')}
UNION ALL {_sizes_sql('activity', 'activity')}
UNION ALL {_sizes_sql('support', 'support')}
"""

