"""Jobs over audio features, genre labels and the feature description files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import cleaning, correlation, labels
from earshot.plans import common
from earshot.plans.common import CLEAN_CTES, sql_is_nan, sql_not_nan
from earshot.sources import files, sidecars
from earshot.sources.storage import materialize, table_path, write_table
from earshot.sources.tables import MOMENT_FEATURES, RHYTHM_FEATURES, read_table

# Feature families and the tables they describe.
FAMILY_TABLES = {"moments-v1": "moment_features", "rhythm-hist-v1": "rhythm_features"}

# ------------------------------------------------------------------- inputs


def moment_features(spark: SparkSession, root: str) -> DataFrame:
    """Moment features keyed by the plain track id."""
    return labels.with_track_id(read_table(spark, root, "moment_features"))


def clean_labels(spark: SparkSession, root: str) -> DataFrame:
    """Genre labels without the tracks of unresolved mismatches."""
    blocked = cleaning.blocked_tracks(common.unresolved(spark, root))
    return cleaning.remove_blocked(read_table(spark, root, "genre_labels"), blocked, "track_id")


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """The labelled moment-feature table (not written)."""
    return labels.label_features(moment_features(spark, root), clean_labels(spark, root), MOMENT_FEATURES)


LABEL_CTES = f"""{CLEAN_CTES},
clean_labels AS (
  SELECT * FROM genre_labels g WHERE NOT EXISTS (SELECT 1 FROM unresolved u WHERE u.track_id = g.track_id)
),
feat AS (SELECT replace(track_ref, '''', '') AS track_id, {', '.join(MOMENT_FEATURES)} FROM moment_features),
labelled AS (
  SELECT DISTINCT f.track_id, {', '.join('f.' + c for c in MOMENT_FEATURES)}, l.genre_name,
         (CASE WHEN l.genre_name = 'Electronic' THEN 1 ELSE 0 END)::INT AS label
  FROM feat f JOIN clean_labels l ON l.track_id = f.track_id WHERE l.genre_name IS NOT NULL
)"""

# ------------------------------------------------------------------- labels


def clean_genre_labels(spark: SparkSession, root: str) -> DataFrame:
    """Genre labels without tracks involved in unresolved song-track mismatches."""
    return clean_labels(spark, root)


CLEAN_GENRE_LABELS_SQL = f"WITH {LABEL_CTES} SELECT * FROM clean_labels"


def genre_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Tracks per genre after cleaning, largest first (the genre bar chart)."""
    return labels.genre_distribution(clean_labels(spark, root))


GENRE_DISTRIBUTION_SQL = f"""WITH {LABEL_CTES},
c AS (SELECT genre_name, count(genre_name)::BIGINT AS track_count FROM clean_labels GROUP BY genre_name)
SELECT row_number() OVER (ORDER BY track_count DESC, genre_name ASC NULLS LAST)::INT AS rank, genre_name,
       track_count, track_count::DOUBLE / (SELECT sum(track_count) FROM c) AS share
FROM c
"""


def labelled_moment_features(spark: SparkSession, root: str) -> DataFrame:
    """Moment features joined to cleaned genre labels, with the Electronic label; written."""
    return write_table(labelled(spark, root), table_path(spark, "labelled_moment_features", root))


LABELLED_MOMENT_FEATURES_SQL = f"WITH {LABEL_CTES} SELECT * FROM labelled"


def label_feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of feature tracks and cleaned, named genre labels."""
    return labels.coverage(moment_features(spark, root), clean_labels(spark, root))


LABEL_FEATURE_COVERAGE_SQL = f"""WITH {LABEL_CTES},
f AS (SELECT DISTINCT track_id FROM feat WHERE track_id IS NOT NULL),
l AS (SELECT DISTINCT track_id FROM clean_labels WHERE genre_name IS NOT NULL AND track_id IS NOT NULL)
SELECT (SELECT count(*) FROM f)::BIGINT AS feature_tracks, (SELECT count(*) FROM l)::BIGINT AS labelled_tracks,
       (SELECT count(*) FROM f WHERE track_id IN (SELECT track_id FROM l))::BIGINT AS both,
       (SELECT count(*) FROM f WHERE track_id NOT IN (SELECT track_id FROM l))::BIGINT AS features_only,
       (SELECT count(*) FROM l WHERE track_id NOT IN (SELECT track_id FROM f))::BIGINT AS labels_only,
       (SELECT count(*) FROM (SELECT track_id FROM clean_labels WHERE genre_name IS NOT NULL
                              GROUP BY track_id HAVING count(DISTINCT genre_name) >= 2))::BIGINT
         AS multi_genre_tracks
"""


def genre_index(spark: SparkSession, root: str) -> DataFrame:
    """Class code per genre, most frequent first, for multiclass training."""
    return labels.genre_index(labelled(spark, root))


GENRE_INDEX_SQL = f"""WITH {LABEL_CTES}
SELECT genre_name, (row_number() OVER (ORDER BY count(*) DESC, genre_name) - 1)::INT AS class_code,
       count(*)::BIGINT AS rows
FROM labelled GROUP BY genre_name
"""


def genre_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of each moment feature per genre over labelled tracks."""
    return correlation.grouped_feature_summary(labelled(spark, root), "genre_name", MOMENT_FEATURES)


GENRE_FEATURE_SUMMARY_SQL = f"""WITH {LABEL_CTES}
""" + "\nUNION ALL\n".join(
    f"""SELECT genre_name, '{c}' AS feature, count(CASE WHEN {sql_not_nan(c)} THEN {c} END)::BIGINT AS n,
       avg(CASE WHEN {sql_not_nan(c)} THEN {c} END)::DOUBLE AS mean,
       stddev_samp(CASE WHEN {sql_not_nan(c)} THEN {c} END)::DOUBLE AS stddev
FROM labelled GROUP BY genre_name"""
    for c in MOMENT_FEATURES
)


def electronic_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of Electronic and other tracks among labelled rows."""
    return labels.class_balance(labelled(spark, root))


ELECTRONIC_CLASS_BALANCE_SQL = f"""WITH {LABEL_CTES}
SELECT label, count(*)::BIGINT AS rows, count(*)::DOUBLE / (SELECT count(*) FROM labelled) AS share,
       (SELECT count(*) FROM labelled)::BIGINT AS total
FROM labelled GROUP BY label
"""


def electronic_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced observation weights per Electronic class."""
    return labels.class_weights(labelled(spark, root))


ELECTRONIC_CLASS_WEIGHTS_SQL = f"""WITH {LABEL_CTES}
SELECT label, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM labelled)::DOUBLE / ((SELECT count(DISTINCT label) FROM labelled) * count(*)) AS weight
FROM labelled GROUP BY label
"""


def repeated_track_ids(spark: SparkSession, root: str) -> DataFrame:
    """Track ids on more than one row of a feature table or of the genre labels."""
    moments = labels.with_track_id(read_table(spark, root, "moment_features"))
    rhythm = labels.with_track_id(read_table(spark, root, "rhythm_features"))
    genres = read_table(spark, root, "genre_labels")
    # Each part is written first: a union would pair up partitions of equally hashed parts.
    parts = (
        labels.repeated_keys(moments, "track_id", "moment_features"),
        labels.repeated_keys(rhythm, "track_id", "rhythm_features"),
        labels.repeated_keys(genres, "track_id", "genre_labels"),
    )
    return reduce(DataFrame.unionByName, map(materialize, parts))


def _repeated_sql(source: str, select: str) -> str:
    return f"""SELECT '{source}' AS source, track_id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT t.*, count(*) AS n FROM ({select}) t GROUP BY ALL) GROUP BY track_id HAVING sum(n) > 1"""


REPEATED_TRACK_IDS_SQL = "\nUNION ALL\n".join(
    [
        _repeated_sql("moment_features", "SELECT replace(track_ref, '''', '') AS track_id, * EXCLUDE (track_ref) FROM moment_features"),
        _repeated_sql("rhythm_features", "SELECT replace(track_ref, '''', '') AS track_id, * EXCLUDE (track_ref) FROM rhythm_features"),
        _repeated_sql("genre_labels", "SELECT track_id, genre_name FROM genre_labels"),
    ]
)

# -------------------------------------------------------------- statistics


def rhythm_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid, null and NaN counts, mean, sd, min and max of each rhythm feature."""
    return correlation.feature_summary(read_table(spark, root, "rhythm_features"), RHYTHM_FEATURES)


def moment_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid, null and NaN counts, mean, sd, min and max of each moment feature."""
    return correlation.feature_summary(read_table(spark, root, "moment_features"), MOMENT_FEATURES)


MOMENT_FEATURE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, {k + 1}::INT AS position,
       count(CASE WHEN {sql_not_nan(c)} THEN {c} END)::BIGINT AS n,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE {sql_is_nan(c)})::BIGINT AS nan_count,
       avg(CASE WHEN {sql_not_nan(c)} THEN {c} END)::DOUBLE AS mean,
       stddev_samp(CASE WHEN {sql_not_nan(c)} THEN {c} END)::DOUBLE AS stddev,
       min(CASE WHEN {sql_not_nan(c)} THEN {c} END)::DOUBLE AS min,
       max(CASE WHEN {sql_not_nan(c)} THEN {c} END)::DOUBLE AS max
FROM moment_features"""
    for k, c in enumerate(MOMENT_FEATURES)
)


def _corr_sql(table: str, cols) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL AND {sql_not_nan(c)}" for c in cols)
    pairs = "\nUNION ALL\n".join(
        f"""SELECT {i + 1} AS i, {j + 1} AS j, '{a}' AS feature_i, '{b}' AS feature_j,
       CASE WHEN count(*) < 2 OR stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL
            WHEN {i} = {j} THEN 1.0
            ELSE covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END::DOUBLE AS r
FROM c"""
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    )
    return f"WITH c AS (SELECT * FROM {table} WHERE {complete})\n{pairs}"


def moment_feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of the ten moment features in long form."""
    return correlation.correlation_long(read_table(spark, root, "moment_features"), MOMENT_FEATURES)


MOMENT_FEATURE_CORRELATION_SQL = _corr_sql("moment_features", MOMENT_FEATURES)


def correlated_moment_pairs(spark: SparkSession, root: str, threshold: float = 0.8, absolute: bool = False) -> DataFrame:
    """Moment feature pairs with r above the threshold (signed unless ``absolute``)."""
    return correlation.correlated_pairs(moment_feature_correlation(spark, root), threshold, absolute)


CORRELATED_MOMENT_PAIRS_SQL = f"SELECT * FROM ({MOMENT_FEATURE_CORRELATION_SQL}) WHERE i < j AND r > 0.8"


def pruned_moment_features(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Greedy choice of moment features with no pair above the threshold."""
    matrix = correlation.correlation_matrix(read_table(spark, root, "moment_features"), MOMENT_FEATURES)
    return correlation.pruning_table(spark, MOMENT_FEATURES, matrix, threshold)


def kept_moment_features(spark: SparkSession, root: str, threshold: float = 0.8) -> list[str]:
    """Names of the moment features kept by the greedy pruning (at most ten)."""
    matrix = correlation.correlation_matrix(read_table(spark, root, "moment_features"), MOMENT_FEATURES)
    removed = set(correlation.greedy_prune(matrix, threshold))
    return [c for i, c in enumerate(MOMENT_FEATURES) if i not in removed]


def rhythm_feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of the sixty rhythm columns in long form (3,600 rows)."""
    return correlation.correlation_long(read_table(spark, root, "rhythm_features"), RHYTHM_FEATURES)


RHYTHM_FEATURE_CORRELATION_SQL = _corr_sql("rhythm_features", RHYTHM_FEATURES)


def correlated_rhythm_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Rhythm pairs above the threshold, with whether the greedy pruning removes each side."""
    matrix = correlation.correlation_matrix(read_table(spark, root, "rhythm_features"), RHYTHM_FEATURES)
    removed = set(correlation.greedy_prune(matrix, threshold))
    rows = [
        (i + 1, j + 1, RHYTHM_FEATURES[i], RHYTHM_FEATURES[j], matrix[i][j], i in removed, j in removed)
        for i in range(len(RHYTHM_FEATURES))
        for j in range(i + 1, len(RHYTHM_FEATURES))
        if matrix[i][j] is not None and matrix[i][j] > threshold
    ]
    return spark.createDataFrame(
        rows,
        "i int, j int, feature_i string, feature_j string, r double, removed_i boolean, removed_j boolean",
    )

# ------------------------------------------------------ description files


def feature_schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Ordered column catalog of every feature family, with validated Spark types."""
    return sidecars.attribute_catalog(read_table(spark, root, "attribute_sidecars"))


FEATURE_SCHEMA_CATALOG_SQL = """
WITH s AS (
  SELECT dataset, line_no::INT AS position,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS raw_name,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END AS raw_type
  FROM attribute_sidecars
), t AS (
  SELECT dataset, position, regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g') AS name,
         regexp_replace(raw_type, '^\\s+|\\s+$', '', 'g') AS type_token FROM s
), u AS (
  SELECT *, lower(name) AS column_name,
         CASE WHEN lower(type_token) IN ('real', 'numeric') THEN 'double'
              WHEN lower(type_token) = 'string' THEN 'string' END AS spark_type FROM t
)
SELECT dataset, position, name, column_name, type_token, spark_type, spark_type IS NOT NULL AS valid,
       bool_and(spark_type IS NOT NULL) OVER (PARTITION BY dataset) AS family_valid
FROM u
"""


def sidecar_type_domain(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw type fields across description files, white space and case kept."""
    return sidecars.type_domain(read_table(spark, root, "attribute_sidecars"))


SIDECAR_TYPE_DOMAIN_SQL = """
SELECT substr(line, strpos(line, ',') + 1) AS type_field, count(*)::BIGINT AS line_count,
       count(DISTINCT dataset)::BIGINT AS dataset_count
FROM attribute_sidecars WHERE strpos(line, ',') > 0 GROUP BY 1
"""


def sidecar_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first lines of every description file."""
    return sidecars.preview(read_table(spark, root, "attribute_sidecars"), n)


SIDECAR_PREVIEW_SQL = """
SELECT dataset, line_no::INT AS line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY line_no) AS rn FROM attribute_sidecars
) WHERE rn <= 5
"""


def feature_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Each feature table's columns against its family description, by position."""
    catalog = feature_schema_catalog(spark, root)
    out = None
    for family, table in FAMILY_TABLES.items():
        # At most a few thousand positions per family: one partition each.
        check = sidecars.schema_check(spark, catalog, family, read_table(spark, root, table)).coalesce(1)
        out = check if out is None else out.unionByName(check)
    return out


def source_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and records per raw source, and lines per feature description file."""
    sources = ["listens", "song_meta", "genre_labels", "moment_features", "rhythm_features"]
    parts = [
        read_table(spark, root, s).agg(F.count(F.lit(1)).alias("line_count")).select(
            F.lit(s).alias("source"), "line_count", F.col("line_count").alias("record_count")
        )
        for s in sources
    ]
    for s, prefix in (("mismatch_lines", "ERROR: "), ("accepted_lines", "< ERROR: ")):
        parts.append(
            read_table(spark, root, s).agg(
                F.count(F.lit(1)).alias("line_count"),
                F.count_if(F.col("line").startswith(prefix)).alias("record_count"),
            ).select(F.lit(s).alias("source"), "line_count", "record_count")
        )
    parts.append(
        read_table(spark, root, "attribute_sidecars")
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .select(
            F.concat(F.lit("attribute_sidecars/"), F.col("dataset")).alias("source"),
            "line_count",
            F.col("line_count").alias("record_count"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", F.col("line_count").cast("bigint"), F.col("record_count").cast("bigint"))


SOURCE_LINE_COUNTS_SQL = """
SELECT 'listens' AS source, count(*)::BIGINT AS line_count, count(*)::BIGINT AS record_count FROM listens
UNION ALL SELECT 'song_meta', count(*), count(*) FROM song_meta
UNION ALL SELECT 'genre_labels', count(*), count(*) FROM genre_labels
UNION ALL SELECT 'moment_features', count(*), count(*) FROM moment_features
UNION ALL SELECT 'rhythm_features', count(*), count(*) FROM rhythm_features
UNION ALL SELECT 'mismatch_lines', count(*), count(*) FILTER (WHERE starts_with(line, 'ERROR: ')) FROM mismatch_lines
UNION ALL SELECT 'accepted_lines', count(*), count(*) FILTER (WHERE starts_with(line, '< ERROR: ')) FROM accepted_lines
UNION ALL SELECT 'attribute_sidecars/' || dataset, count(*), count(*) FROM attribute_sidecars GROUP BY dataset
"""


def dataset_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Stored files and bytes per dataset, plus a total row."""
    names = ["listens", "song_meta", "genre_labels", "moment_features", "rhythm_features", "attribute_sidecars"]
    return files.dataset_sizes(spark, {n: f"{root.rstrip('/')}/{n}.parquet" for n in names})
