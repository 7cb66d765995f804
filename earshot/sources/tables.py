"""Readers for the inputs as Parquet tables and as raw delimited exports.

Every reader declares its schema, so no inference pass runs over the data and
the scan can prune columns and push filters into the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTENS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("plays", T.IntegerType()),
    ]
)

LABELS_SCHEMA = T.StructType(
    [T.StructField("track_id", T.StringType()), T.StructField("genre_name", T.StringType())]
)

LOG_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

# The ten moment features, in stored order.
MOMENT_FEATURES = [f"moment_sd_{i}" for i in range(1, 6)] + [f"moment_avg_{i}" for i in range(1, 6)]

# The sixty rhythm histogram bins, in stored order.
RHYTHM_FEATURES = [f"rh_{i:03d}" for i in range(1, 61)]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    quoted: bool = True,
    header: bool = False,
    malformed: str | None = None,
) -> DataFrame:
    """Reads delimited text files as rows of ``schema``; gzip follows the file extension.

    A carriage return at the end of a line is dropped and nothing else is trimmed.  If ``quoted``,
    fields may stand in double quotes, with inner ones doubled.  Empty fields and text that doesn't
    fit a column's type become null.  With ``header``, lines that list the column names are left out,
    wherever they stand.

    Lines with a field too few or too many fill the columns that they have.  ``malformed`` names a
    boolean column that tells them apart.
    """
    line = F.regexp_replace("value", r"\r\z", "")
    lines = spark.read.text(path, lineSep="\n").select(line.alias("line"))
    if header:
        lines = lines.where(F.lower("line") != sep.join(schema.fieldNames()).lower())
    # All fields are read as text, so that only a wrong number of them makes a record corrupt.
    fields = ", ".join(f"_{i} string" for i in range(len(schema)))
    options = {"sep": sep, "quote": '"' if quoted else "", "escape": '"', "columnNameOfCorruptRecord": "_bad"}
    # An empty line has one field, which the parser takes for a record without any.
    short = F.lit(len(schema) > 1) & (F.col("line") == "")
    parsed = lines.select(F.from_csv("line", f"{fields}, _bad string", options).alias("f"), short.alias("short"))
    columns = [F.nullif(f"f._{i}", F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)]
    if malformed:
        columns.append((F.isnotnull("f._bad") | F.col("short")).alias(malformed))
    return parsed.select(*columns)


def read_interactions(spark: SparkSession, path: str, sep: str = "\t", malformed: str | None = None) -> DataFrame:
    """Reads headerless ``user, song, plays`` parts, whose fields are never quoted.

    Gzip parts are not splittable, so each is one scan task; callers that need
    more parallelism repartition after reading.
    """
    return read_delimited(spark, path, LISTENS_SCHEMA, sep, quoted=False, malformed=malformed)


def read_labels(spark: SparkSession, path: str, malformed: str | None = None) -> DataFrame:
    """Reads a headerless two-column ``track_id, genre_name`` TSV, whose fields are never quoted."""
    return read_delimited(spark, path, LABELS_SCHEMA, "\t", quoted=False, malformed=malformed)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads a text log into ``(line_no, line)``.

    ``line_no`` is an increasing position (file, then offset order), not a dense
    count; it only has to order and identify the lines.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def read_metadata(spark: SparkSession, path: str, schema: T.StructType | None = None, malformed: str | None = None) -> DataFrame:
    """Reads the song summary CSV with a header.

    With no schema, types are inferred in one extra pass, which leaves some
    numeric columns as text; ``earshot.sources.metadata.typed_song_metadata``
    converts those.
    """
    if schema is not None:
        return read_delimited(spark, path, schema, header=True, malformed=malformed)
    return spark.read.csv(path, header=True, inferSchema=True)
