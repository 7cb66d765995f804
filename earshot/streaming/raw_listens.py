"""Continuous loading of delivered listens lines into a typed table, with a quarantine.

Every micro-batch writes its good lines to one table and the others, with their text and what is
wrong with them, to another.  Both parts are folders named after the batch, which a batch that is
repeated after a stop replaces, so no line is lost or loaded twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.streaming.listens_stream import job_folders, table_stream

EXPORT_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), *(T.StructField(c, T.StringType()) for c in ("source", "file", "line"))]
)
_LOADED = "line_no bigint, file string, user_id string, song_id string, plays int"
_QUARANTINED = "line_no bigint, file string, line string, problem string"


def checked_lines(lines: DataFrame) -> DataFrame:
    """Tab-separated ``line`` as ``user_id``, ``song_id`` and ``plays``, with its ``problem``.

    ``problem`` is the first that applies: ``fields`` if there aren't three fields, ``id`` if an id is
    empty, ``plays`` if that field is neither empty nor a whole number of 32 bits.  A line with a
    problem has no values.  A carriage return at its end is dropped; nothing else is trimmed.
    """
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), "\t", -1)
    user, song, plays = (F.get("fields", F.lit(i)) for i in range(3))
    number = F.when(plays.rlike(r"\A[+-]?[0-9]+\z"), plays.try_cast("int"))
    problem = (
        F.when(F.coalesce(F.size("fields"), F.lit(0)) != 3, "fields")
        .when((user == "") | (song == ""), "id")
        .when((plays != "") & number.isNull(), "plays")
    )
    values = {"user_id": user, "song_id": song, "plays": number}
    found = lines.withColumn("fields", fields).withColumn("problem", problem)
    return found.withColumns({name: F.when(F.col("problem").isNull(), value) for name, value in values.items()}).drop("fields")


def load_lines(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Loads all lines that have arrived into ``<folder>/listens`` and ``<folder>/quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = checked_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        good = lines.where("problem IS NULL").select("line_no", "file", "user_id", "song_id", "plays")
        good.write.mode("overwrite").parquet(f"{folder}/listens/batch_id={batch_id}")
        bad = lines.where("problem IS NOT NULL").select("line_no", "file", "line", "problem")
        bad.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
        lines.unpersist()

    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of both tables; those in quarantine have a ``problem`` and no values."""
    good = spark.read.schema(f"{_LOADED}, batch_id bigint").parquet(f"{folder}/listens").drop("batch_id")
    bad = spark.read.schema(f"{_QUARANTINED}, batch_id bigint").parquet(f"{folder}/quarantine").drop("batch_id", "line")
    return good.unionByName(bad, allowMissingColumns=True)


def raw_listens_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Loads the delivered listens lines as a stream; resumes from saved progress."""
    folder, checkpoint = job_folders(spark, "raw_listens", root)
    lines = table_stream(spark, root, "raw_exports", EXPORT_LINES_SCHEMA).where("source = 'listens'")
    load_lines(lines.select("line_no", "file", "line"), folder, checkpoint)
    return loaded_lines(spark, folder)


RAW_LISTENS_SQL = """
WITH fields AS (
  SELECT line_no, file, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
  FROM raw_exports WHERE source = 'listens'
),
checked AS (
  SELECT *, CASE WHEN len(f) <> 3 THEN 'fields' WHEN f[1] = '' OR f[2] = '' THEN 'id'
                 WHEN f[3] <> '' AND (NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL)
                 THEN 'plays' END AS problem
  FROM fields
)
SELECT line_no, file, CASE WHEN problem IS NULL THEN f[1] END AS user_id, CASE WHEN problem IS NULL THEN f[2] END AS song_id,
       CASE WHEN problem IS NULL THEN TRY_CAST(nullif(f[3], '') AS INTEGER) END AS plays, problem
FROM checked
"""
