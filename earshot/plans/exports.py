"""Comparison of delivered text exports with the typed tables made from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.sources import sidecars, tables
from earshot.sources.tables import read_table

# Feature tables with the family whose description gives their columns and types.
FEATURE_FAMILIES = {"moment_features": "moments-v1", "rhythm_features": "rhythm-hist-v1"}
# Values of a table that one task should group.
VALUES_PER_TASK = 2_000_000


def match_rows(export: DataFrame, table: DataFrame) -> DataFrame:
    """Compares the rows of ``export`` with those of ``table``, each of which is used once at most.

    ``export`` has the columns of ``table`` and a boolean ``malformed``.  Null equals null and NaN
    equals NaN.  Returns one row: ``lines`` (all rows of the export), ``malformed``, ``matched``,
    ``export_only`` and ``table_only``.

    Equal rows of both sides meet in one group that holds their two counts, so a row that repeats
    a million times takes no more room than any other.  A larger table is grouped by more tasks,
    not by larger ones.
    """
    columns = [c for c in export.columns if c != "malformed"]
    ours = export.select("malformed", *columns, F.lit(1).alias("_export"), F.lit(0).alias("_table"))
    theirs = table.select(
        F.lit(False).alias("malformed"),
        *(F.col(c).cast(export.schema[c].dataType).alias(c) for c in columns),
        F.lit(0).alias("_export"),
        F.lit(1).alias("_table"),
    )
    both = ours.union(theirs)
    tasks = table.count() * len(columns) // VALUES_PER_TASK
    if tasks > int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        both = both.repartition(tasks, "malformed", *columns)
    counts = both.groupBy("malformed", *columns).agg(F.sum("_export").alias("e"), F.sum("_table").alias("t")).select("malformed", "e", "t")
    well = ~F.col("malformed")
    sums = {
        "lines": F.col("e"),
        "malformed": F.when(~well, F.col("e")),
        "matched": F.when(well, F.least("e", "t")),
        "export_only": F.when(well, F.greatest(F.col("e") - F.col("t"), F.lit(0))),
        "table_only": F.when(well, F.greatest(F.col("t") - F.col("e"), F.lit(0))),
    }
    return counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in sums.items()))


def compare_exports(spark: SparkSession, folders: dict[str, str], root: str) -> DataFrame:
    """How the delivered text files relate to the tables under ``root``, one row per source.

    ``folders`` tells where the files of ``listens``, ``genre_labels``, ``moment_features``,
    ``rhythm_features`` and ``song_meta`` lie.  Each is read with its declared schema; those of the
    features come from their description files.  Columns: ``source`` and those of ``match_rows``.
    """
    catalog = sidecars.attribute_catalog(read_table(spark, root, "attribute_sidecars"))
    metadata = read_table(spark, root, "song_meta").schema
    readers = {
        "listens": lambda path: tables.read_interactions(spark, path, malformed="malformed"),
        "genre_labels": lambda path: tables.read_labels(spark, path, malformed="malformed"),
        "song_meta": lambda path: tables.read_metadata(spark, path, metadata, malformed="malformed"),
    }
    for table, family in FEATURE_FAMILIES.items():
        readers[table] = lambda path, family=family: sidecars.read_features(spark, path, catalog, family, malformed="malformed")
    found = [
        match_rows(readers[source](path), read_table(spark, root, source)).select(F.lit(source).alias("source"), "*")
        for source, path in folders.items()
    ]
    return reduce(DataFrame.unionByName, found)
