"""Feature-family description files ("sidecars"): one ``name,type`` line per column.

The catalog turns them into an ordered column list with Spark types, from
which a family's schema follows.  Type tokens are validated per family: a
family with an unknown token must not be used to read data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.sources.tables import read_delimited

# Type tokens of the description files, lower-cased, and the Spark type each means.
TYPE_TOKENS = {"real": "double", "numeric": "double", "string": "string"}

_SPARK_TYPES = {"double": T.DoubleType(), "string": T.StringType()}


def read_sidecar_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads description files into ``(dataset, line_no, line)``, one row per line.

    Each file is read whole, so line order is kept; the dataset is the file
    name without its extension.  A final empty line (trailing newline) is dropped.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1).alias("dataset"),
        F.col("value"),
    )
    lines = files.select("dataset", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("_i", "line"))
    last = F.max("_i").over(Window.partitionBy("dataset"))
    return (
        lines.withColumn("_last", last)
        .where(~((F.col("_i") == F.col("_last")) & (F.col("line") == "")))
        .select("dataset", (F.col("_i") + 1).cast("int").alias("line_no"), "line")
    )


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def attribute_catalog(sidecars: DataFrame) -> DataFrame:
    """One row per description line: position, name, type token, Spark type, validity.

    The line splits at its first comma; both parts are trimmed of surrounding
    white space (carriage returns included).  ``family_valid`` is false for
    every line of a family that has any unknown type token.
    """
    line = F.col("line")
    comma = F.instr(line, ",")
    raw_name = F.when(comma > 0, F.expr("substr(line, 1, instr(line, ',') - 1)")).otherwise(line)
    raw_type = F.when(comma > 0, F.expr("substr(line, instr(line, ',') + 1)"))
    token = _trim(raw_type)
    mapping = F.create_map(*[x for k, v in TYPE_TOKENS.items() for x in (F.lit(k), F.lit(v))])
    spark_type = F.element_at(mapping, F.lower(token))
    family = Window.partitionBy("dataset")
    return (
        sidecars.select(
            "dataset",
            F.col("line_no").cast("int").alias("position"),
            _trim(raw_name).alias("name"),
            token.alias("type_token"),
            F.when(token.isNotNull(), spark_type).alias("spark_type"),
        )
        .withColumn("column_name", F.lower("name"))
        .withColumn("valid", F.col("spark_type").isNotNull())
        .withColumn("family_valid", F.min(F.col("valid").cast("int")).over(family) == 1)
        .select("dataset", "position", "name", "column_name", "type_token", "spark_type", "valid", "family_valid")
    )


def invalid_lines(catalog: DataFrame) -> DataFrame:
    """Catalog lines with an unknown type token, naming the family and line."""
    return catalog.where(~F.col("valid")).select("dataset", "position", "name", "type_token")


def family_schema(catalog: DataFrame, dataset: str) -> T.StructType:
    """The Spark schema of one family, in position order.

    Raises ``ValueError`` naming the family and line when a type token is
    unknown.  Only the family's lines (at most a few thousand) reach the driver.
    """
    rows = catalog.where(F.col("dataset") == dataset).orderBy("position").collect()
    if not rows:
        raise ValueError(f"no description lines for feature family {dataset!r}")
    bad = [r for r in rows if not r["valid"]]
    if bad:
        r = bad[0]
        raise ValueError(
            f"feature family {dataset!r} line {r['position']}: unknown type token {r['type_token']!r}"
        )
    return T.StructType([T.StructField(r["column_name"], _SPARK_TYPES[r["spark_type"]]) for r in rows])


def read_features(
    spark: SparkSession, path: str, catalog: DataFrame, dataset: str, header: bool = False, malformed: str | None = None
) -> DataFrame:
    """Reads a family's delimited parts with the schema its description gives.

    Values that aren't numbers, such as ``?``, are null.  ``malformed`` is that of ``read_delimited``.
    """
    return read_delimited(spark, path, family_schema(catalog, dataset), header=header, malformed=malformed)


def rename_by_position(df: DataFrame, key: str = "track_id") -> DataFrame:
    """Renames features by position to ``feature_0000`` onward and the last column to ``key``."""
    names = [f"feature_{i:04d}" for i in range(len(df.columns) - 1)] + [key]
    return df.toDF(*names)


def type_domain(sidecars: DataFrame) -> DataFrame:
    """Distinct raw type fields (everything after the first comma, as stored)."""
    raw = F.expr("substr(line, instr(line, ',') + 1)")
    return (
        sidecars.where(F.instr("line", ",") > 0)
        .groupBy(raw.alias("type_field"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("dataset").alias("dataset_count"))
    )


def preview(sidecars: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every description file, as stored."""
    w = Window.partitionBy("dataset").orderBy("line_no")
    return (
        sidecars.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("dataset", F.col("line_no").cast("int"), "line")
    )


def schema_check(spark: SparkSession, catalog: DataFrame, dataset: str, table: DataFrame) -> DataFrame:
    """Compares a family's description with a table's columns, position by position.

    Only the table's schema is used (no data is read): its column names and
    types become a small DataFrame, full-outer-joined with the family's lines.
    """
    type_names = {T.DoubleType(): "double", T.StringType(): "string"}
    cols = [
        (i + 1, f.name, type_names.get(f.dataType, f.dataType.simpleString()))
        for i, f in enumerate(table.schema.fields)
    ]
    table_cols = spark.createDataFrame(cols, "position int, table_column string, table_type string")
    fam = catalog.where(F.col("dataset") == dataset).select(
        "position", F.col("column_name").alias("catalog_name"), F.col("spark_type").alias("catalog_type")
    )
    joined = fam.join(table_cols, "position", "full")
    both_names = F.col("catalog_name").isNotNull() & F.col("table_column").isNotNull()
    both_types = F.col("catalog_type").isNotNull() & F.col("table_type").isNotNull()
    return joined.select(
        F.lit(dataset).alias("dataset"),
        "position",
        "catalog_name",
        "table_column",
        "catalog_type",
        "table_type",
        (both_names & (F.lower("catalog_name") == F.lower("table_column"))).alias("name_match"),
        (both_types & (F.col("catalog_type") == F.col("table_type"))).alias("type_match"),
    )
