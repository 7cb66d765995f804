"""Where jobs keep checkpoints and the tables they write.

On a cluster the shared folder is named by ``spark.checkpoint.dir``; jobs read it
from the session.  Only a local session that names none uses a folder under its SQL
warehouse; on a cluster that is an error, as executors may not share that folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_TABLES = "earshot-tables"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current.rstrip("/").rsplit("/", 1)[0]
        else:
            if not spark.sparkContext.master.split("[")[0] == "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/earshot-work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` usable, honouring the session's setting."""
    work_root(spark)


def table_path(spark: SparkSession, name: str, root: str) -> str:
    """Path of the table that a job writes for the inputs under ``root``, in the shared folder."""
    source = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{_TABLES}/{source}/{name}"


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Writes ``df`` as Parquet, replacing earlier output, and reads it back.

    Overwrite makes the step idempotent: a rerun after a stop yields the same
    table.  Reading back cuts the lineage, so later steps start from the
    written files rather than recomputing the job.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def temporary_folder(spark: SparkSession) -> str:
    """A new path under the shared folder; what is written there goes when the application ends."""
    path = f"{work_root(spark)}/earshot-materialized/{uuid.uuid4().hex}"
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into a new table under the shared folder and reads it back.

    The result has no lineage to recompute after an executor loss, holds no
    cache memory, and carries file-size statistics for join planning.  Each
    call writes a new folder, so concurrent jobs never share one; it is deleted
    when the application ends.
    """
    path = temporary_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
