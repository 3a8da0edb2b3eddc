"""Write-once table snapshots in the shared folder.

A job writes each output to a fresh folder and reads it back from there.
Spark's commit protocol only publishes a folder's files when the write job
commits, so a stopped run leaves nothing a reader would pick up, and a rerun
simply writes a new snapshot. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The committed rows under ``path``, or None when nothing was committed there."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).count()
        return df
    except AnalysisException:
        return None
