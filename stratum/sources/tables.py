"""Parquet tables: reading, writing, appending and materialising layers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stratum.session import work_path


def read_source(spark: SparkSession, root: str, name: str, alias: str | None = None) -> DataFrame:
    """Scan the table ``name`` (stored as ``alias`` when given) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{alias or name}.parquet")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path. Any other
    failure to read is raised, so a storage error never looks like an empty table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> str:
    """Create or replace a Parquet table. Never point ``path`` at a table the
    plan of ``df`` still reads: the old files are removed before they are read."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a Parquet table."""
    return write_table(df, path, mode="append")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back,
    cutting the lineage at a layer boundary."""
    path = work_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a named view that stores no rows."""
    df.createOrReplaceTempView(name)
    return df
