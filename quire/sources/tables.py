"""Typed table scans and snapshot writes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.schemas import DRAFT_SCHEMAS, TABLE_SCHEMAS, WORKFLOW_SCHEMAS
from quire.session import allow_repeated_keys


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob, in order, on whichever file system the pattern names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where)
    return sorted(f.getPath().toString() for f in found or [])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on whichever file system it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference, column pruning intact)."""
    schema = (TABLE_SCHEMAS | WORKFLOW_SCHEMAS | DRAFT_SCHEMAS).get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``t = Tables(spark, d); t.reviews``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        allow_repeated_keys(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def write_table(df: DataFrame, out_dir: str, name: str, mode: str = "errorifexists") -> str:
    """Write one table as a Parquet folder in a snapshot directory and return its path.

    Snapshots are new directories: a job never overwrites the folder it reads from.
    """
    path = table_path(out_dir, name)
    df.write.mode(mode).parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    return {name: write_table(df, out_dir, name, mode) for name, df in tables.items()}
