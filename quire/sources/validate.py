"""Typed scan of the twelve service tables into a snapshot, with rule violations as rows.

Rules: closed vocabularies ('enum'), repeated first-column keys ('duplicate') and dangling
references ('orphan').  Violations are grouped per (table, column, rule, offending row key)
with a row count; no input row is dropped from the snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.schemas import CELL_STATUSES, DOCUMENT_STATUSES, MESSAGE_ROLES, RUN_KINDS, TABLE_SCHEMAS, VERSION_SOURCES
from quire.sources.tables import read_table, write_table

ENUM_RULES = [
    ("doc_catalog", "status", DOCUMENT_STATUSES),
    ("doc_versions", "source", VERSION_SOURCES),
    ("review_cells", "status", CELL_STATUSES),
    ("doc_runs", "kind", RUN_KINDS),
    ("chat_messages", "role", MESSAGE_ROLES),
]

# (child table, child column, parent table, parent key)
REFERENCES = [
    ("projects", "owner_id", "profiles", "user_id"),
    ("doc_catalog", "owner_id", "profiles", "user_id"),
    ("doc_catalog", "project_id", "projects", "project_id"),
    ("folders", "project_id", "projects", "project_id"),
    ("doc_catalog", "folder_id", "folders", "folder_id"),
    ("folders", "parent_folder_id", "folders", "folder_id"),
    ("doc_versions", "document_id", "doc_catalog", "document_id"),
    ("review_cells", "document_id", "doc_catalog", "document_id"),
    ("doc_catalog", "current_version_id", "doc_versions", "version_id"),
    ("review_cells", "review_id", "reviews", "review_id"),
]

UNKEYED = ("page_texts", "doc_runs")


def first_column(df: DataFrame) -> str:
    return df.columns[0]


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, column, allowed in ENUM_RULES:
        df = tables[table]
        key = first_column(df)
        bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        parts.append(bad.groupBy(F.col(key).cast("string").alias("key_value"), F.col(column).alias("bad_value"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("enum").alias("rule"),
                             "key_value", "bad_value", "n"))
    for table, df in tables.items():
        if table in UNKEYED:
            continue
        key = first_column(df)
        dup = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("duplicate").alias("rule"),
                                "key_value", F.col("key_value").alias("bad_value"), "n"))
    for child, column, parent, pkey in REFERENCES:
        c = tables[child]
        key = first_column(c)
        keys = tables[parent].select(F.col(pkey).alias("_ref")).distinct()
        dangling = c.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_ref"), "left_anti")
        parts.append(dangling.groupBy(F.col(key).cast("string").alias("key_value"), F.col(column).cast("string").alias("bad_value"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.lit("orphan").alias("rule"),
                             "key_value", "bad_value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in TABLE_SCHEMAS}


def load_validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return violations(load_tables(spark, data_dir))


def run_load_validate(spark: SparkSession, data_dir: str, snapshot_dir: str) -> DataFrame:
    """Write a typed snapshot of every table and the violations next to it; return them."""
    tables = load_tables(spark, data_dir)
    for name, df in tables.items():
        write_table(df, snapshot_dir, name)
    snap = load_tables(spark, snapshot_dir)
    path = os.path.join(snapshot_dir, "_violations.parquet")
    violations(snap).write.parquet(path)
    return spark.read.parquet(path)
