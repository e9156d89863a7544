"""Latest status and content of every grid cell, maintained from the feed of cell writes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.cells import CELL_KEY
from quire.streaming.common import new_run_dir, read_latest, run_to_log, stream_table

STATE_SCHEMA = ("review_id BIGINT, document_id BIGINT, column_index INT, status STRING, content STRING, "
                "cell_id BIGINT, updated_at TIMESTAMP")


def cell_state(writes: DataFrame) -> DataFrame:
    """Streaming aggregate: per cell key the write with the latest created_at, then the
    larger cell_id.  Late rows never replace newer ones and exact repeats change nothing."""
    latest = F.max(F.struct("created_at", "cell_id", "status", "content")).alias("_c")
    return writes.groupBy(*CELL_KEY).agg(latest).select(
        *CELL_KEY, F.col("_c.status").alias("status"), F.col("_c.content").alias("content"),
        F.col("_c.cell_id").alias("cell_id"), F.col("_c.created_at").alias("updated_at"))


def run_cell_state(spark: SparkSession, data_dir: str, run_dir: str, max_files_per_trigger: int | None = None):
    """Process every cell write available now; state and log live under ``run_dir`` so a
    later call with the same folder resumes where this one stopped."""
    q = run_to_log(cell_state(stream_table(spark, data_dir, "review_cells", max_files_per_trigger)),
                   os.path.join(run_dir, "log"), os.path.join(run_dir, "checkpoint"), key=CELL_KEY)
    q.awaitTermination()
    return q


def read_cell_state(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_latest(spark, os.path.join(run_dir, "log"), STATE_SCHEMA, CELL_KEY)


def stream_cell_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cell-state stream over the whole table and return the resulting table."""
    run_dir = new_run_dir(spark, "cell-state")
    run_cell_state(spark, data_dir, run_dir)
    return read_cell_state(spark, run_dir)
