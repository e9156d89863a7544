"""The review fill as a job: read a tables folder, write the updated cells to an output folder.

Steps, each written once so a rerun of the job writes the same files:

1. ``cell_updates/step=generating``: every pending cell marked generating with no content
   (cells the grid lacks get new ids, derived from their key);
2. ``cell_updates/step=result``: each pending cell done with its answer as JSON, or error
   with no content;
3. ``review_cells.parquet``: the new cells snapshot, every stored row of a pending key
   rewritten with its result and missing cells inserted; finished cells and cells of
   removed columns are left as they were;
4. ``fill_result.parquet``: the per-cell result rows (the query's output).

The input folder is never written; the output folder is new for each run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.cells import CELL_KEY
from quire.operators import grid
from quire.session import build_session
from quire.sources.tables import Tables


def new_cell_id(key_cols=CELL_KEY) -> F.Column:
    """Id of a cell the fill inserts: a hash of its key, kept negative so it cannot meet the
    stored (positive) ids."""
    return -(F.abs(F.xxhash64(*[F.col(c) for c in key_cols], F.lit("cell"))) + 1)


def merge_cells(cells: DataFrame, results: DataFrame) -> DataFrame:
    """``cells`` with new results (same columns, one row per key): every stored row of a key
    takes its result; keys without rows are inserted."""
    keyed = results.select(*CELL_KEY, F.col("status").alias("_s"), F.col("content").alias("_c"), F.lit(True).alias("_hit"))
    rewritten = cells.join(keyed, CELL_KEY, "left").select(
        "cell_id", *CELL_KEY,
        F.when(F.col("_hit").isNotNull(), F.col("_c")).otherwise(F.col("content")).alias("content"),
        F.when(F.col("_hit").isNotNull(), F.col("_s")).otherwise(F.col("status")).alias("status"), "created_at")
    inserted = results.join(cells.select(*CELL_KEY).distinct(), CELL_KEY, "left_anti").select(
        "cell_id", *CELL_KEY, "content", "status", "created_at")
    return rewritten.unionByName(inserted)


def run_fill_review_grid(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    ts = F.lit(as_of).cast("timestamp")
    t = Tables(spark, data_dir)
    pending, answers = grid.fill_plan(t.reviews, t.review_cells, t.doc_catalog, t.projects, t.profiles, t.grid_replies)
    pending = pending.withColumn("cell_id", F.coalesce("current_cell_id", new_cell_id()))
    updates = os.path.join(out_dir, "cell_updates")
    pending.select("cell_id", *CELL_KEY, F.lit("generating").alias("status"), F.lit(None).cast("string").alias("content"),
                   ts.alias("created_at")).write.parquet(os.path.join(updates, "step=generating"))
    result = grid.merge_answers(pending, answers).join(pending.select(*CELL_KEY, "cell_id"), CELL_KEY)
    content = F.when(F.col("status") == "done", F.to_json(F.struct("summary", "flag", "reasoning")))
    result.select("cell_id", *CELL_KEY, "status", content.alias("content"), ts.alias("created_at")).write.parquet(
        os.path.join(updates, "step=result"))
    res = spark.read.parquet(os.path.join(updates, "step=result"))
    merge_cells(t.review_cells, res).write.parquet(os.path.join(out_dir, "review_cells.parquet"))
    out = os.path.join(out_dir, "fill_result.parquet")
    grid.merge_answers(pending, answers).drop("current_cell_id").write.parquet(out)
    return spark.read.parquet(out)


def main() -> None:
    p = argparse.ArgumentParser(description="Fill every review's pending cells from recorded model replies.")
    p.add_argument("input", help="folder with the service tables")
    p.add_argument("output", help="new folder for the updated cells and results")
    args = p.parse_args()
    spark = build_session("quire-fill")
    run_fill_review_grid(spark, args.input, args.output)


if __name__ == "__main__":
    main()
