"""Fill review cells as model replies arrive, resuming after a stop without redoing work.

Per (review, document) replies apply in received order, each only to the columns still
open, so a column ends with the answer of the *earliest* reply that answered it, or in
error when replies came but none answered.  That rule is order-free, so the stream keeps
one small state row per cell (the earliest answer seen) and late or replayed deliveries
cannot change a finished cell.  Parsing happens inside each reply row; the only shuffles
are the reply dedup and the per-cell state.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.cells import strict_json
from quire.functions.cells import CELL_KEY, answer_fields, number_column_index
from quire.functions.text import ws_trim
from quire.operators import grid
from quire.sources.tables import Tables, is_folder, matching_paths
from quire.streaming.common import new_run_dir, read_latest, run_to_log, stream_table

RESULT_SCHEMA = ("review_id BIGINT, document_id BIGINT, column_index INT, status STRING, summary STRING, "
                 "flag STRING, reasoning STRING")


def open_columns(t: Tables) -> DataFrame:
    """Starting state: per grid document, the columns not finished (as the batch fill has it)."""
    current = grid.current_cells(t.review_cells)
    docs = grid.fill_documents(t.reviews, t.review_cells, t.doc_catalog, t.projects, t.profiles)
    pending = grid.pending_pairs(docs, grid.review_columns(t.reviews), current)
    return pending.groupBy("review_id", "document_id").agg(F.collect_set("column_index").alias("open_cols"))


def reply_answers(replies: DataFrame, open_cols: DataFrame) -> DataFrame:
    """One row per (reply, open column): the reply's answer for it (last counting line) or null."""
    r = replies.where(F.col("column_index").isNull()).dropDuplicates(["reply_id"])
    r = r.join(open_cols, ["review_id", "document_id"])  # replies outside the grid are ignored
    lines = F.transform(F.split(F.coalesce("reply_text", F.lit("")), "\n"), lambda l: ws_trim(l))
    parsed = F.transform(lines, lambda l, i: F.struct(
        i.alias("i"), F.when(l.startswith("{"), strict_json(l)).alias("v")))
    parsed = F.transform(parsed, lambda p: F.struct(p["i"].alias("i"), number_column_index(p["v"]).alias("c"), p["v"].alias("v")))
    r = r.withColumn("_lines", F.filter(parsed, lambda p: p["c"].isNotNull()))
    per_col = F.transform("open_cols", lambda c: F.struct(
        c.alias("column_index"),
        F.try_element_at(F.filter("_lines", lambda p: p["c"] == c.cast("double")), F.lit(-1)).alias("hit")))
    e = r.select("review_id", "document_id", "reply_id", "received_at", F.explode(per_col).alias("x"))
    v = F.col("x.hit.v")
    f = answer_fields(v)
    answer = F.when(F.col("x.hit").isNotNull(), F.struct(
        F.col("received_at"), F.col("reply_id"), f[0].alias("summary"), f[1].alias("flag"), f[2].alias("reasoning")))
    return e.select("review_id", "document_id", F.col("x.column_index").alias("column_index"), answer.alias("answer"))


def fill_state(answers: DataFrame) -> DataFrame:
    """Per touched cell: the earliest answer (received_at, reply_id), else error."""
    g = answers.groupBy(*CELL_KEY).agg(F.min("answer").alias("best"))
    done = F.col("best").isNotNull()
    return g.select(*CELL_KEY, F.when(done, "done").otherwise("error").alias("status"),
                    F.col("best.summary").alias("summary"), F.col("best.flag").alias("flag"),
                    F.col("best.reasoning").alias("reasoning"))


def starting_state(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """The open columns as of the first start, kept in the run folder so that micro-batches
    join a plain scan and restarts have the same starting state.

    Every attempt to write them has a folder of its own.  One that a stop cut short lacks its
    success marker and is passed over."""
    attempts = os.path.join(run_dir, "open_columns")
    finished = matching_paths(spark, os.path.join(attempts, "*", "_SUCCESS"))
    path = os.path.dirname(finished[0]) if finished else os.path.join(attempts, uuid.uuid4().hex)
    if not finished:
        open_columns(Tables(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def cells_writer(run_dir: str) -> Callable[[SparkSession, int], None]:
    """Appends a micro-batch's changes to the run's part of the cells table, as rows of that table.
    Cells are stored as written and the latest row of a key counts, so appending is enough."""

    def write(spark: SparkSession, batch_id: int) -> None:
        changed = spark.read.schema(RESULT_SCHEMA).parquet(os.path.join(run_dir, "log", f"batch_id={batch_id}"))
        content = F.when(F.col("status") == "done", F.to_json(F.struct("summary", "flag", "reasoning")))
        cell_id = -(F.abs(F.xxhash64(*CELL_KEY, F.lit(run_dir), F.lit(batch_id))) + 1)
        changed.select(cell_id.alias("cell_id"), *CELL_KEY, content.alias("content"), "status", F.current_timestamp().alias("created_at")).write.mode(
            "overwrite").parquet(os.path.join(run_dir, "review_cells", f"batch_id={batch_id}"))

    return write


def run_review_fill(spark: SparkSession, data_dir: str, run_dir: str, max_files_per_trigger: int | None = None):
    replies = stream_table(spark, data_dir, "grid_replies", max_files_per_trigger)
    q = run_to_log(fill_state(reply_answers(replies, starting_state(spark, data_dir, run_dir))), os.path.join(run_dir, "log"),
                   os.path.join(run_dir, "checkpoint"), key=CELL_KEY, also=cells_writer(run_dir))
    q.awaitTermination()
    return q


def read_review_fill(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_latest(spark, os.path.join(run_dir, "log"), RESULT_SCHEMA, CELL_KEY)


def read_cells(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """The cells table with everything the stream has written to it."""
    stored = Tables(spark, data_dir).review_cells
    written = os.path.join(run_dir, "review_cells")
    return stored.unionByName(spark.read.schema(stored.schema).parquet(written).select(*stored.columns)) if is_folder(spark, written) else stored


def stream_review_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "review-fill")
    run_review_fill(spark, data_dir, run_dir)
    return read_review_fill(spark, run_dir)
