"""Streams run over their input in several files with a stop and restart in between, and
must equal their batch twins."""

import os
import shutil
import time
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quire.functions.cells import current_cells
from quire.operators import grid
from quire.sources.tables import Tables
from quire.streaming import cell_state, common, quotas, review_fill, turns
from tests.compare import rows_of

TABLES = ["profiles", "projects", "doc_catalog", "reviews", "review_cells", "grid_replies", "chat_messages"]


def split_copy(spark, src_dir, dst_dir, name, parts, keep):
    """Copy a table as ``parts`` files; only the first ``keep`` are placed in the table folder."""
    staging = os.path.join(dst_dir, "_staging", name)
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    df.repartition(parts, F.xxhash64(*df.columns[:2])).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    target = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(target)
    for f in files[:keep]:
        shutil.copy(os.path.join(staging, f), target)
    return staging, files[keep:], target


def add_rest(staging, rest, target):
    for f in rest:
        shutil.copy(os.path.join(staging, f), target)


@pytest.fixture()
def data_copy(spark, sf01_dir, scratch_dir):
    d = os.path.join(scratch_dir, "data")
    os.makedirs(d)
    for t in TABLES:
        if t not in ("review_cells", "grid_replies"):
            shutil.copy(os.path.join(sf01_dir, f"{t}.parquet"), d)
    return d


def test_cell_state_restart(spark, sf01_dir, data_copy, scratch_dir):
    shutil.copy(os.path.join(sf01_dir, "grid_replies.parquet"), data_copy)
    staging, rest, target = split_copy(spark, sf01_dir, data_copy, "review_cells", 4, 2)
    run = os.path.join(scratch_dir, "run")
    cell_state.run_cell_state(spark, data_copy, run, max_files_per_trigger=1)
    add_rest(staging, rest, target)
    cell_state.run_cell_state(spark, data_copy, run, max_files_per_trigger=1)
    got = cell_state.read_cell_state(spark, run)
    cur = current_cells(spark.read.parquet(os.path.join(sf01_dir, "review_cells.parquet"))).select(
        "review_id", "document_id", "column_index", "status", "content", "cell_id", F.col("created_at").alias("updated_at"))
    assert rows_of(got.toPandas(), got.columns) == rows_of(cur.toPandas(), got.columns)


def brute_review_fill(spark, data_dir):
    """Replies applied one by one in received order per (review, document)."""
    t = Tables(spark, data_dir)
    open_cols = {(r.review_id, r.document_id): set(r.open_cols) for r in review_fill.open_columns(t).collect()}
    parsed = grid.reply_lines(grid.row_replies(t.grid_replies), ["reply_id", "review_id", "document_id"])
    from quire.functions.cells import answer_fields
    lines = parsed.select("reply_id", "line_no", "col_num", *answer_fields(F.col("v"))).toPandas()
    replies = grid.row_replies(t.grid_replies).select("reply_id", "review_id", "document_id", "received_at").toPandas()
    state = {}
    for r in replies.sort_values(["received_at", "reply_id"]).itertuples(index=False):
        key = (r.review_id, r.document_id)
        if key not in open_cols:
            continue
        mine = lines[lines.reply_id == r.reply_id].sort_values("line_no")
        answers = {}
        for ln in mine.itertuples(index=False):
            answers[ln.col_num] = (ln.summary, ln.flag, ln.reasoning)
        for c in open_cols[key]:
            cell = (*key, c)
            if state.get(cell, ("error",))[0] == "done":
                continue
            if float(c) in answers:
                state[cell] = ("done", *answers[float(c)])
            else:
                state[cell] = ("error", None, None, None)
    return pd.DataFrame([(*k, *v) for k, v in state.items()],
                        columns=["review_id", "document_id", "column_index", "status", "summary", "flag", "reasoning"])


def test_review_fill_restart(spark, sf01_dir, data_copy, scratch_dir):
    shutil.copy(os.path.join(sf01_dir, "review_cells.parquet"), data_copy)
    staging, rest, target = split_copy(spark, sf01_dir, data_copy, "grid_replies", 4, 2)
    # A run folder named by its file system, with a starting state that a stop cut short.
    run = "file://" + os.path.join(scratch_dir, "run")
    os.makedirs(os.path.join(scratch_dir, "run", "open_columns", "0"))
    data_copy = "file://" + data_copy
    review_fill.run_review_fill(spark, data_copy, run, max_files_per_trigger=1)
    add_rest(staging, rest, target)
    review_fill.run_review_fill(spark, data_copy, run, max_files_per_trigger=1)
    got = review_fill.read_review_fill(spark, run)
    want = brute_review_fill(spark, sf01_dir)
    assert rows_of(got.toPandas(), got.columns) == rows_of(want, got.columns)
    # The cells table has every result once, whatever the stops, and its other cells as before.
    table = review_fill.read_cells(spark, "file://" + sf01_dir, run)
    now = {tuple(r)[:4] for r in current_cells(table).select("review_id", "document_id", "column_index", "status").collect()}
    assert {tuple(r)[:4] for r in got.collect()} <= now
    assert table.count() == table.select("cell_id").distinct().count()


def test_reading_a_log_does_not_grow_with_its_batches(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    write = common.log_writer(log, ["k"], every=4)
    for n in range(11):
        write(spark.createDataFrame([(n % 3, n), (100 + n, n)], "k int, v int"), n)
    # A snapshot that a stop cut short is passed over, and a replayed batch changes nothing.
    os.makedirs(os.path.join(f"{log}-snapshots", "upto=9", "0"))
    write(spark.createDataFrame([(7 % 3, 7), (107, 7)], "k int, v int"), 7)
    snapshot, last, batches = common.log_parts(spark, log)
    assert snapshot and last == 7 and len(batches) == 3
    got = {r.k: r.v for r in common.read_latest(spark, log, "k int, v int", ["k"]).collect()}
    assert got == {0: 9, 1: 10, 2: 8} | {100 + n: n for n in range(11)}


def test_quota_breaches_across_late_files_and_a_restart(spark, sf01_dir, data_copy, scratch_dir, monkeypatch):
    monkeypatch.setattr(common.log_writer, "__defaults__", (None, 2, None))  # a snapshot after every second batch
    low = (quotas.Limit("general", ("upload", "chat", "chat_create"), 3, 900), quotas.Limit("chat", ("chat",), 1, 900),
           quotas.Limit("chat_create", ("chat_create",), 1, 900), quotas.Limit("upload", ("upload",), 2, 3600))
    data = os.path.join(scratch_dir, "requests")
    os.makedirs(data)
    moves = [split_copy(spark, sf01_dir, data, name, 5, 3) for name in ("doc_catalog", "chat_messages")]
    run = os.path.join(scratch_dir, "run")
    quotas.run_quotas(spark, data, run, low, max_files_per_trigger=1)
    for move in moves:
        add_rest(*move)
    quotas.run_quotas(spark, data, run, low, max_files_per_trigger=1)
    assert len(os.listdir(os.path.join(run, "log-snapshots"))) == 2
    assert not os.path.exists(os.path.join(run, "checkpoint", "state"))
    got = quotas.read_quota_breaches(spark, run, low).toPandas()

    # The same limits counted in plain Python.
    t = Tables(spark, sf01_dir)
    seen = [(r.owner_id, "upload", r.created_at) for r in t.doc_catalog.collect()]
    messages = t.chat_messages.collect()
    seen += [(r.chat_user_id, "chat", r.created_at) for r in messages if r.role == "user"]
    seen += [(user, "chat_create", at) for _, user, at in {(r.chat_id, r.chat_user_id, r.chat_created_at) for r in messages}]
    counts = Counter((user, limit.name, int(at.timestamp()) // limit.window_seconds * limit.window_seconds)
                     for user, kind, at in seen for limit in low if kind in limit.kinds)
    caps = {limit.name: limit.max_requests for limit in low}
    want = {k: n for k, n in counts.items() if n > caps[k[1]]}
    assert want and {(r.user_id, r.limit_name, int(r.window_start.timestamp())): r.requests for r in got.itertuples()} == want


def test_abandoned_turns_expire(spark, scratch_dir):
    # Made-up deltas for the test: turn 1 is never finished, turn 2 is finished in the second run.
    deltas, run = os.path.join(scratch_dir, "deltas"), os.path.join(scratch_dir, "run")

    def arrive(*rows):
        spark.createDataFrame(rows, turns.DELTA_SCHEMA).coalesce(1).write.mode("append").parquet(deltas)
        progress = turns.run_assemble_turns(spark, deltas, run, expire_seconds=expire).lastProgress
        return progress["stateOperators"][0]["numRowsTotal"]

    expire = 3600
    assert arrive((1, 0, "lost", 2), (2, 1, "ATIONS>[]", 2)) == 2
    assert arrive((2, 0, "Yes.<CIT", 2), (3, 0, None, 2)) == 2
    expire = 1
    assert arrive((3, 1, "late", 2), (4, 0, "open", 2), (1, 2, "lost", 4)) == 2
    time.sleep(2)
    assert arrive((5, 0, "done", 1)) == 0
    assert sorted((r.message_id, r.visible_text, r.has_citations) for r in turns.read_turns(spark, run).collect()) == [
        (2, "Yes.", True), (3, "late", False), (5, "done", False)]
