"""Fold streamed assistant deltas into each turn's visible text.

Deltas (message_id, seq, text, n_deltas) may arrive in any order.  A grouped state per
message holds the pieces seen so far; when all ``n_deltas`` are there the turn is emitted
once and its state dropped.  Everything from the first citation tag on is hidden, even
when the tag is split across deltas, because the cut is made on the assembled text.
Turns that stop receiving deltas expire.  The time of arrival serves as event time for this: it
moves on with each new delta only, so a run over the available input still comes to its end.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quire.streaming.common import new_run_dir, read_log, run_to_log, stream_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CITATION_TAG = "<CITATIONS>"
DELTA_SCHEMA = "message_id BIGINT, seq INT, text STRING, n_deltas INT"
TURN_SCHEMA = "message_id BIGINT, visible_text STRING, has_citations BOOLEAN, n_deltas INT"
STATE_SCHEMA = "pieces STRING, n_deltas INT"


def _make_fold(expire_seconds: int):
    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pieces, total, last = ({}, None, 0)
        if state.exists:
            raw, total = state.get
            pieces = json.loads(raw)
        for pdf in batches:
            last = max(last, int(pdf["arrived_ms"].max()))
            for seq, text, n in zip(pdf["seq"], pdf["text"], pdf["n_deltas"]):
                pieces[str(int(seq))] = "" if text is None else text
                total = int(n)
        if total is not None and len(pieces) >= total:
            full = "".join(pieces[str(i)] for i in range(total))
            cut = full.find(CITATION_TAG)
            state.remove()
            yield pd.DataFrame({"message_id": [key[0]], "visible_text": [full if cut < 0 else full[:cut]],
                                "has_citations": [cut >= 0], "n_deltas": [total]})
        else:
            state.update((json.dumps(pieces), total))
            state.setTimeoutTimestamp(last + expire_seconds * 1000)

    return fold


def assemble_turns(deltas: DataFrame, expire_seconds: int = 86_400) -> DataFrame:
    """Per message, hold pieces until all have arrived, then emit the turn once.

    A turn without a new delta for ``expire_seconds`` is dropped by the next batch that comes later."""
    arrived = deltas.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", "0 seconds")
    return arrived.withColumn("arrived_ms", F.unix_millis("arrived")).groupBy("message_id").applyInPandasWithState(
        _make_fold(expire_seconds), TURN_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def run_assemble_turns(spark: SparkSession, deltas_dir: str, run_dir: str, max_files_per_trigger: int | None = None,
                       expire_seconds: int = 86_400):
    deltas = stream_path(spark, deltas_dir, DELTA_SCHEMA, max_files_per_trigger)
    q = run_to_log(assemble_turns(deltas, expire_seconds), os.path.join(run_dir, "log"), os.path.join(run_dir, "checkpoint"),
                   output_mode="append")
    q.awaitTermination()
    return q


def read_turns(spark: SparkSession, run_dir: str) -> DataFrame:
    log = read_log(spark, os.path.join(run_dir, "log"), TURN_SCHEMA)
    return log.dropDuplicates(["message_id"]).drop("batch_id")


def stream_assemble_turns(spark: SparkSession, deltas_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "turns")
    run_assemble_turns(spark, deltas_dir, run_dir)
    return read_turns(spark, run_dir)
