"""Stream sources, change-log sinks and run helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.schemas import TABLE_SCHEMAS
from quire.sources.tables import is_folder, matching_paths, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    A table stored as a folder streams every file that lands in it; a table stored as one
    file is read through a one-file glob.
    """
    path = table_path(data_dir, name)
    return stream_path(spark, path, TABLE_SCHEMAS[name], max_files_per_trigger)


def stream_path(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_folder(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and logs: ``spark.checkpoint.dir``, else the
    session's streaming checkpoint location; in local mode only, a fresh scratch folder."""
    for key in ("spark.checkpoint.dir", "spark.sql.streaming.checkpointLocation"):
        d = spark.conf.get(key, None)
        if d:
            return d
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="quire-streams-")
    raise ValueError("set spark.checkpoint.dir to a shared folder for stream checkpoints")


def new_run_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


# Batches after which the state so far is gathered into a snapshot.
SNAPSHOT_EVERY = 20


# Turns logged rows, with their batch_id, into the state that they amount to.
Merge = Callable[[DataFrame], DataFrame]


def log_writer(log_dir: str, key: list[str] | None = None, every: int = SNAPSHOT_EVERY, merge: Merge | None = None):
    """foreachBatch function appending each micro-batch to ``log_dir/batch_id=N`` (replaced
    whole on replay, so each batch lands exactly once).

    With ``key`` (the latest row of every key) or ``merge``, the state so far is written to a snapshot
    after every so many batches, so that :func:`read_latest` and :func:`read_merged` never read more
    than that and the batches since."""
    if key and not merge:
        merge = partial(latest_by_batch, key=key)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))
        if merge and (batch_id + 1) % every == 0:
            # A folder of its own for each attempt; one that a stop cut short has no success marker.
            path = os.path.join(f"{log_dir}-snapshots", f"upto={batch_id}", uuid.uuid4().hex)
            read_merged(batch.sparkSession, log_dir, batch.schema, merge).write.parquet(path)

    return write


def run_to_log(df: DataFrame, log_dir: str, checkpoint: str, output_mode: str = "update",
               available_now: bool = True, key: list[str] | None = None, also: Callable[[SparkSession, int], None] | None = None,
               reduce: Callable[[DataFrame], DataFrame] | None = None, merge: Merge | None = None) -> StreamingQuery:
    """Start a stream that logs every micro-batch, shortened by ``reduce`` if given; ``also`` runs
    after a batch is in the log.  ``key`` and ``merge``: see :func:`log_writer`."""
    log = log_writer(log_dir, key, merge=merge)

    def write(batch: DataFrame, batch_id: int) -> None:
        log(reduce(batch) if reduce else batch, batch_id)
        if also:
            also(batch.sparkSession, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _number(path: str, name: str) -> int:
    return int(re.search(rf"{name}=(\d+)", path)[1])


def log_parts(spark: SparkSession, log_dir: str) -> tuple[str | None, int, list[str]]:
    """The newest finished snapshot of a log, the last batch in it, and the batches since."""
    done = [os.path.dirname(p) for p in matching_paths(spark, os.path.join(f"{log_dir}-snapshots", "upto=*", "*", "_SUCCESS"))]
    snapshot = max(done, key=lambda p: _number(p, "upto"), default=None)
    last = _number(snapshot, "upto") if snapshot else -1
    batches = [p for p in matching_paths(spark, os.path.join(log_dir, "batch_id=*")) if _number(p, "batch_id") > last]
    return snapshot, last, batches


def read_latest(spark: SparkSession, log_dir: str, schema, key: list[str]) -> DataFrame:
    """The last written row of every key, from the newest snapshot and the batches since."""
    return read_merged(spark, log_dir, schema, partial(latest_by_batch, key=key))


def read_merged(spark: SparkSession, log_dir: str, schema, merge: Merge) -> DataFrame:
    """What the newest snapshot and the batches since amount to."""
    snapshot, last, batches = log_parts(spark, log_dir)
    log = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    if snapshot:
        log = log.unionByName(spark.read.schema(schema).parquet(snapshot).withColumn("batch_id", F.lit(last)))
    if batches:
        rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*batches)
        log = log.unionByName(rows.withColumn("batch_id", F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("int")))
    return merge(log)


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """All logged rows with their batch_id (an empty frame before the first batch)."""
    if not is_folder(spark, log_dir):
        return spark.createDataFrame([], schema + ", batch_id BIGINT")
    return spark.read.schema(schema + ", batch_id BIGINT").parquet(log_dir)


def latest_by_batch(log: DataFrame, key: list[str]) -> DataFrame:
    """The last written row of every key (rows of an update-mode log carry the full state)."""
    cols = [c for c in log.columns if c not in key and c != "batch_id"]
    last = F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")
    return log.groupBy(*key).agg(last).select(*key, "_r.*")
