"""Users over a request limit within clock-aligned windows, from the request log as a stream.

The log is derived from the service tables: an upload per catalog row, a chat request per
user message, a chat creation per chat.  Each request is fanned out to the limits it counts
toward and counted per (user, limit, window) within its micro-batch.  These partial counts go to
the log and are added up when it is read or compacted, so the stream needs no state store, however
long it runs, and a request counts however late it comes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.streaming.common import new_run_dir, read_merged, run_to_log, stream_table


@dataclass(frozen=True)
class Limit:
    name: str
    kinds: tuple[str, ...]
    max_requests: int
    window_seconds: int


# Default limits: 300 requests of any kind, 30 chat requests and 60 chat creations per
# 15 minutes; 50 uploads per hour.
DEFAULT_LIMITS = (
    Limit("general", ("upload", "chat", "chat_create"), 300, 900),
    Limit("chat", ("chat",), 30, 900),
    Limit("chat_create", ("chat_create",), 60, 900),
    Limit("upload", ("upload",), 50, 3600),
)

WINDOW = ["user_id", "limit_name", "window_start", "window_end"]
COUNT_SCHEMA = "new_chat BIGINT, user_id BIGINT, limit_name STRING, window_start TIMESTAMP, window_end TIMESTAMP, requests BIGINT"


def request_log(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, ts, kind, new_chat) requests: uploads, chat messages and chat creations.  Every message
    tells of the creation of its chat, so these rows repeat; ``new_chat`` says which are the same."""
    none = F.lit(None).cast("long").alias("new_chat")
    uploads = catalog.select(F.col("owner_id").alias("user_id"), F.col("created_at").alias("ts"), F.lit("upload").alias("kind"), none)
    chats = messages.where(F.col("role") == "user").select(
        F.col("chat_user_id").alias("user_id"), F.col("created_at").alias("ts"), F.lit("chat").alias("kind"), none)
    created = messages.select(F.col("chat_user_id").alias("user_id"), F.col("chat_created_at").alias("ts"),
                              F.lit("chat_create").alias("kind"), F.col("chat_id").alias("new_chat"))
    return uploads.unionByName(chats).unionByName(created)


def add_counts(counts: DataFrame) -> DataFrame:
    """Partial counts added up; a chat's creation stays one request."""
    total = F.when(F.col("new_chat").isNull(), F.sum("requests")).otherwise(1).alias("requests")
    return counts.groupBy("new_chat", *WINDOW).agg(total)


def partial_counts(requests: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    """Requests per (user, limit, epoch-aligned tumbling window), with a row of its own for each new chat."""
    spec = F.array(*[F.struct(F.lit(l.name).alias("name"), F.array(*[F.lit(k) for k in l.kinds]).alias("kinds"),
                              F.lit(l.window_seconds).alias("secs")) for l in limits])
    r = requests.select("new_chat", "user_id", "ts",
                        F.explode(F.filter(spec, lambda s: F.array_contains(s["kinds"], F.col("kind")))).alias("l"))
    secs = F.col("l.secs").cast("long")
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / secs) * secs)
    return add_counts(r.select("new_chat", "user_id", F.col("l.name").alias("limit_name"), start.alias("window_start"),
                               (start + F.make_dt_interval(secs=secs)).alias("window_end"), F.lit(1).cast("long").alias("requests")))


def window_counts(counts: DataFrame) -> DataFrame:
    """Requests per (user, limit, window) from partial counts of any number of batches."""
    return add_counts(counts).groupBy(*WINDOW).agg(F.sum("requests").alias("requests"))


def breaches(counts: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    caps = F.create_map(*[x for l in limits for x in (F.lit(l.name), F.lit(l.max_requests))])
    return counts.where(F.col("requests") > F.element_at(caps, F.col("limit_name")))


def run_quotas(spark: SparkSession, data_dir: str, run_dir: str, limits=DEFAULT_LIMITS, max_files_per_trigger: int | None = None):
    log = request_log(*[stream_table(spark, data_dir, name, max_files_per_trigger) for name in ("doc_catalog", "chat_messages")])
    q = run_to_log(log, os.path.join(run_dir, "log"), os.path.join(run_dir, "checkpoint"), output_mode="append",
                   reduce=lambda batch: partial_counts(batch, limits), merge=add_counts)
    q.awaitTermination()
    return q


def read_quota_breaches(spark: SparkSession, run_dir: str, limits=DEFAULT_LIMITS) -> DataFrame:
    counts = read_merged(spark, os.path.join(run_dir, "log"), COUNT_SCHEMA, window_counts)
    return breaches(counts, limits).select(*WINDOW, "requests")


def stream_quota_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "quotas")
    run_quotas(spark, data_dir, run_dir)
    return read_quota_breaches(spark, run_dir)
