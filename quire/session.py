"""Session settings and lineage helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on: UTC timestamps, adaptive execution (runtime
# coalescing, skew splitting and size-checked broadcast joins), Arrow for Python steps, and
# stream state outside the heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects written by models repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def build_session(app_name: str = "quire", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.  A local session
    without one, as in tests, is given a scratch folder."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="quire-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", d)
    if d and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that iterative plans stay short
    and lost executors do not replay the whole history.  A cluster without that folder gets
    the plan as it is (lineage then replays from the sources)."""
    return df.checkpoint(eager=True) if checkpoint_dir(df.sparkSession) else df
