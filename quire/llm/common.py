"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of fixed-width keys that may be broadcast: about 64 MB in an executor.
BROADCAST_ROWS = 1_000_000
# Parquet files of facts about texts that may be broadcast; in memory they take some times more.
BROADCAST_BYTES = 8 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """64-bit key of a text, to join facts about it back.  Equal keys of different texts are
    possible; an operator must check joined facts against the text, or say that it relies on keys."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def packed(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` as two columns: ``row`` (every input column) and ``text`` (null read as
    empty).  Names of input columns can then never clash with an operator's own."""
    return docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        F.coalesce(docs[f"`{text_col}`"].cast("string"), F.lit("")).alias("text"))


def shared_dir(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``; a session without that setting (a
    local one, as in tests) is given a scratch folder first."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="quire-shared-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/quire-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def staged(df: DataFrame, broadcast_bytes: int = 0) -> DataFrame:
    """``df`` written to the shared folder and read back, so that the planner knows its true
    size.  If the files hold at most ``broadcast_bytes``, joins are asked to broadcast it;
    beyond that the planner decides.  The files go when the application ends."""
    spark = df.sparkSession
    path = shared_dir(spark)
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(jvm_path)
    out = spark.read.schema(df.schema).parquet(path)
    return F.broadcast(out) if files.getContentSummary(jvm_path).getLength() <= broadcast_bytes else out


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Ask for a broadcast of ``df`` (fixed-width rows, computed already) if it has at most
    ``rows`` rows; otherwise leave the join to the planner, which then shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def map_texts(df: DataFrame, outputs: str, start: Callable[[], Callable], text_col: str = "text",
              also: tuple[str, ...] = ()) -> DataFrame:
    """Replace column ``text_col``, and those in ``also``, by the columns of the DDL string
    ``outputs``.

    ``start()`` runs once per task and returns a function from a list of texts (and one list
    for each column in ``also``) to one tuple of outputs per text; other columns pass through
    as Arrow data."""
    added = T.StructType.fromDDL(outputs)
    kept = [c for c in df.columns if c != text_col and c not in also]
    schema = T.StructType([df.schema[c] for c in kept] + list(added))
    arrow_types = [_arrow_type(f.dataType) for f in added]
    names = kept + [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in _slices(batch, text_col):
                rows = list(work(*(part.column(c).to_pylist() for c in (text_col, *also))))
                columns = list(zip(*rows)) if rows else [()] * len(arrow_types)
                arrays = [part.column(c) for c in kept]
                arrays += [pa.array(v, t) for v, t in zip(columns, arrow_types)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(run, schema)


def flat_map_texts(df: DataFrame, outputs: str, start: Callable[[], Callable]) -> DataFrame:
    """Rows (key, outputs...) for ``df`` (key, text): ``start()`` runs once per task and returns
    a function from a text to equally long numpy arrays, one for each output column."""
    schema = T.StructType([df.schema["key"], *T.StructType.fromDDL(outputs)])
    types = [_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in _slices(batch, "text"):
                found = [work(t) for t in part.column("text").to_pylist()]
                keys = np.repeat(part.column("key").to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
                columns = [keys, *(np.concatenate(c) for c in zip(*found))] if found else [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

    return df.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, text_col: str, target: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``target`` bytes of text, so that Python holds few long
    texts at once."""
    step = max(1, int(batch.num_rows * target / max(1, batch.column(text_col).nbytes)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    simple = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
              T.StringType: pa.string(), T.BooleanType: pa.bool_(), T.BinaryType: pa.binary()}
    return simple[type(kind)]
