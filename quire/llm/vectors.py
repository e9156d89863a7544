"""Rows of vectors, and searches that stream queries past blocks of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import _arrow_type

QUERIES_AT_ONCE = 256


def usable(df: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``others`` of the rows that hold an id, all of ``others``
    and a vector of finite numbers.  Of rows with the same id, the least takes part."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = df.where(whole & (F.size(vector_col) > 0) & df[id_col].isNotNull())
    for name in others:
        rows = rows.where(F.col(name).isNotNull())
    value = F.struct(*others, F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.min(value).alias("v")).select("id", "v.*")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as a matrix; lists shorter than ``width`` end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def search_blocks(rows: DataFrame, queries: DataFrame, outputs: str, build: Callable, partitions: int) -> DataFrame:
    """Rows of the DDL string ``outputs`` from meeting ``queries`` with ``rows`` of equal ``block``.

    ``build`` gets all rows of a block as an Arrow table and returns a function from a batch of
    queries to output columns.  Rows and queries come in one stream sorted by block, rows first:
    a task holds the rows of one block, whose size the caller bounds, and a batch of queries,
    whose number has no bound."""
    both = (rows.withColumn("is_query", F.lit(0)).unionByName(queries.withColumn("is_query", F.lit(1)), allowMissingColumns=True)
            .repartition(partitions, "block").sortWithinPartitions("block", "is_query"))
    names = [f.name for f in _fields(outputs)]
    kinds = [_arrow_type(f.dataType) for f in _fields(outputs)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, search = None, [], None
        for batch in batches:
            places = [batch.column(c).to_numpy() for c in ("block", "is_query")]
            cuts = np.flatnonzero(np.any([np.diff(p) != 0 for p in places], axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if places[0][start] != block:
                    block, held, search = places[0][start], [], None
                if not places[1][start]:
                    held.append(batch.slice(start, end - start))
                elif held:
                    search = search or build(pa.Table.from_batches(held).combine_chunks())
                    for first in range(start, end, QUERIES_AT_ONCE):
                        found = search(batch.slice(first, min(QUERIES_AT_ONCE, end - first)))
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], names)

    return both.mapInArrow(run, outputs)


def _fields(ddl: str) -> list:
    from pyspark.sql.types import StructType
    return list(StructType.fromDDL(ddl))


def best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows of highest ``score`` for ``keys``, ties to the smaller ``id``, with their
    ``rank`` from 1.  Every task first reduces its own rows to ``k``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def width_of(points: DataFrame) -> tuple[int, int]:
    """(number of rows, longest vector)."""
    rows, width = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    return rows, width or 0


def scaled_floor(vector: Column, scale: float) -> Column:
    """Every component times ``scale``, rounded down; inner products of such vectors are exact
    integers up to 2 ** 53."""
    return F.transform(vector, lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
