"""Vectors as exact integers, and searches that offer every row to every query in bounded cells."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and rows of one cell. They bound a task's memory and work; the result is the same for any.
CELL_QUERIES = 1 << 13
CELL_ROWS = 1 << 20
#: Integer components reach from minus this to this, so that products of 2,000 of them fit a long.
LARGEST = 1 << 26

ROWS = "id long, tag int, length double, vector binary"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``ROWS`` from ``id, tag, vector``: each component x becomes ``floor(scale * x)``.

    Rows with a null id, a null vector or a component that is null or not finite are left out.
    Of several rows with one id the one of lowest tag and vector counts. A shorter vector is one
    that ends in zeros. Components beyond ``LARGEST`` count as that.
    """
    vector = F.col("vector").cast("array<double>")
    rows = rows.select(F.col("id").cast("long").alias("id"), F.col("tag").cast("int").alias("tag"), vector.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", _finite))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = lists.value_lengths().to_numpy()
            whole = np.zeros((batch.num_rows, width))
            whole[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            whole = np.clip(np.floor(scale * whole), -LARGEST, LARGEST)
            length = np.sqrt((whole**2).sum(axis=1))
            packed = pa.array([v.tobytes() for v in whole.astype("<i4")], pa.binary())
            columns = [batch.column(0), batch.column(1), pa.array(length), packed]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "tag", "length", "vector"])

    lowest = F.min(F.struct("tag", "vector", "length")).alias("row")
    return rows.mapInArrow(convert, ROWS).groupBy("id").agg(lowest).select("id", "row.tag", "row.length", "row.vector")


def first_copies(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` without equal vectors of equal tag that ``most`` lower ids have too.

    Copies score alike and lower ids come first, so a search for fewer than ``most`` never
    returns the others.
    """
    copies = Window.partitionBy("vector", "tag").orderBy("id")
    return rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most).drop("copy")


def unpacked(vectors: pa.Array) -> np.ndarray:
    """The integer vectors of a binary column, one in each row of the matrix."""
    values = [v for v in vectors.to_pylist()]
    return np.frombuffer(b"".join(values), "<i4").reshape(len(values), -1).astype(np.int64)


class Search(Protocol):
    """What one cell does: made from its queries, offered rows from the longest on, then asked for its finds."""

    def offer(self, ids: np.ndarray, tags: np.ndarray, vectors: np.ndarray) -> None: ...

    def found(self) -> list[np.ndarray]: ...


def search_all(queries: DataFrame, rows: DataFrame, begin: Callable[[pa.Table], Search], schema: str) -> DataFrame:
    """What the searches of all cells find, each row having met each query in one of them.

    Queries and rows are dealt out by a hash of their id. A task reads its cell's queries, then
    its rows one batch after another, the longest first.
    """
    session = queries.sparkSession
    parts = max(1, math.ceil(queries.count() / CELL_QUERIES))
    slices = max(1, math.ceil(rows.count() / CELL_ROWS), math.ceil(session.sparkContext.defaultParallelism / parts))
    names = [c.split()[0] for c in schema.split(", ")]

    def dealt(df: DataFrame, own: int, other: int, is_row: bool) -> tuple[Column, Column]:
        mine, every = F.pmod(F.xxhash64("id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        df = df.withColumn("mine", mine).withColumn("every", every).withColumn("is_row", F.lit(is_row))
        cell = F.col("every") * slices + F.col("mine") if is_row else F.col("mine") * slices + F.col("every")
        return df.withColumn("cell", cell.cast("int")).drop("mine", "every")

    both = dealt(queries, parts, slices, False).unionByName(dealt(rows, slices, parts, True), allowMissingColumns=True)
    both = both.repartitionById(parts * slices, F.col("cell"))
    both = both.sortWithinPartitions("cell", "is_row", F.desc("length"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, search = None, [], None
        result = lambda: pa.RecordBatch.from_arrays([pa.array(c) for c in search.found()], names=names)
        for batch in batches:
            keys = batch.column("cell").to_numpy() * 2 + batch.column("is_row").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                part, (now, is_row) = batch.slice(a, b - a), divmod(int(keys[a]), 2)
                if now != cell:
                    if search:
                        yield result()
                    cell, waiting, search = now, [], None
                if not is_row:
                    waiting.append(part)
                elif waiting:
                    search = search or begin(pa.Table.from_batches(waiting))
                    tags = part.column("tag").fill_null(-1).to_numpy()
                    search.offer(part.column("id").to_numpy(), tags, unpacked(part.column("vector")))
        if search:
            yield result()

    return both.mapInArrow(run, schema)


def exact_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Integer products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``, pair by pair."""
    out = np.empty(len(i), dtype=np.int64)
    step = max(1, (1 << 22) // max(1, a.shape[1]))
    for k in range(0, len(i), step):
        out[k : k + step] = np.einsum("ij,ij->i", a[i[k : k + step]], b[j[k : k + step]])
    return out


def best(owner: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of each owner's ``most`` highest scores, lower ids first among equals, in order."""
    order = np.lexsort((ids, -scores, owner))
    sorted_owner = owner[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner)
    return order[rank < most]
