"""Exact search for the highest inner products, from the longest vectors down.

All vectors are turned so that their first axes hold most of their lengths (the singular vectors
of the whole table). The product over the first axes, with the lengths of what is left of both
vectors, bounds the whole product (Cauchy-Schwarz). Only pairs whose bound reaches a query's
lowest find so far are scored, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlife.llm.tables import read_table, store
from cardlife.llm.vectors import best, exact_products, first_copies, integer_vectors, search_all, unpacked

FOUND = "query_id long, vec_id long, score long"
#: Shares of the axes after which pairs are tested.
STEPS = (0.25, 0.5, 0.875)
_FEW = 1 / 64
_QUERIES = 1 << 10
_ROWS = 1 << 12
#: Stands for a find that is still missing.
_LOWEST = -np.iinfo(np.int64).max


def main_axes(rows: DataFrame) -> np.ndarray:
    """The right singular vectors of all ``rows``, from the largest singular value down, as columns."""

    def add(products: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(products, np.zeros(1))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["products"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (unpacked(b.column(0)).astype(np.float64) for b in batches if b.num_rows)
        return add((m.T @ m).ravel() for m in matrices)

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(p) for b in batches for p in b.column(0).to_pylist())

    sums = rows.select("vector").mapInArrow(of_rows, "products binary")
    sums = sums.repartition(8).mapInArrow(of_sums, "products binary")  # so few matrices reach the driver
    total = sum((np.frombuffer(r.products) for r in sums.collect()), np.zeros(1))
    width = int(len(total) ** 0.5)
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


class TopProducts:
    """The ``most`` highest products of some queries with the rows offered so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, most: int):
        self.ids, self.vectors, self.axes, self.most = ids, vectors, axes, most
        self.turned = vectors @ axes
        self.scores = np.full((len(ids), most), _LOWEST)
        self.finds = np.full((len(ids), most), -1)
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.offered = 0

    def _bounding(self, turned: np.ndarray, lengths: np.ndarray, n_axes: int) -> np.ndarray:
        """Rows whose products with others made alike are bounds: first axes, length of the rest, rounding."""
        rest = np.linalg.norm(turned[:, n_axes:], axis=1)
        rounding = lengths * (turned.shape[1] + 2) ** 0.5 * 2.0**-11
        return np.column_stack([turned[:, :n_axes], rest, rounding]).astype(np.float32)

    def _reaching(self, q: np.ndarray, turned: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of the queries ``q`` and rows whose products may be high enough."""
        least = self.scores[q, -1].astype(np.float64)
        for share in STEPS:
            n = int(share * turned.shape[1])
            bounds = self._bounding(self.turned[q], self.lengths[q], n) @ self._bounding(turned, lengths, n).T
            reach = bounds >= least[:, None]
            if np.count_nonzero(reach) <= _FEW * reach.size:
                break
        i, j = np.nonzero(reach)
        return q[i], j

    def offer(self, ids: np.ndarray, tags: np.ndarray, vectors: np.ndarray) -> None:
        """Take more rows, none longer than those before."""
        lengths = np.linalg.norm(vectors, axis=1)
        turned, a = vectors @ self.axes, 0
        while a < len(ids):
            b = a + min(_ROWS, max(64, self.offered))  # few at first, until the lowest finds are known
            live = np.flatnonzero(self.lengths * lengths[a] * (1 + 2.0**-20) >= self.scores[:, -1])
            if not len(live):
                return
            for k in range(0, len(live), _QUERIES):
                i, j = self._reaching(live[k : k + _QUERIES], turned[a:b], lengths[a:b])
                self._take(i, ids[a:b][j], exact_products(self.vectors, vectors[a:b], i, j))
            self.offered += b - a
            a = b

    def _take(self, i: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        better = (scores >= self.scores[i, -1]) & (ids != self.ids[i])
        i, ids, scores = i[better], ids[better], scores[better]
        touched = np.unique(i)
        owner = np.concatenate([np.repeat(touched, self.most), i])
        ids = np.concatenate([self.finds[touched].ravel(), ids])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        top = best(owner, scores, ids, self.most)
        self.finds[touched] = ids[top].reshape(-1, self.most)
        self.scores[touched] = scores[top].reshape(-1, self.most)

    def found(self) -> list[np.ndarray]:
        filled = self.scores > _LOWEST
        return [np.repeat(self.ids, filled.sum(axis=1)), self.finds[filled], self.scores[filled]]


def top_products(vectors: DataFrame, is_query: Column, most: int, scale: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` rows of highest product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries by ``vec_id``.
    Components are taken as ``floor(scale * x)``, see ``integer_vectors`` for odd rows. Equal
    scores go by the lower ``vec_id``. A row is never found for itself. No rows give no result.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), F.lit(None).alias("tag"), F.col("embedding").alias("vector"))
    rows = store(integer_vectors(rows, scale), "vectors")
    queries = rows.withColumnRenamed("id", "vec_id").where(is_query).withColumnRenamed("vec_id", "id")
    axes = main_axes(rows)

    def begin(table: pa.Table) -> TopProducts:
        return TopProducts(table["id"].to_numpy(), unpacked(table["vector"]), axes, most)

    found = search_all(queries, store(first_copies(rows, most + 1), "first_copies"), begin, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest products of every twentieth vector with all others."""
    return top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, most=20, scale=64)
