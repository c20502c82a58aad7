"""Hard negatives: for an anchor and a positive, the best rows of other labels that score clearly less.

Every vector is turned at random and kept as one-bit codes: the signs of its components, with the
vector's alignment to them, then the signs of what that leaves over, and so on. The bits common to
a code and a query's binary planes give an estimate of their product; what no code covers bounds
its error (Cauchy-Schwarz). Only rows whose interval meets the wanted scores are scored, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlife.llm.tables import store
from cardlife.llm.vectors import best, exact_products, first_copies, integer_vectors, search_all, unpacked

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
CODES = 4
#: Bits in which a query's components are numbered.
PLANES = 6
_NO_LIMIT = np.iinfo(np.int64).max


def random_turn(width: int, seed: int = 1) -> np.ndarray:
    """A random orthogonal matrix, the same for one width and seed."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _ones(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int64)


class Codes:
    """One-bit codes of turned vectors; for each code the alignment, and the length that is left over."""

    def __init__(self, turned: np.ndarray):
        self.lengths = np.linalg.norm(turned, axis=1)
        self.levels, rest = [], turned
        for _ in range(CODES):
            positive, aligned = rest >= 0, np.abs(rest).mean(axis=1)
            rest = rest - np.where(positive, aligned[:, None], -aligned[:, None])
            self.levels.append((_words(positive), aligned, np.linalg.norm(rest, axis=1)))


class Planes:
    """A turned query as binary planes: a component is about ``low`` and ``step`` times its number."""

    def __init__(self, turned: np.ndarray):
        self.length, self.low = np.linalg.norm(turned), turned.min()
        self.step = (turned.max() - self.low) / (2**PLANES - 1)
        numbers = np.rint((turned - self.low) / (self.step or 1)).astype(np.int64)
        self.planes = _words(numbers >> np.arange(PLANES)[:, None] & 1)
        about = self.low + self.step * numbers
        self.sum, self.error = about.sum(), np.abs(turned - about).sum()

    def product(self, words: np.ndarray) -> np.ndarray:
        """The numbered query's products with the signs in ``words``."""
        numbered = sum(_ones(words & plane) << k for k, plane in enumerate(self.planes))
        return 2 * (self.low * _ones(words) + self.step * numbered) - self.sum

    def within(self, codes: Codes, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Those of ``places`` whose product may be from ``low`` to ``high``, for any pair of these."""
        estimate = covered = np.zeros(len(places))
        for words, aligned, left in codes.levels:
            estimate = estimate + aligned[places] * self.product(words[places])
            covered = covered + aligned[places]
            rounding = 2.0**-40 * self.length * codes.lengths[places]
            error = self.length * left[places] + self.error * covered + rounding
            meets = (estimate + error >= low[:, None]) & (estimate - error <= high[:, None])
            chosen = np.flatnonzero(meets.any(axis=0))
            places, estimate, covered = places[chosen], estimate[chosen], covered[chosen]
        return places


class Anchor:
    """One query with its score ranges, and the ``most`` best finds in each of them."""

    def __init__(self, turned: np.ndarray, ranges: list[dict], most: int):
        self.planes, self.ranges = Planes(turned), ranges
        self.low, self.high = (np.array([r[k] for r in ranges], dtype=np.int64) for k in ("low", "high"))
        self.finds = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ranges]
        self.most = most

    def take(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for k, (had_ids, had_scores) in enumerate(self.finds):
            inside = (scores >= self.low[k]) & (scores <= self.high[k])
            if not inside.any():
                continue
            all_ids, all_scores = np.concatenate([had_ids, ids[inside]]), np.concatenate([had_scores, scores[inside]])
            top = best(np.zeros(len(all_ids), np.int8), all_scores, all_ids, self.most)
            self.finds[k] = all_ids[top], all_scores[top]
            if len(top) == self.most:
                self.low[k] = all_scores[top[-1]]


class RangeSearch:
    """The best rows in each anchor's score ranges, of the anchor's own label or of all others."""

    def __init__(self, anchors: pa.Table, same_label: bool, most: int):
        self.ids, self.tags, self.vectors = anchors["id"].to_numpy(), anchors["tag"].to_numpy(), unpacked(anchors["vector"])
        self.turn, self.same_label = random_turn(self.vectors.shape[1]), same_label
        turned = self.vectors @ self.turn
        self.anchors = [Anchor(t, r, most) for t, r in zip(turned, anchors["ranges"].to_pylist(), strict=True)]

    def offer(self, ids: np.ndarray, tags: np.ndarray, vectors: np.ndarray) -> None:
        codes = Codes(vectors @ self.turn)
        of_label = {t: np.flatnonzero((tags == t) == self.same_label) for t in np.unique(self.tags)}
        for i, anchor in enumerate(self.anchors):
            places = anchor.planes.within(codes, of_label[self.tags[i]], anchor.low, anchor.high)
            places = places[ids[places] != self.ids[i]]
            if len(places):
                anchor.take(ids[places], exact_products(self.vectors, vectors, np.full(len(places), i), places))

    def found(self) -> list[np.ndarray]:
        rows = list(self._rows())
        return [np.concatenate([r[k] for r in rows] or [np.empty(0, np.int64)]) for k in range(5)]

    def _rows(self) -> Iterator[tuple[np.ndarray, ...]]:
        for anchor_id, anchor in zip(self.ids, self.anchors, strict=True):
            for r, (ids, scores) in zip(anchor.ranges, anchor.finds, strict=True):
                yield *(np.full(len(ids), x, dtype=np.int64) for x in (anchor_id, r["id"], r["score"])), ids, scores


def _best_in_ranges(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``FOUND`` and ``rank``: the ``most`` best rows in each of the anchors' ``ranges``."""
    found = search_all(anchors, rows, lambda table: RangeSearch(table, same_label, most), FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int, negatives: int, percent: tuple[int, int], scale: int
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks the anchors by
    ``vec_id``. An anchor's positives are its ``positives`` best other rows of its label. Each
    gets the ``negatives`` best rows of other labels that score from ``percent[0]`` to
    ``percent[1]`` percent of it; positives that score below 0 have none. Scores are products of
    the components taken as ``floor(scale * x)``; equal ones go by the lower ``vec_id``. Rows
    without label take no part; see ``integer_vectors`` for odd vectors.
    """
    rows = vectors.where(F.col("label").isNotNull())
    rows = rows.select(F.col("vec_id").alias("id"), F.col("label").alias("tag"), F.col("embedding").alias("vector"))
    rows = store(integer_vectors(rows, scale), "vectors")
    anchors = rows.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "id")
    rows = store(first_copies(rows, max(positives + 1, negatives)), "first_copies")

    long = lambda x: F.lit(x).cast("long")
    whole = F.struct(long(0).alias("id"), long(0).alias("score"), long(-_NO_LIMIT).alias("low"), long(_NO_LIMIT).alias("high"))
    best_positives = _best_in_ranges(anchors.withColumn("ranges", F.array(whole)), rows, True, positives)

    low = F.expr(f"({percent[0]} * score + 99) div 100").alias("low")
    high = F.expr(f"{percent[1]} * score div 100").alias("high")
    ranges = best_positives.where("score >= 0").select(
        F.col("anchor_id").alias("id"), F.struct(F.col("vec_id").alias("id"), "score", low, high).alias("range")
    )
    ranges = ranges.groupBy("id").agg(F.collect_list("range").alias("ranges"))
    found = _best_in_ranges(store(anchors.join(ranges, "id"), "anchors"), rows, False, negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
