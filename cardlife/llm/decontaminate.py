"""Finding benchmark items in a corpus through a distributed positional inverted index.

Documents are indexed in segments of bounded size: for each term, the sorted positions where it
stands. A phrase is searched by taking its rarest terms' lists first, moved by their place in
the phrase, and intersecting them with the lists of its other terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.llm.tables import read_table, store
from cardlife.llm.words import ALPHANUMERIC, find_words, slices

WINDOW_WORDS = 10
#: Positions left free between documents of a segment, so that no match reaches into the next.
GAP = 64
#: How far a term may stand from its place in a proximity match.
SLACK = 3
#: Share of a window's terms that a proximity match needs.
NEAR_PERCENT = 80
#: Text bytes of one segment; a longer document has a segment of its own.
SEGMENT_BYTES = 8 << 20
#: Item text searched at once; more items are searched in several blocks.
BLOCK_BYTES = 4 << 20

INDEX = (
    "doc_ids array<bigint>, begins array<bigint>, n_words array<bigint>, "
    "terms array<bigint>, list_ends array<bigint>, positions array<int>"
)
MATCHES = (
    "doc_id bigint, n_words bigint, spans array<struct<first: int, last: int>>, "
    "items array<string>, near_items array<string>"
)


def index_documents(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index segments over the words of every document, A-Z lower-cased.

    Each row has its documents, their first positions and word counts, and all terms (hashes, in
    order) with the ends of their lists in ``positions``. Null texts have no words.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1), segment_bytes):
                words = find_words(batch.column(1)[first:last], ALPHANUMERIC)
                hashes, counts = words.hashes(lower=True).view(np.int64), words.counts()
                begins = words.bounds[:-1] + GAP * np.arange(len(counts))
                places = np.arange(len(hashes)) + np.repeat(GAP * np.arange(len(counts)), counts)
                order = np.argsort(hashes, kind="stable")
                terms, starts = np.unique(hashes[order], return_index=True)
                ends = np.append(starts[1:], len(order))[: len(terms)]
                ids = batch.column(0)[first:last].to_pylist()
                row = [ids, begins, counts, terms, ends, places[order].astype(np.int32)]
                kinds = [pa.int64()] * 5 + [pa.int32()]
                arrays = [pa.array([x], pa.list_(kind)) for x, kind in zip(row, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in INDEX.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(segments, INDEX)


def item_windows(items: list[tuple[str | None, str]], width: int = WINDOW_WORDS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct windows of the items' words, by length: term hashes (one row each) and item numbers.

    An item shorter than ``width``, but not empty, is one window of its own length. A window that
    several items have is listed for each.
    """
    words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    hashes = words.hashes(lower=True).view(np.int64)
    sizes, found = np.minimum(width, words.counts()), []
    for size in np.unique(sizes[sizes > 0]).tolist():
        owners = np.flatnonzero(sizes == size)
        counts = words.counts()[owners] - size + 1
        first = np.repeat(words.bounds[owners] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        table = np.column_stack([np.repeat(owners, counts), *(hashes[first + k] for k in range(size))])
        table = np.unique(table, axis=0)
        found.append((table[:, 1:], table[:, 0]))
    return found


class Segment:
    """One index row, ready for searches."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.terms, self.positions, self.begins = row["terms"], row["positions"], row["begins"]
        self.ends = row["list_ends"]
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.sizes = self.ends - self.starts

    def _slots(self, windows: np.ndarray) -> np.ndarray:
        """Where each term's list is; -1 for terms that the segment lacks."""
        if not len(self.terms):
            return np.full(windows.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, windows), len(self.terms) - 1)
        return np.where(self.terms[at] == windows, at, -1)

    def _list(self, slot: int) -> np.ndarray:
        return self.positions[self.starts[slot] : self.ends[slot]]

    def phrases(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each window that occurs, with its first positions."""
        slots = self._slots(windows)
        for k in np.flatnonzero((slots >= 0).all(axis=1)):
            order = np.argsort(self.sizes[slots[k]], kind="stable")
            found = self._list(slots[k, order[0]]) - order[0]
            for j in order[1:]:
                if not len(found):
                    break
                there = self._list(slots[k, j])
                at = np.minimum(np.searchsorted(there, found + j), len(there) - 1)
                found = found[there[at] == found + j]
            if len(found):
                yield int(k), found

    def near(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Windows of which ``NEAR_PERCENT`` of the terms stand within ``SLACK`` of their place.

        Places are counted from one of the rarest terms: of so many that one must be present.
        """
        width = windows.shape[1]
        most_missing = width - -(-width * NEAR_PERCENT // 100)
        slots = self._slots(windows)
        for k in np.flatnonzero((slots < 0).sum(axis=1) <= most_missing):
            sizes = np.where(slots[k] < 0, 0, self.sizes[slots[k]])
            order = np.argsort(sizes, kind="stable")
            anchors = [self._list(slots[k, j]) - j for j in order[: most_missing + 1] if slots[k, j] >= 0]
            starts = np.unique(np.concatenate(anchors))
            missing = np.zeros(len(starts), dtype=np.int64)
            for j in order:
                if slots[k, j] < 0:
                    missing += 1
                else:
                    there = self._list(slots[k, j])
                    at = np.minimum(np.searchsorted(there, starts + j - SLACK), len(there) - 1)
                    missing += np.abs(there[at] - starts - j) > SLACK
                starts, missing = starts[missing <= most_missing], missing[missing <= most_missing]
                if not len(starts):
                    break
            if len(starts):
                yield int(k), starts


def _covered(firsts: np.ndarray, width: np.ndarray) -> list[tuple[int, int]]:
    """Runs of positions covered by spans that begin at ``firsts``."""
    order = np.argsort(firsts, kind="stable")
    firsts, lasts = firsts[order], np.maximum.accumulate((firsts + width)[order])
    new = np.flatnonzero(np.concatenate([[True], firsts[1:] > lasts[:-1]]))
    return list(zip(firsts[new].tolist(), lasts[np.append(new[1:], len(lasts)) - 1].tolist(), strict=True))


def search_index(index: DataFrame, items: list[tuple[str | None, str]], proximity: bool = True) -> DataFrame:
    """Matches of one block of items in each indexed document, also in those without any.

    ``spans`` are runs of matched words (last excluded), ``items`` the ids of items with an exact
    window, ``near_items`` those with a proximity match (only if ``proximity``).
    """
    windows = item_windows(items)
    names = [name for name, _ in items]

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {n: batch.column(n)[r].values.to_numpy(zero_copy_only=False) for n in batch.schema.names}
                segment, begins = Segment(row), row["begins"]
                exact: list[tuple[np.ndarray, int, int]] = []
                near: set[tuple[int, int]] = set()
                for table, owners in windows:
                    exact += [(at, table.shape[1], int(owners[k])) for k, at in segment.phrases(table)]
                    for k, at in segment.near(table) if proximity else ():
                        # a match may begin before its document, but never ends so
                        inside = np.unique(np.searchsorted(begins, at + table.shape[1] - 1, side="right") - 1)
                        near.update((int(d), int(owners[k])) for d in inside)
                spans: dict[int, list] = {}
                hits: dict[int, set[str]] = {}
                if exact:
                    firsts = np.concatenate([at for at, _, _ in exact])
                    widths = np.concatenate([np.full(len(at), w) for at, w, _ in exact])
                    owner = np.concatenate([np.full(len(at), o) for at, _, o in exact])
                    docs = np.searchsorted(begins, firsts, side="right") - 1
                    for d, o in set(zip(docs.tolist(), owner.tolist(), strict=True)):
                        if names[o] is not None:
                            hits.setdefault(d, set()).add(names[o])
                    for a, b in _covered(firsts, widths):
                        d = int(np.searchsorted(begins, a, side="right")) - 1
                        spans.setdefault(d, []).append({"first": a - int(begins[d]), "last": b - int(begins[d])})
                close: dict[int, set[str]] = {}
                for d, o in near:
                    if names[o] is not None:
                        close.setdefault(d, set()).add(names[o])
                n = range(len(begins))
                columns = [
                    pa.array(row["doc_ids"], pa.int64(), from_pandas=True),
                    pa.array(row["n_words"], pa.int64()),
                    pa.array([spans.get(d, []) for d in n], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    pa.array([sorted(hits.get(d, ())) for d in n], pa.list_(pa.string())),
                    pa.array([sorted(close.get(d, ())) for d in n], pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "spans", "items", "near_items"])

    return index.mapInArrow(matches, MATCHES)


def find_leaks(docs: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES, proximity: bool = True) -> DataFrame:
    """Every document's matches with ``items`` (``item_id, text``): ``MATCHES`` columns and ``n_hit``.

    A document word inside any occurrence of a window is hit. Items are searched in blocks of
    about ``block_bytes``, whatever their number; matches of the blocks are merged by document.
    Null texts and items without words match nothing. An item id may repeat; its texts then count
    as one item. Words of an item without an id are hit like others; only the lists of ids lack it.
    """
    items = items.select(F.col("item_id").cast("string"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    # a segment is some 10 MB: each is a row group, so that tasks hold one at a time
    index = store(index_documents(docs), "index", group_rows=1)
    found = None
    for k in range(blocks):
        # one block is a bounded part of the items
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = search_index(index, [(r["item_id"], r["text"]) for r in rows], proximity)
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"),
    )
    # spans in order of their start; each adds what lies beyond the furthest end so far
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(total, span):
        more = F.greatest(span["last"] - F.greatest(span["first"], total["end"]), F.lit(0))
        return F.struct((total["n"] + more).alias("n"), F.greatest(total["end"], span["last"]).alias("end"))

    return merged.withColumn("n_hit", F.aggregate("spans", start, add, lambda t: t["n"].cast("long")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in each document, with hit words and a digest of the items' ids."""
    found = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
