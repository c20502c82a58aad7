"""Substring dedup: passages that an earlier document has too are removed, wherever they begin and end.

Lines are compared by their words alone, long ones in units. A line is cut before words whose
hashes are the lowest around, so that every copy of a passage is cut at the same words. Repeated
units in a row are then extended word by word along the kept copy, and go if they are long
enough, so that headings and stock phrases stay.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlife.llm.tables import read_table, store
from cardlife.llm.words import NOT_BLANK, find_words, mix, running_hashes, slices

PASSAGE_WORDS = 50
#: A line is cut before a word whose hash is lower than those of so many words on either side.
LOWEST_AMONG = 4
LONGEST_UNIT = 64

UNITS = (
    "doc_id bigint, unit int, start int, end int, n_words int, words_before int, words_after int, d1 bigint, d2 bigint"
)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _unit_starts(hashes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Which words begin a unit, for words in order with the number of their line."""
    place, n = np.arange(len(hashes)), LOWEST_AMONG
    begins = np.diff(line, prepend=-1) != 0
    lowest = np.zeros(len(hashes), dtype=bool)
    lowest[n:-n] = line[: -2 * n] == line[2 * n :]
    for k in range(1, n + 1):
        lowest[k:] &= hashes[k:] < hashes[:-k]
        lowest[:-k] &= hashes[:-k] <= hashes[k:]
    begins |= lowest
    return begins | ((place - np.maximum.accumulate(np.where(begins, place, 0))) % LONGEST_UNIT == 0)


def _units(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text of each unit, and the other columns of ``UNITS``."""
    words = find_words(texts, NOT_BLANK)
    hashes = words.hashes(lower=True)
    line = np.searchsorted(np.flatnonzero(words.buffer == ord("\n")), words.starts)
    first = np.flatnonzero(_unit_starts(hashes, line))
    stop = np.append(first[1:], len(hashes))[: len(first)]
    text = np.searchsorted(words.offsets, words.starts[first], side="right") - 1
    size = stop - first
    same = text[1:] == text[:-1]
    before, after = np.zeros_like(size), np.zeros_like(size)
    # near its ends, cuts in a passage depend on what surrounds it
    before[1:], after[:-1] = (size[:-1] + LOWEST_AMONG) * same, (size[1:] + LOWEST_AMONG) * same
    digests = [mix(running_hashes(h, first, stop) + size.astype(np.uint64)) for h in (hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
    characters = np.concatenate([[0], np.cumsum((words.buffer & 0xC0) != 0x80, dtype=np.int64)])
    begin = characters[words.offsets[text]]
    starts, ends = characters[words.starts[first]] - begin, characters[words.ends[stop - 1]] - begin
    counts = [np.arange(len(text)) - np.searchsorted(text, text), starts, ends, size, before, after]
    return text, [*(c.astype(np.int32) for c in counts), *(d.view(np.int64) for d in digests)]


def unit_digests(docs: DataFrame) -> DataFrame:
    """A 128-bit digest of each unit, its place in characters, and how many words beside it may belong to a passage."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                text, columns = _units(batch.column(1)[first:last])
                ids = batch.column(0)[first:last].take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=[c.split()[0] for c in UNITS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, UNITS)


def repeated_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """Repeated units in a row that ``least_words`` repeated words may surround.

    Columns: ``doc_id, start, end``, how many words beside them may belong to it, and where the kept copy
    of the first begins and that of the last ends.
    """
    units = store(unit_digests(docs), "units")
    digest, place = ["d1", "d2"], F.struct("doc_id", "unit", "start", "end")
    firsts = units.groupBy(*digest).agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("kept")).where("copies > 1")
    # both sides of the join are plain tables, so that a very common unit can be split over tasks
    later = units.join(store(firsts.drop("copies"), "kept_units"), digest)
    later = later.where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("unit") != F.col("kept.unit")))
    run = F.col("unit") - F.row_number().over(Window.partitionBy("doc_id").orderBy("unit"))
    runs = later.withColumn("run", run).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_words").alias("n_words"),
        F.min_by("words_before", "unit").alias("words_before"),
        F.max_by("words_after", "unit").alias("words_after"),
        F.min_by("kept", "unit").alias("head"),
        F.max_by("kept", "unit").alias("tail"),
    )
    return runs.where(F.col("n_words") + F.col("words_before") + F.col("words_after") >= least_words)


def _word_spans(text: str) -> np.ndarray:
    return np.fromiter(chain.from_iterable(m.span() for m in _WORD.finditer(text)), np.int64).reshape(-1, 2)


def _read_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text before or behind each wanted place, as many words as it asks for."""
    for batch in batches:
        rows = []
        for doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            spans = _word_spans(text)
            for w in wanted:
                i, n = int(np.searchsorted(spans[:, 0], w["at"])), w["words"]
                near = spans[max(0, i - n) : i] if w["before"] else spans[i : i + n]
                rows.append((doc_id, w["at"], w["before"], text[near[0, 0] : near[-1, 1]] if len(near) else ""))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.int64(), pa.int32(), pa.bool_(), pa.string()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=["kept_id", "at", "before", "around"])


def _with_kept_text(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """``runs`` with the text that stands before and behind their kept copies."""
    sides = {True: ("head.doc_id", "head.start", "words_before"), False: ("tail.doc_id", "tail.end", "words_after")}
    places = None
    for before, names in sides.items():
        side = runs.select(*(F.col(c).alias(n) for c, n in zip(names, ("doc_id", "at", "words"), strict=True)), F.lit(before).alias("before"))
        places = side if places is None else places.union(side)
    places = places.where("words > 0").groupBy("doc_id", "at", "before").agg(F.max("words").alias("words"))
    places = places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "before", "words")).alias("places"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    around = texts.join(places, "doc_id").mapInArrow(_read_around, "kept_id bigint, at int, before boolean, around string")
    around = store(around, "around")
    for before, (doc_id, at, _) in sides.items():
        name = "text_before" if before else "text_after"
        side = around.where(F.col("before") == before).select("kept_id", "at", F.col("around").alias(name))
        runs = runs.join(side, (F.col(doc_id) == F.col("kept_id")) & (F.col(at) == F.col("at")), "left").drop("kept_id", "at")
    return runs


def _equal_words(text: str, spans: np.ndarray, kept: list[str]) -> int:
    """How many words at ``spans`` equal those of ``kept``, up to the first that differs."""
    n = 0
    for (a, b), word in zip(spans.tolist(), kept, strict=False):
        if text[a:b].translate(_LOWER) != word:
            break
        n += 1
    return n


def _extended(text: str, runs: list[dict], least_words: int) -> list[dict]:
    """The passages of ``text`` to remove: runs extended along their kept copies, and long enough then."""
    spans, passages = _word_spans(text), []
    for run in sorted(runs, key=lambda r: r["start"]):
        before, after = (_WORD.findall((run[k] or "").translate(_LOWER)) for k in ("text_before", "text_after"))
        first, stop = np.searchsorted(spans[:, 0], [run["start"], run["end"]]).tolist()
        first -= _equal_words(text, spans[max(0, first - len(before)) : first][::-1], before[::-1])
        stop += _equal_words(text, spans[stop : stop + len(after)], after)
        if passages and first <= passages[-1][1]:
            passages[-1][1] = max(stop, passages[-1][1])
        else:
            passages.append([first, stop, run["first_doc_id"]])
    return [
        {"start": int(spans[a, 0]), "end": int(spans[b - 1, 1]), "n_words": b - a, "first_doc_id": i}
        for a, b, i in passages
        if b - a >= least_words
    ]


def remove_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, text, removed``: every document without the passages that an earlier place has too.

    Of equal passages the one in the document of lowest ``doc_id``, and there the first, is kept.
    Others go if they have ``least_words`` words; letter case (A-Z) and white space don't count.
    A passage is found by a whole unit inside it. With random words, 1 in 20,000 passages of 50
    words that begin and end inside a line has none, and more only where copies break lines elsewhere.
    ``removed`` has their original offsets in characters, ``start, end, n_words, first_doc_id``.
    Where nothing was cut it is empty and the text stays as it is, also a null one. ``doc_id``
    must be unique. Other columns are not returned.
    """
    runs = _with_kept_text(store(repeated_runs(docs, least_words), "runs"), docs)
    run = F.struct("start", "end", F.col("head.doc_id").alias("first_doc_id"), "text_before", "text_after")
    runs = runs.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))
    schema = "doc_id bigint, text string, removed array<struct<start: int, end: int, n_words: bigint, first_doc_id: bigint>>"
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int64()), ("first_doc_id", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(1).to_pylist(), []
            for i, found in enumerate(batch.column(2).to_pylist()):
                removed.append(_extended(texts[i], found, least_words) if found else [])
                if removed[-1]:
                    cuts = [0, *(x for r in removed[-1] for x in (r["start"], r["end"])), len(texts[i])]
                    texts[i] = "".join(texts[i][a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "removed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(runs, "doc_id", "left").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has, with what was removed."""
    return remove_repeated_passages(read_table(spark, root, "documents"))
