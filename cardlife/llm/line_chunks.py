"""Line dedup: runs of two and more lines that the corpus repeats are kept once.

Texts are cut into chunks of lines where a rolling hash over the lines' hashes says so, so that
equal passages are cut alike wherever they stand. Repeated chunks go. At a passage's ends, and in
short ones, there may be no two cuts; lines there are looked up in pairs of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.llm.lines import find_lines
from cardlife.llm.tables import read_table, store
from cardlife.llm.words import slices, span_hashes, window_hashes

#: A chunk ends behind two lines whose hash together is a multiple of this.
LINES_A_CUT = 4
_PAIR = "struct<key: bigint, first: int, n: int>"
CHUNKS = f"doc_id bigint, key bigint, first int, n int, filled int, pairs array<{_PAIR}>"


def line_chunks(docs: DataFrame) -> DataFrame:
    """Content-defined chunks: ``doc_id``, hash of the bytes, first line, line count, and how many lines are filled.

    ``pairs`` has the same for every filled line of the chunk with the next filled one of the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                lines = find_lines(batch.column(1)[first:last])
                filled = np.flatnonzero(lines.n_words > 0)
                text = lines.text[filled]
                begins = np.diff(text, prepend=-1) != 0
                cuts = window_hashes(lines.hashes[filled], 2)[:-1] % np.uint64(LINES_A_CUT) == 0
                begins[2:] |= cuts & (text[1:-1] == text[:-2])
                heads = np.flatnonzero(begins)
                tails = np.append(heads[1:], len(filled))[: len(heads)] - 1
                paired = np.flatnonzero(text[1:] == text[:-1])

                def spans(a: np.ndarray, b: np.ndarray) -> list[pa.Array]:
                    keys = span_hashes(lines.words.buffer, lines.starts[a], lines.ends[b])
                    counts = (x.astype(np.int32) for x in (lines.number[a], b - a + 1))
                    return [pa.array(keys.view(np.int64)), *map(pa.array, counts)]

                pairs = pa.StructArray.from_arrays(spans(filled[paired], filled[paired + 1]), names=["key", "first", "n"])
                offsets = np.append(np.searchsorted(paired, heads), len(paired)).astype(np.int32)
                columns = [
                    batch.column(0)[first:last].take(pa.array(text[heads])),
                    *spans(filled[heads], filled[tails]),
                    pa.array((tails - heads + 1).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pairs),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "first", "n", "filled", "pairs"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, CHUNKS)


def _firsts(chunks: DataFrame) -> DataFrame:
    """``key, at``: the first place of each chunk that is there more than once."""
    firsts = chunks.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "first", "n")).alias("at"))
    return firsts.where("copies > 1").drop("copies")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``key, doc_id, first, n, at``: chunks and pairs of lines that have an earlier copy ``at``."""
    chunks = store(line_chunks(docs), "chunks")
    marked = chunks.join(_firsts(chunks.where("filled > 1")), "key", "left")
    is_copy = F.col("at").isNotNull() & (F.struct("doc_id", "first", "n") != F.col("at"))
    marked = store(marked.withColumn("at", F.when(is_copy, F.col("at"))), "marked")
    # of a chunk that goes, only its last line may still belong together with the next chunk's first
    crossing = F.filter("pairs", lambda p: p["first"] + p["n"] > F.col("first") + F.col("n"))
    left = F.when(F.col("at").isNull(), F.col("pairs")).otherwise(crossing)
    pairs = marked.select("doc_id", F.explode(left).alias("pair")).select("doc_id", "pair.*")
    apart = (F.col("doc_id") != F.col("at.doc_id")) | (F.col("first") >= F.col("at.first") + F.col("at.n"))
    copies = pairs.join(_firsts(pairs), "key").where(apart)
    columns = ["key", "doc_id", "first", "n", "at"]
    return marked.where("at is not null").select(*columns).union(copies.select(*columns))


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts = [], []
        for text, chunks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            lines = text.split("\n")
            for c in chunks:
                keys.append(c["key"])
                texts.append("\n".join(lines[c["first"] : c["first"] + c["n"]]))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(texts, pa.string())], names=["key", "kept"])


def _cut_lines(text: str, repeats: list[dict]) -> tuple[str, int]:
    """``text`` without the lines of those repeats that equal the kept text, and how many went."""
    lines, gone = text.split("\n"), set()
    for r in repeats:
        if "\n".join(lines[r["first"] : r["first"] + r["n"]]) == r["kept"]:
            gone.update(range(r["first"], r["first"] + r["n"]))
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated chunks taken out of ``text``, and ``n_removed``, the lines that went.

    Of equal chunks the one in the lowest ``doc_id``, and there the first, counts as the original;
    the bytes are compared before anything is removed. A line that goes always stays in its first
    place. Single repeated lines stay. All rows stay, also those left without text; null texts stay null. ``doc_id`` must be unique. Other columns are kept as
    they are; one named ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    copies = store(repeated_lines(docs), "copies")
    wanted = copies.select("key", "at").distinct().groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("key", F.col("at.first").alias("first"), F.col("at.n").alias("n"))).alias("chunks")
    )
    kept = docs.select("doc_id", "text").join(wanted, "doc_id").select("text", "chunks")
    kept = kept.mapInArrow(_read_chunks, "key bigint, kept string")
    found = "repeats" + "_" * max(map(len, docs.columns))  # a name that no column of docs has
    repeats = copies.join(kept, "key").groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "kept")).alias(found))

    names = docs.columns
    at = names.index("text")
    schema = docs.limit(0).withColumn("n_removed", F.lit(0)).schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats = batch.column(len(names))
            removed = np.zeros(batch.num_rows, dtype=np.int32)
            texts = batch.column(at)
            changed = np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False))
            if len(changed):
                whole = texts.to_pylist()
                for i in changed:
                    whole[i], removed[i] = _cut_lines(whole[i], repeats[i].as_py())
                texts = pa.array(whole, texts.type)
            columns = [texts if k == at else batch.column(k) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], names=[*names, "n_removed"])

    return docs.join(repeats, "doc_id", "left").select(*names, found).mapInArrow(clean, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the line chunks that an earlier document has."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
