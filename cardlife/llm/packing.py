"""Training sequences of fixed length, packed by bounded-space online best fit.

Texts become token ids; what is longer than a sequence is cut into whole sequences and a shorter
first piece. Each task then offers its pieces to a fixed number of open bins.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardlife.llm.tables import read_table

SEQUENCE_TOKENS = 2048
#: Sequences that one task keeps open.
OPEN_BINS = 1 << 14
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How texts are split before byte pairs are merged; belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES = 16 << 20


class BestFit:
    """Open bins of one capacity, found by their free space through a bitset.

    Bit ``f`` of ``levels`` is set while some open bin has ``f`` free. When more than
    ``most_open`` bins are open, the fullest is closed.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.levels, self.open, self.made = 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, at_least: int) -> tuple[int, int] | None:
        above = self.levels >> at_least
        if not above:
            return None
        free = at_least + (above & -above).bit_length() - 1
        chosen = self.bins[free].pop()
        if not self.bins[free]:
            self.levels ^= 1 << free
        self.open -= 1
        return chosen, free

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset that a piece of ``length`` gets."""
        found = self._take(length)
        if found is None:
            found = self.made, self.capacity
            self.made += 1
        chosen, free = found
        left = free - length
        if left:
            self.bins[left].append(chosen)
            self.levels |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take(1)
        return chosen, self.capacity - free


@cache
def encoding(path: str):
    """The fast encoder of the vocabulary whose rank file is ``path``."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(_definition(path), encoding="utf-8") as f:
        added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def _definition(path: str) -> str:
    """The full tokenizer definition that lies beside the rank file ``path``."""
    return f"{os.path.splitext(path)[0]}.json"


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_definition(path))


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """Ids of ``text``; added tokens written out in it get their own ids.

    The fast encoder gives up on very long runs of white space; ``tokenizers`` takes those texts.
    """
    try:
        return encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def tokenize(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids; each text ends with ``END_OF_TEXT``.
    Only texts above ``capacity`` are cut; then all pieces but the first are full. A null text
    is an empty one and gives one piece of one token. ``vocabulary`` is a rank file that every
    executor can open, with the tokenizer definition (``.json``) beside it.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "piece", "start", "length", "ids"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(token_ids(text.as_py() or "", vocabulary), END_OF_TEXT).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id.as_py(), k, a, b - a, ids[a:b].tobytes()))
                held += ids.nbytes
                if held > _BATCH_BYTES:
                    yield _record_batch(rows, names, types)
                    rows, held = [], 0
            yield _record_batch(rows, names, types)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def _record_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_BINS) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``; other columns are carried along.

    Pieces need ``doc_id, piece, length``, with lengths of 1 to ``capacity``. They are dealt out
    by document; each Arrow batch offers its longest first, so that short ones fill the gaps.
    Offsets of a sequence leave no gap. Each task leaves few sequences unfilled.
    """
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, own = BestFit(capacity, most_open), TaskContext.get().partitionId() << 33
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            found = np.zeros((len(lengths), 2), dtype=np.int64)
            for i in np.argsort(-lengths, kind="stable").tolist():
                found[i] = bins.place(int(lengths[i]))
            more = [pa.array(own + found[:, 0]), pa.array(found[:, 1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=schema.names)

    dealt = pieces.repartition("doc_id").sortWithinPartitions("doc_id", "piece")
    return dealt.mapInArrow(placed, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence: ``sequence_id, length, ids``, pieces joined in order of their offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    total = F.aggregate("parts", F.lit(0).cast(LongType()), lambda n, p: n + p["length"])
    ids = F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select("sequence_id", total.alias("length"), ids.alias("ids"))


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = tokenize(read_table(spark, root, "documents"), vocabulary_path())
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(checked)
