"""Which tokens of two tokenizers cover the same bytes, and how common each such pair of tokens is.

Where a token ends follows from the bytes of the tokens before it. That also parts tokens that share
a character, such as byte-fallback tokens.

Neither tokenizer merges across a single space between two words, so texts are cut there into
units, and each distinct unit is encoded once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlife.llm.packing import encoding
from cardlife.llm.tables import read_table, store

FIRST_TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
#: A space that always begins a token of both: letters, digits or ASCII signs stand on both sides.
UNIT_BREAK = re.compile(r"(?<=[\w!-~]) (?=[\w!-~])")
#: Units whose documents are written together as one block; one longer document is a block of its own.
BLOCK_UNITS = 1 << 18
#: Units that change no neighbour's tokens, as they begin and end like the inner ones of a text.
_JOINED = re.compile(r"[\w!-~](?s:.*[\w!-~])?")
#: Characters that are encoded at once.
_TEXT = 1 << 14

BLOCKS = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
    "pairs array<long>, holders array<long>, ends binary, places binary, times binary"
)
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


@dataclass
class Aligned:
    """Aligned tokens of some units: how many of each side, their groups, and the id pairs that these link."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_pairs: np.ndarray
    pairs: np.ndarray
    groups: list[str]


class Aligner:
    """Both tokenizers, from files in ``folder``, with the bytes of each token."""

    def __init__(self, folder: str):
        import sentencepiece

        self.folder = folder
        self.fast = encoding(os.path.join(folder, f"{os.path.splitext(FIRST_TOKENIZER)[0]}.tiktoken"))
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND_TOKENIZER))
        self.first_bytes = [self.fast.decode_single_token_bytes(i) for i in range(self.fast.n_vocab)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.first_sizes, self.second_sizes = (np.array([len(t) for t in x]) for x in (self.first_bytes, self.second_bytes))
        self.decimals = [str(i) for i in range(max(len(self.first_bytes), len(pieces)))]

    @cached_property
    def first(self):
        """The first tokenizer by its full definition; slower, but it takes every text."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self.folder, FIRST_TOKENIZER))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _first_ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:
            # very long runs of white space
            return np.array(self.first.encode(text, add_special_tokens=False).ids, dtype=np.int64)

    def align(self, units: list[str]) -> tuple[list[int], list[Aligned]]:
        """Each of ``units`` behind a space, in parts; the list holds how their places are ordered there.

        Units that may meet others without changing their tokens are encoded together. Those of
        which a tokenizer doesn't give back the same bytes are missing.
        """
        together, alone, size = [[]], [], 0
        for place, unit in enumerate(units):
            if not _JOINED.fullmatch(unit):
                alone.append([place])
                continue
            if size > _TEXT:
                together, size = [*together, []], 0
            together[-1].append(place)
            size += len(unit)
        order, parts = [], []
        waiting = [*alone, *together]
        while waiting:
            places = waiting.pop()
            aligned = self._aligned([units[i] for i in places]) if places else None
            if aligned:
                order += places
                parts.append(aligned)
            elif len(places) > 1:
                waiting += [places[: len(places) // 2], places[len(places) // 2 :]]
        return order, parts

    def _aligned(self, units: list[str]) -> Aligned | None:
        text = f" {' '.join(units)}"
        whole = text.encode()
        ids_a, ids_b = self._first_ids(text), np.array(self.second.encode(text[1:]), dtype=np.int64)
        for ids, tokens in ((ids_a, self.first_bytes), (ids_b, self.second_bytes)):
            if b"".join(map(tokens.__getitem__, ids.tolist())) != whole:
                return None
        ends_a, ends_b = np.cumsum(self.first_sizes[ids_a]), np.cumsum(self.second_sizes[ids_b])
        unit_ends = np.cumsum([len(u.encode()) + 1 for u in units])
        return self._grouped(ids_a, ends_a, ids_b, ends_b, unit_ends)

    def _grouped(self, ids_a, ends_a, ids_b, ends_b, unit_ends: np.ndarray) -> Aligned:
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        unit, n = np.searchsorted(unit_ends, both), len(unit_ends)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        # each token of the first meets all of the second in its group
        partners = in_b[group_a]
        begin_b = (np.cumsum(in_b) - in_b)[group_a]
        step = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        pairs = np.repeat(ids_a, partners) << 32 | ids_b[np.repeat(begin_b, partners) + step]
        n_pairs = np.bincount(unit, in_a * in_b, n).astype(np.int64)

        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        last_in_unit = last_b & np.isin(ends_b, unit_ends)
        behind = np.concatenate([last_a * 1, last_b * 2 + last_in_unit])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        shown = map(self.decimals.__getitem__, np.concatenate([ids_a, ids_b])[order].tolist())
        marks = map(",|;\n".__getitem__, behind[order].tolist())
        groups = "".join(chain.from_iterable(zip(shown, marks, strict=True))).split("\n")[:-1]
        n_a, n_b = np.bincount(unit[group_a], minlength=n), np.bincount(unit[group_b], minlength=n)
        return Aligned(n_a, n_b, np.bincount(unit, minlength=n), n_pairs, pairs, groups)


@cache
def _aligner(folder: str) -> Aligner:
    return Aligner(folder)


def _packed(values: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest one takes."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")).tobytes()


def _unpacked(packed: pa.BinaryScalar, n: int) -> np.ndarray:
    """The ``n`` counts that ``_packed`` wrote."""
    data = packed.as_buffer()
    return np.frombuffer(data, f"<u{data.size // n}").astype(np.int64) if n else np.empty(0, np.int64)


class Block:
    """Some documents as numbers of their distinct units, aligned together."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.numbers, self.doc_ids, self.docs, self.size = aligner, {}, [], [], 0

    def add(self, doc_id: int, text: str | None) -> None:
        numbers = self.numbers
        units = [numbers.setdefault(u, len(numbers)) for u in UNIT_BREAK.split(text)] if text else []
        self.doc_ids.append(doc_id)
        self.docs.append(np.array(units, dtype=np.int64))
        self.size += len(units)

    def row(self, number: int) -> list:
        """The columns of ``BLOCKS``: of each document its figures, and how often it links which pairs."""
        n_units = len(self.numbers)
        order, parts = self.aligner.align(list(self.numbers))
        size = {k: np.zeros(n_units, np.int64) for k in ("n_a", "n_b", "n_groups", "n_pairs")}
        for k, values in size.items():
            values[order] = np.concatenate([*(getattr(p, k) for p in parts), np.empty(0, np.int64)])
        groups = [""] * n_units
        for place, shown in zip(order, chain.from_iterable(p.groups for p in parts), strict=True):
            groups[place] = shown
        docs = [d[:0] if len(d) and not size["n_a"][d].all() else d for d in self.docs]
        hashes = [hashlib.sha256(";".join([groups[i] for i in d.tolist()]).encode()).hexdigest() if len(d) else "" for d in docs]

        n_linked, begins = size.pop("n_pairs"), np.zeros(n_units, np.int64)
        begins[order] = np.cumsum(n_linked[order]) - n_linked[order]
        pairs, place = np.unique(np.concatenate([*(p.pairs for p in parts), np.empty(0, np.int64)]), return_inverse=True)
        # how often each document has each unit, then each pair
        doc_of = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        owner, times = np.unique(doc_of * n_units + np.concatenate([*docs, np.empty(0, np.int64)]), return_counts=True)
        doc_of, unit = np.divmod(owner, max(n_units, 1))
        n = n_linked[unit]
        entry = np.arange(n.sum()) + np.repeat(begins[unit] - np.cumsum(n) + n, n)
        key = np.repeat(doc_of, n) * max(len(pairs), 1) + place[entry]
        order = np.argsort(key, kind="stable")
        key, times = key[order], np.repeat(times, n)[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        times = np.add.reduceat(times, first) if len(first) else times
        doc_of, place = np.divmod(key[first], max(len(pairs), 1))
        used, place = np.unique(place, return_inverse=True)
        return [
            number,
            self.doc_ids,
            *([int(size[k][d].sum()) for d in docs] for k in ("n_a", "n_b", "n_groups")),
            hashes,
            pairs[used],
            np.bincount(place, minlength=len(used)),
            *map(_packed, (np.searchsorted(doc_of, np.arange(len(docs)), side="right"), place, times)),
        ]


def linked_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """Blocks of documents (``BLOCKS``), with the number of the block's documents that hold each pair."""
    names = [c.split()[0] for c in BLOCKS.split(", ")]
    longs = pa.list_(pa.int64())
    types = [pa.int64(), longs, longs, longs, longs, pa.list_(pa.string()), longs, longs, *[pa.binary()] * 3]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(folder), TaskContext.get().partitionId() << 33

        def written(block: Block) -> pa.RecordBatch:
            columns = [pa.array([x], t) for x, t in zip(block.row(number), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        block = Block(aligner)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                block.add(doc_id.as_py(), text.as_py())
                if block.size >= BLOCK_UNITS:
                    yield written(block)
                    block, number = Block(aligner), number + 1
        if block.doc_ids:
            yield written(block)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(link, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, count, best``: documents that link the pair, and whether no pair of its first id has more."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
    counts = pairs.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("count"))
    # an id has no more partners than the second vocabulary has tokens
    same_id = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_id))


def _figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each document's links, one row for each document of the blocks."""
    names = [c.split()[0] for c in ALIGNED.split(", ")]
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            known = row["known"].values if row["known"].is_valid else None
            n_pairs = len(known) if known is not None else 0
            count, best = np.zeros(n_pairs, np.int64), np.zeros(n_pairs, np.int64)
            if n_pairs:
                at = known.field("place").to_numpy()
                count[at] = known.field("count").to_numpy()
                best[at] = known.field("best").to_numpy(zero_copy_only=False)
            ends = _unpacked(row["ends"], len(row["doc_id"].values))
            place, times = (_unpacked(row[c], int(ends[-1])) for c in ("places", "times"))
            sums = []
            for values in (times, times * best[place], times * count[place]):
                total = np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])]
                sums.append(pa.array(np.diff(total)))
            columns = [row[c].values for c in ("doc_id", "n_a", "n_b", "n_groups")]
            yield pa.RecordBatch.from_arrays([*columns, *sums, row["groups_sha256"].values], names=names)


def align_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """For each document (``ALIGNED``) how the tokens of two tokenizers cover the same bytes.

    Bytes where tokens of both end cut the text, with a space in front, into groups; every pair of
    tokens of one group is a link. ``n_best`` counts the links whose id pair is in the most
    documents of all pairs with that first id, ties included; ``count_sum`` adds up the documents
    of each link's pair. ``groups_sha256`` tells alignments apart. Texts that are null, empty, or
    that a tokenizer doesn't give back byte for byte have zeros and an empty hash. Each row counts
    as a document of its own, whatever its ``doc_id``. ``folder`` holds both tokenizers' files and
    must be readable by every executor.
    """
    blocks = store(linked_tokens(docs, folder), "linked_tokens")
    pairs = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(pair_counts(blocks), "pair")
    known = pairs.groupBy("block").agg(F.collect_list(F.struct("place", "count", "best")).alias("known"))
    return blocks.drop("pairs", "holders").join(known, "block", "left").mapInArrow(_figures, ALIGNED)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token alignment of all documents, with the tokenizers that ``TOKENIZER_DIR`` holds."""
    return align_tokens(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
