"""N-gram Jaccard join: all documents whose sets of word shingles overlap enough, without loss.

In any order of all shingles, two sets that overlap enough share some among the first few of
each. Documents must pass this test under several orders, frequent shingles always last: first
two quick orders over the whole corpus, then the exact order from the rarest on. Pairs found
there must also share first shingles under both quick orders before they are compared in full. Groups of copies are joined through one member each, and pairs
inside a group that is already joined are never made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlife.llm.components import connected_components
from cardlife.llm.tables import read_table, store
from cardlife.llm.words import NOT_BLANK, find_words, mix, slices, window_hashes

SHINGLE_WORDS = 5
#: Two documents link when 100 * intersection >= LINK_PERCENT * union.
LINK_PERCENT = 75
#: Frequent shingles known to the quick orders. More or fewer change the work, not the result.
FREQUENT = 1 << 16
#: Slots of a table of the ids still in question, whatever their number (a power of 2).
ID_SLOTS = 1 << 21
#: The quick orders ask for one shared shingle in so many of a set.
EXTRA = 16
Picks = list[Callable[[np.ndarray], np.ndarray]]
_ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For slices of ``texts``: the first row, and each text's sorted distinct shingle hashes.

    Fewer than ``SHINGLE_WORDS`` words are one shingle together; no words give an empty set.
    """
    for first, last in slices(texts):
        words = find_words(texts[first:last], NOT_BLANK)
        hashes = words.hashes(lower=True)
        windows = window_hashes(hashes, SHINGLE_WORDS)
        sets = []
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if b - a < SHINGLE_WORDS:
                sets.append(window_hashes(hashes[a:b], b - a) if b > a else windows[:0])
            else:
                sets.append(np.unique(windows[a : b - SHINGLE_WORDS + 1]))
        yield first, sets


def _set_key(values: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    sums = (mix(values ^ np.uint64(k)).sum(dtype=np.uint64) for k in (0, 0x5851F42D4C957F2D))
    return tuple(int(s.view(np.int64)) for s in sums)


def _add_up(tokens: list[np.ndarray], hits: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(tokens), return_inverse=True)
    total = np.bincount(place, np.concatenate(hits)).astype(np.int64)
    if len(total) > FREQUENT:
        most = np.argpartition(-total, FREQUENT)[:FREQUENT]
        distinct, total = distinct[most], total[most]
    return distinct, total


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for documents (``doc_id, n_shingles, k1, k2``) and, at last, for frequent shingles (``token, hits``)."""
    names = ["doc_id", "n_shingles", "k1", "k2", "token", "hits"]
    none = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    tokens, hits = none
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            keys = np.array([_set_key(s) for s in sets], dtype=np.int64).reshape(-1, 2)
            ids = batch.column(0)[first : first + len(sets)]
            columns = [ids, *(pa.array(x) for x in (np.array([len(s) for s in sets], np.int64), keys[:, 0], keys[:, 1]))]
            nulls = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, nulls, nulls], names=names)
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            tokens, hits = [*tokens, found[counts > 1]], [*hits, counts[counts > 1]]
            if sum(map(len, tokens)) > 4 * FREQUENT:
                tokens, hits = ([x] for x in _add_up(tokens, hits))
    distinct, total = _add_up(tokens, hits)
    nulls = pa.nulls(len(distinct), pa.int64())
    yield pa.RecordBatch.from_arrays([*[nulls] * 4, pa.array(distinct.view(np.int64)), pa.array(total)], names=names)


def _prefix_length(n: int) -> int:
    """Of ``n`` shingles in any order, a linked set has ``n / EXTRA`` among the first so many.

    It lacks at most ``n - n * LINK_PERCENT / 100`` of them all.
    """
    return n - -(-n * LINK_PERCENT // 100) + -(-n // EXTRA)


def _first_tokens(order: int, frequent: np.ndarray, levels: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The function that picks a set's first shingles: by frequency level, then by a hash of their own."""

    def pick(values: np.ndarray) -> np.ndarray:
        key = mix(values * np.uint64(order | 1)) >> np.uint64(8)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
            key |= np.where(frequent[at] == values, levels[at], np.uint64(0)) << np.uint64(56)
        n = _prefix_length(len(values))
        return values[np.argpartition(key, n - 1)[:n]] if n < len(values) else values

    return pick


def _sharing(prefixes: DataFrame) -> DataFrame:
    """``key, shared``: how many of a key's rows have a token that another key has too."""
    same = Window.partitionBy("token")
    ends = prefixes.withColumns({"low": F.min("key").over(same), "high": F.max("key").over(same)})
    return ends.where("low <> high").groupBy("key").agg(F.count(F.lit(1)).alias("shared"))


def _long_rows(keys: list[int], tokens: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(tokens) if tokens else np.empty(0, np.uint64)
    owner = np.repeat(np.array(keys, dtype=np.int64), [len(t) for t in tokens])
    return pa.RecordBatch.from_arrays([pa.array(owner), pa.array(flat.view(np.int64))], names=["key", "token"])


def _needed(n_a: Column, n_b: Column) -> Column:
    """Shared shingles that link sets of these sizes."""
    return F.ceil(F.lit(LINK_PERCENT) * (n_a + n_b) / F.lit(100 + LINK_PERCENT))


def _can_link(a: str, b: str) -> Column:
    """Whether sets may link whose first common shingle, rarest first, stands at ``pos`` in each."""
    n_a, n_b, pos_a, pos_b = (F.col(f"{side}.{x}") for x in ("n", "pos") for side in (a, b))
    return F.least(n_a - pos_a, n_b - pos_b) >= _needed(n_a, n_b)


def _links(pairs: DataFrame, sets: DataFrame, picks: Picks) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets share first shingles under all orders of ``picks`` and overlap enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i, (one, other) in enumerate(zip(batch.column("tokens_a"), batch.column("tokens_b"), strict=True)):
                x, y = (t.values.to_numpy().view(np.uint64) for t in (one, other))
                if all(len(np.intersect1d(pick(x), pick(y), assume_unique=True)) for pick in picks):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    if (100 + LINK_PERCENT) * common >= LINK_PERCENT * (len(x) + len(y)):
                        kept.append(i)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("tokens").alias(f"tokens_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.mapInArrow(verify, "a bigint, b bigint")


def _rarest_first(sets: DataFrame) -> DataFrame:
    """Postings ``token, doc_id, n, pos`` of each set's first shingles, those of one set alone left out."""
    tokens = sets.select("doc_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    shared = tokens.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("sets > 1")
    own = Window.partitionBy("doc_id")
    alone = F.col("n") - F.count(F.lit(1)).over(own)
    pos = alone + F.row_number().over(own.orderBy("sets", "token")) - 1
    length = F.col("n") - F.ceil(F.col("n") * LINK_PERCENT / 100) + 1
    return shared.withColumn("pos", pos).where(F.col("pos") < length).select("token", "doc_id", "n", "pos")


def _quick_orders(profile: DataFrame) -> Picks:
    """For each quick order the function that picks a set's first shingles."""
    counted = profile.where("token is not null").groupBy("token").agg(F.sum("hits").alias("hits"))
    rows = counted.orderBy(F.desc("hits"), "token").limit(FREQUENT).toPandas()  # a table of fixed size
    frequent = rows["token"].to_numpy(dtype=np.int64).view(np.uint64)
    levels = np.minimum(np.log2(rows["hits"].to_numpy(dtype=np.float64) + 1), 255).astype(np.uint64)
    rank = np.argsort(frequent)
    return [_first_tokens(order, frequent[rank], levels[rank]) for order in _ORDERS]


def _candidate_sets(docs: DataFrame, classes: DataFrame, picks: Picks) -> DataFrame:
    """``doc_id, tokens`` of class representatives that pass the quick orders."""

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch.column(1)):
                sets = [s for s in sets if len(s)]
                yield _long_rows([_set_key(s)[0] for s in sets], [picks[0](s) for s in sets])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(0).to_numpy() & (ID_SLOTS - 1)]))
            for first, sets in shingle_sets(batch.column(1)):
                ids = batch.column(0)[first : first + len(sets)]
                lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, lists], names=["doc_id", "tokens"])

    def of_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.values.to_numpy().view(np.uint64) for s in batch.column(1)]
            yield _long_rows(batch.column(0).to_pylist(), [picks[1](s) for s in sets])

    enough = lambda n: F.ceil(n / F.lit(EXTRA))
    left = _sharing(docs.mapInArrow(of_texts, "key bigint, token bigint"))
    # every copy of a set adds its rows
    passed = F.col("shared") >= enough(F.col("n_shingles")) * F.col("copies")
    chosen = store(classes.join(left, F.col("k1") == F.col("key")).where(passed).select("doc_id"), "chosen")
    # texts stay where they are: most others are left out by their id's slot, the rest by the join
    slots = chosen.select(F.col("doc_id").bitwiseAND(ID_SLOTS - 1).alias("slot")).distinct().toArrow()
    wanted = np.zeros(ID_SLOTS, dtype=bool)
    wanted[slots.column("slot").to_numpy()] = True
    sets = docs.mapInArrow(whole, "doc_id bigint, tokens array<bigint>").join(chosen, "doc_id", "left_semi")
    sets = store(sets, "sets")
    left = _sharing(sets.mapInArrow(of_sets, "key bigint, token bigint"))
    passed = F.col("shared") >= enough(F.size("tokens"))
    return sets.join(left, F.col("doc_id") == F.col("key")).where(passed).select("doc_id", "tokens")


def _joined_sets(sets: DataFrame, picks: Picks) -> DataFrame:
    """``node, component`` over the links between ``sets``; sets without a link may be missing."""
    postings = store(_rarest_first(sets), "postings")
    # first, every set that shares a shingle meets one set with it
    row = F.struct("doc_id", "n", "pos")
    hubs = postings.groupBy("token").agg(F.min(row).alias("hub"))
    stars = postings.select("token", row.alias("own")).join(hubs, "token")
    stars = stars.where((F.col("own.doc_id") != F.col("hub.doc_id")) & _can_link("own", "hub"))
    pairs = stars.select(F.col("hub.doc_id").alias("a"), F.col("own.doc_id").alias("b")).distinct()
    joined = store(connected_components(_links(pairs, sets, picks)), "joined")

    # then, only sets that are still apart
    part = F.coalesce("component", "doc_id").alias("part")
    placed = postings.join(joined, F.col("doc_id") == F.col("node"), "left").select("token", "doc_id", "n", "pos", part)
    placed = store(placed, "placed")
    ends = placed.groupBy("token").agg(F.min("part").alias("first_part"), F.max("part").alias("last_part"))
    mixed = placed.join(ends.where("first_part <> last_part"), "token")
    row = F.struct("doc_id", "n", "pos", "part")
    one = mixed.where("part <> first_part").select("token", row.alias("one"), "first_part")
    other = mixed.select("token", row.alias("other"))
    once = (F.col("other.part") == F.col("first_part")) | (F.col("other.part") < F.col("one.part"))
    apart = F.col("one.part") != F.col("other.part")
    pairs = one.join(other, "token").where(apart & once & _can_link("one", "other"))
    pairs = pairs.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()
    links = _links(pairs, sets, picks)
    part_of = placed.select("doc_id", "part").distinct()
    for side in ("a", "b"):
        links = links.join(part_of.withColumnsRenamed({"doc_id": side, "part": f"part_{side}"}), side)
    merged = connected_components(links.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    merged = merged.withColumnsRenamed({"node": "part", "component": "whole"})
    return part_of.join(merged, "part", "left").select(F.col("doc_id").alias("node"), F.coalesce("whole", "part").alias("component"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Words are what lies between blanks, A-Z lower-cased. ``component_id`` is the lowest
    ``doc_id`` that links reach, the document's own included. Null texts and texts without words
    have no shingles and link with nothing. One document's set must fit into a task.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kinds = "doc_id bigint, n_shingles bigint, k1 bigint, k2 bigint, token bigint, hits bigint"
    profile = store(docs.mapInArrow(_profile, kinds), "profile")
    members = profile.where("doc_id is not null").select("doc_id", "n_shingles", "k1", "k2")
    # equal sets are one class, whose lowest document stands for all
    classes = members.where("n_shingles > 0").groupBy("k1", "k2", "n_shingles")
    classes = classes.agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    picks = _quick_orders(profile)
    joined = _joined_sets(store(_candidate_sets(docs, classes, picks), "candidates"), picks)
    groups = classes.join(joined, F.col("doc_id") == F.col("node"), "left")
    groups = groups.select("k1", "k2", F.coalesce("component", "doc_id").alias("group"))
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return members.join(groups, ["k1", "k2"], "left").select("doc_id", "n_shingles", component.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the lowest ``doc_id`` of each group of near copies."""
    groups = near_copy_groups(docs)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies over all documents."""
    return near_copy_groups(read_table(spark, root, "documents"))
