"""Even shards of a corpus by vector bin packing.

Documents with equal texts form a group. Groups are gathered into a fixed number of cells, and
each cell is placed where the dot product of its bytes, tokens and rows with the shard's
remaining capacity is highest. Only the cells' sums, whose number is fixed, are seen in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlife.llm.tables import read_table, store

#: Sums placed one by one; far more than shards, so that what remains uneven is small.
CELLS = 1 << 16
#: A group above this share of a shard is split by document.
GROUP_SHARE = 0.5
#: Bytes that a stored row needs besides its text.
ROW_BYTES = 16
_BUCKETS = 1024
_SIZES = ["size", "tokens", "rows"]


def place_cells(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes`` (bytes, tokens, rows), largest cells first.

    A cell goes to the shard of highest dot product among those with room for its bytes; when
    none has room, to the one with most bytes left. Ties go to the lowest shard.
    """
    total = np.maximum(sizes.sum(axis=0), 1)
    demand = sizes * (shards / total)
    room = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), dtype=np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -demand.sum(axis=1), -demand[:, 0])):
        fits = room[:, 0] >= demand[i, 0]
        shard = np.argmax(np.where(fits, room @ demand[i], -np.inf)) if fits.any() else np.argmax(room[:, 0])
        room[shard] -= demand[i]
        out[i] = shard
    return out


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document; ``slot`` counts from 0 in each shard.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``. Null and empty texts are equal.
    Equal texts share a shard, unless together they exceed ``GROUP_SHARE`` of one: such a group
    is split by a hash of ``doc_id``. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.length(text) - F.length(F.translate(text, " \n", "")) + 1
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        words.cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.xxhash64(text).alias("k1"),
        F.xxhash64(F.lit(1), text).alias("k2"),
    )
    narrow = store(narrow, "sizes")

    totals = narrow.agg(*[F.sum(c).alias(c) for c in _SIZES]).first()
    most = {c: max(1.0, (totals[c] or 0) * GROUP_SHARE / shards) for c in _SIZES}
    parts = F.greatest(*[F.ceil(F.col(c) / most[c]) for c in _SIZES])
    groups = narrow.groupBy("k1", "k2").agg(*[F.sum(c).alias(c) for c in _SIZES])
    # at most 3 * shards / GROUP_SHARE groups can exceed a share of the totals
    large = groups.where((parts > 1) & (F.col("rows") > 1)).select("k1", "k2", parts.alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0))
    cell = F.pmod(F.xxhash64("k1", "k2", part), F.lit(CELLS)).cast("int")
    rows = narrow.join(F.broadcast(large), ["k1", "k2"], "left").withColumn("cell", cell)

    # CELLS rows at most reach the driver
    sums = rows.groupBy("cell").agg(*[F.sum(c).alias(c) for c in _SIZES]).orderBy("cell").toPandas()
    placed = place_cells(sums[_SIZES].to_numpy(dtype=np.float64).reshape(-1, 3), shards)
    table = [(int(c), int(s)) for c, s in zip(sums["cell"], placed, strict=True)]
    shard_of = spark.createDataFrame(table, "cell int, shard int")
    located = rows.join(F.broadcast(shard_of), "cell").withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)))

    # slots: rows are numbered within small buckets, and buckets of a shard follow one another
    counts = located.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    number = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return (
        located.withColumn("number", number)
        .join(F.broadcast(begins), ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("number") - 1).alias("slot"))
    )


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = assign_shards(read_table(spark, root, "documents"))
    law, none = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", none)
