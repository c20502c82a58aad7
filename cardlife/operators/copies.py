"""Finding exact copies among very many rows by their hashes, so that only rows that may have a copy are moved.

Hashes are counted first. A row whose hash no other row has is no copy, and stays where it is; the
others are compared in full, as different rows may share a hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH = "_hash"
#: The most hashes that are sent to every task (32 MB). With more, all rows are compared in full.
MOST_SENT = 4_000_000


def repeated_hashes(
    rows: DataFrame, columns: list[str], store: Callable[[DataFrame], DataFrame], stored: DataFrame | None = None
) -> DataFrame:
    """Hashes over ``columns`` that a row of ``rows`` shares with another one, or with one of ``stored``.

    They are written with ``store``, as they are read more than once.
    """
    key = F.xxhash64(*columns).alias(HASH)
    hashes = rows.select(key, F.lit(True).alias("_new"))
    if stored is not None:
        hashes = hashes.unionByName(stored.select(key, F.lit(False).alias("_new")))
    counts = hashes.groupBy(HASH).agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new"))
    return store(counts.where(F.col("_new") & (F.col("_n") > 1)).select(HASH))


def with_hashes(rows: DataFrame, columns: list[str], hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose hash over ``columns`` is in ``hashes``, or with ``left_anti`` all others."""
    return rows.withColumn(HASH, F.xxhash64(*columns)).join(hashes, HASH, how).select(*rows.columns)


def split_rows(rows: DataFrame, columns: list[str], repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` without any copy, and those to compare in full; ``repeated`` are their ``repeated_hashes``."""
    if repeated.count() > MOST_SENT:
        return rows.where(F.lit(False)), rows
    sent = F.broadcast(repeated)
    return with_hashes(rows, columns, sent, "left_anti"), with_hashes(rows, columns, sent)


def drop_copies(rows: DataFrame, columns: list[str], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``columns`` of one of each set of rows that are equal in them."""
    single, others = split_rows(rows.select(*columns), columns, repeated_hashes(rows, columns, store))
    return single.unionByName(others.dropDuplicates())
