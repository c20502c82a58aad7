"""Distributed row positions over a global order.

A window without ``partitionBy`` sends every row to one task.  Instead the
rows are range-partitioned and sorted by ``orderBy``, tagged with
``monotonically_increasing_id`` (partition index in the upper bits, row index
within the partition in the lower 33), and pinned with a reliable checkpoint.
Per-partition row counts (one row per partition) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cardlife.session import checkpoint_root

_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """``df`` plus ``name`` = 1, 2, ... in ``order``; rows equal in ``order`` take consecutive positions."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # one row per partition of the sorted table: a small, bounded broadcast
    positioned = ordered.join(F.broadcast(offsets), part == F.col("_pid"))
    row_in_part = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return positioned.withColumn(name, (F.col("_off") + row_in_part + 1).cast(IntegerType())).drop(
        "_rid", "_pid", "_off"
    )
