"""Exact running counts by value within groups, spread over many tasks.

``cumulative_counts`` takes ``(groups..., value, weight)`` rows, one per
distinct value, and adds ``_upto``, the total weight of values at most
``value`` in its group, and ``_n``, the group's total weight.  A plain
window ordered by value would put each group in one task.  Instead each
group's values are cut into ranges at approximate quantiles (a small array
per group), weights are totalled per range, a running total over the ranges
(at most ``ranges`` rows per group) gives each range's offset, and only the
rows within one range are ordered together.  The result is exact; the
approximate splitters only decide how evenly the work is spread.

``groups`` are for columns of fixed labels (flags, metrics, horizons): the splitters, one short
array per group, are broadcast, as a shuffle by group would bring each group into one task again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def cumulative_counts(rows: DataFrame, groups: list[str], value: str, weight: str, ranges: int = RANGES) -> DataFrame:
    probs = [i / ranges for i in range(1, ranges)]
    splits = rows.groupBy(*groups).agg(F.percentile_approx(F.col(value), probs, 10 * ranges).alias("_splits"))
    keyed = rows.join(F.broadcast(splits), groups).withColumn(
        "_range", F.size(F.filter("_splits", lambda s: s <= F.col(value)))
    ).drop("_splits")
    per_range = keyed.groupBy(*groups, "_range").agg(F.sum(weight).alias("_w"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *groups,
        "_range",
        F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_off"),
        F.sum("_w").over(Window.partitionBy(*groups)).alias("_n"),
    )
    within = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (
        keyed.join(offsets, [*groups, "_range"])
        .withColumn("_upto", F.col("_off") + F.sum(weight).over(within))
        .drop("_off", "_range")
    )
