"""Exact quantiles with linear interpolation, computed over distinct values.

Values are first reduced to ``(group, value, count)`` by a partial aggregate,
so the running count that locates each order statistic only walks distinct
values, and that running count is itself split over value ranges
(``cumulative_counts``), so no group is ordered in a single task.  The
quantile of probability ``p`` over ``n`` values sits at
zero-based rank ``h = (n - 1) p`` and interpolates between the values at
ranks ``floor(h)`` and ``ceil(h)`` (values 1, 2, 3, 10 give 1.75, 2.5, 4.75).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from cardlife.functions.ranks import cumulative_counts


def _value_at(rank: Column) -> Column:
    return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_upto")), F.col("_v")))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group with a double column per entry of ``probs`` (name -> probability)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    ranked = cumulative_counts(counts, list(groups), "_v", "_c").withColumn("_before", F.col("_upto") - F.col("_c"))
    aggs = []
    for name, p in probs.items():
        h = (F.col("_n") - 1).cast(DoubleType()) * F.lit(float(p))
        aggs.append(_value_at(F.floor(h).cast(LongType())).cast(DoubleType()).alias(f"_{name}_lo"))
        aggs.append(_value_at(F.ceil(h).cast(LongType())).cast(DoubleType()).alias(f"_{name}_hi"))
        aggs.append(F.max(h - F.floor(h)).alias(f"_{name}_f"))
    picked = ranked.groupBy(*groups).agg(*aggs)
    return picked.select(
        *groups,
        *[
            (F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
            for n in probs
        ],
    )
