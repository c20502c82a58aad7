"""Activation and churn by industry, company size and plan."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

SEGMENTS = {"by_industry": "industry", "by_size": "company_size", "by_plan": "plan"}


def segment_scorecard(features: DataFrame) -> DataFrame:
    """Companies, activation and churn for every combination of the three segments, totals included.

    ``by_...`` is 1 where rows are split by the segment and 0 where it is totalled. A company listed
    under several plans counts under each of them, and once where plans are totalled: each grouping
    is first reduced to one row per company. ``features`` are the rows of ``feature_base``.
    """
    columns = list(SEGMENTS.values())
    groupings = [["company_id", *split] for n in range(len(columns) + 1) for split in combinations(columns, n)]
    split = [(1 - F.grouping(column)).cast(IntegerType()).alias(flag) for flag, column in SEGMENTS.items()]
    companies = features.groupingSets(groupings, "company_id", *columns).agg(
        *split, F.max("churn_flag").alias("flag"), F.max("activation_60d_txns").cast(DoubleType()).alias("txns")
    )
    activated = F.col("flag") != "not_activated"
    result = companies.groupBy(*SEGMENTS, *columns).agg(
        F.count("company_id").alias("companies"),
        F.count_if(activated).alias("activated"),
        F.count_if(F.col("flag") == "churned").alias("churned"),
        F.avg(F.when(activated, F.col("txns"))).alias("avg_60d_txns"),
    )
    rate = F.when(F.col("activated") > 0, F.col("churned").cast(DoubleType()) / F.col("activated"))
    figures = ["companies", "activated", "churned", rate.alias("churn_rate"), "avg_60d_txns"]
    return result.select(*SEGMENTS, *columns, *figures)
