"""Cohort comparison of churned and retained companies.

Cohorts are grouped once with ``churn_flag`` as a key instead of being
filtered and summarised one at a time.  Per-company figures come from the
daily activity table or the feature rows; the cohort step aggregates one
row per company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

from cardlife.functions.quantiles import exact_quantiles

ACTIVE_FLAGS = ("churned", "unchurned")
METRICS = ("activation_60d_txns", "activation_60d_volume")
FIRST_DAYS = 60
WHISKER = 1.5


def cohort_members(features: DataFrame, flags=ACTIVE_FLAGS) -> DataFrame:
    """Distinct ``(company_id, churn_flag)`` of feature rows with one of ``flags``."""
    return (
        features.where(F.col("churn_flag").isin(*flags) & F.col("company_id").isNotNull())
        .select("company_id", "churn_flag")
        .distinct()
    )


def cohort_transactions(qt: DataFrame, features: DataFrame, flag: str) -> DataFrame:
    """Qualifying transactions of the companies with ``flag``."""
    members = cohort_members(features, (flag,)).select("company_id")
    return qt.join(members, "company_id", "left_semi").select(*qt.columns)


def cohort_lifetime_averages(daily: DataFrame, features: DataFrame) -> DataFrame:
    """Per cohort: companies with spend, mean lifetime spend and mean transaction count."""
    per_company = daily.groupBy("company_id").agg(
        F.sum(F.col("volume").cast(DoubleType())).alias("_total"), F.sum("transactions").alias("_count")
    )
    rows = cohort_members(features).join(per_company, "company_id")
    return rows.groupBy("churn_flag").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("_total").cast(DoubleType()).alias("avg_total_amount"),
        F.avg(F.col("_count").cast(DoubleType())).alias("avg_txn_count"),
    )


def first_days_transactions(qt: DataFrame, days: int = FIRST_DAYS) -> DataFrame:
    """Qualifying rows at most ``days`` after their company's first date, with that date.

    The first date per company is a partial aggregate; a null company_id is a
    company of its own, so the join is null-safe.
    """
    first = qt.groupBy("company_id").agg(F.min("transaction_date").alias("first_txn_date")).alias("f")
    t = qt.alias("t")
    joined = t.join(first, F.col("t.company_id").eqNullSafe(F.col("f.company_id"))).select(
        "t.*", "f.first_txn_date"
    )
    return joined.where(F.datediff("transaction_date", "first_txn_date") <= days)


def cohort_early_averages(first_days: DataFrame, features: DataFrame) -> DataFrame:
    """Per cohort over the first days: mean total, mean of per-company mean amounts, mean count."""
    per_company = first_days.groupBy("company_id").agg(
        F.sum(F.col("amount").cast(DoubleType())).alias("_total"),
        F.avg(F.col("amount").cast(DoubleType())).alias("_mean"),
        F.count(F.lit(1)).alias("_count"),
    )
    rows = cohort_members(features).join(per_company, "company_id")
    return rows.groupBy("churn_flag").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("_total").cast(DoubleType()).alias("avg_total_amount"),
        F.avg("_mean").cast(DoubleType()).alias("avg_mean_amount"),
        F.bround(F.avg(F.col("_count").cast(DoubleType())), 0).cast(LongType()).alias("avg_txn_count"),
    )


def metric_rows(features: DataFrame, metrics=METRICS) -> DataFrame:
    """Feature rows stacked to ``(churn_flag, metric, value)`` with the value as a double."""
    stacked = features.select(
        "churn_flag", *[F.col(m).cast(DecimalType(25, 2)).alias(m) for m in metrics]
    ).unpivot(["churn_flag"], list(metrics), "metric", "value")
    return stacked.withColumn("value", F.col("value").cast(DoubleType()))


QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def cohort_describe(features: DataFrame, metrics=METRICS) -> DataFrame:
    """Per flag and metric: n, mean, sample deviation, min, exact quartiles, max."""
    rows = metric_rows(features, metrics)
    stats = rows.groupBy("churn_flag", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(rows, ["churn_flag", "metric"], "value", QUARTILES)
    return stats.join(quart, ["churn_flag", "metric"]).select(
        "churn_flag", "metric", "n", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def cohort_box_stats(features: DataFrame, metrics=METRICS, whisker: float = WHISKER) -> DataFrame:
    """Box-plot numbers per flag and metric: quartiles, whisker ends and outliers.

    The fences (one row per flag and metric) are joined back to the values to
    find the furthest values inside them and count the values outside.
    """
    rows = metric_rows(features.where(F.col("churn_flag").isin(*ACTIVE_FLAGS)), metrics)
    quart = exact_quantiles(rows, ["churn_flag", "metric"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns({"_lo": F.col("q1") - F.lit(whisker) * iqr, "_hi": F.col("q3") + F.lit(whisker) * iqr})
    v = F.col("value")
    joined = rows.join(F.broadcast(fences), ["churn_flag", "metric"])
    ends = joined.groupBy("churn_flag", "metric").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    return quart.join(ends, ["churn_flag", "metric"]).select(
        "churn_flag", "metric", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def early_engagement_gap(features: DataFrame) -> DataFrame:
    """``1 - churned mean / retained mean`` for the 60-day count and volume."""
    flag = F.col("churn_flag")
    aggs = []
    for m, name in (("activation_60d_txns", "count_gap"), ("activation_60d_volume", "volume_gap")):
        x = F.col(m).cast(DoubleType())
        aggs.append(F.avg(F.when(flag == "churned", x)).alias(f"_c_{name}"))
        aggs.append(F.avg(F.when(flag == "unchurned", x)).alias(f"_u_{name}"))
    means = features.agg(*aggs)
    return means.select(
        *[
            F.when(F.col(f"_u_{n}") != 0, F.lit(1.0) - F.col(f"_c_{n}") / F.col(f"_u_{n}")).alias(n)
            for n in ("count_gap", "volume_gap")
        ]
    )


def category_spend_mix(qt: DataFrame, features: DataFrame) -> DataFrame:
    """Per cohort and category: transactions, volume and share of the cohort's volume."""
    per_category = qt.groupBy("company_id", "category").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_v")
    )
    rows = per_category.join(cohort_members(features), "company_id")
    out = rows.groupBy("churn_flag", "category").agg(
        F.sum("_n").cast(LongType()).alias("transactions"), F.sum("_v").cast(DecimalType(25, 2)).alias("volume")
    )
    total = F.sum("volume").over(Window.partitionBy("churn_flag"))
    return out.withColumn(
        "share", F.when(total != 0, F.col("volume").cast(DoubleType()) / total.cast(DoubleType()))
    )
