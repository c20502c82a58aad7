"""Per-company lifecycle features and the churn flag.

All feature views come from one builder.  Transactions are first reduced to
one row per company and day (``company_daily_activity``), so a company with a
huge share of all transactions still contributes at most one row per active
day.  Company rows are left-joined to those days, so every company keeps its
row; the first date is a window minimum by company and every windowed count
and sum is a conditional aggregate grouped by the company row, both on the
join's partitioning by company.

Definitions (``first``/``last`` are a company's earliest and latest qualifying
dates, ``as_of`` the data set's today):

* KYB window: ``kyb <= d < kyb + 30``
* activation window: ``first <= d <= first + N``
* activation after the first day: ``first < d <= first + 60``
* churn: ``not_activated`` without ``first``; ``unchurned`` if ``as_of - last <= 30``;
  otherwise ``churned``
* early stage: ``0 <= as_of - first <= 60``; buckets 0-14, 15-30, 31-45, 46-60
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType

from cardlife.functions.ordering import with_global_position

HORIZONS = (14, 30, 45, 60)
KYB_DAYS = 30
VOLUME_DAYS = 60
INACTIVE_DAYS = 30
EARLY_STAGE_DAYS = 60
# Lifecycle buckets by days since the first transaction: (label, sort key, low, high).
BUCKETS = (("0-14", 1, 0, 14), ("15-30", 2, 15, 30), ("31-45", 3, 31, 45), ("46-60", 4, 46, 60))

VOLUME_TYPE = DecimalType(25, 2)


def _offset() -> Column:
    return F.datediff(F.col("transaction_date"), F.col("first_txn_date"))


ACTIVITY_COLUMNS = [
    "first_txn_date",
    "last_txn_date",
    "kyb_30d_txns",
    *[f"activation_{h}d_txns" for h in HORIZONS],
    "activation_60d_volume",
    "activation_60d_txns_after_first_day",
]


def company_activity(companies: DataFrame, daily: DataFrame) -> DataFrame:
    """Every clean company row with its activity aggregates (zeros and nulls when it has none).

    Company rows are left-joined to their active days on ``company_id``; the
    first-date window and the grouping by the whole company row both reuse
    the join's partitioning by ``company_id``, so no further shuffle follows.
    Transactions of companies absent from ``companies`` drop out in the join.
    """
    company_cols = companies.columns
    rows = companies.join(daily, "company_id", "left")
    rows = rows.withColumn("first_txn_date", F.min("transaction_date").over(Window.partitionBy("company_id")))
    off = _offset()
    n = F.col("transactions")
    kyb = F.col("kyb_approval_date")
    in_kyb = (F.col("transaction_date") >= kyb) & (F.col("transaction_date") < F.date_add(kyb, KYB_DAYS))
    counts = {
        "kyb_30d_txns": in_kyb,
        **{f"activation_{h}d_txns": off <= h for h in HORIZONS},
        "activation_60d_txns_after_first_day": (off > 0) & (off <= VOLUME_DAYS),
    }
    aggs = [
        F.min("first_txn_date").alias("first_txn_date"),
        F.max("transaction_date").alias("last_txn_date"),
        *[F.sum(F.when(cond, n).otherwise(0)).cast(LongType()).alias(name) for name, cond in counts.items()],
        F.coalesce(F.sum(F.when(off <= VOLUME_DAYS, F.col("volume"))), F.lit(0))
        .cast(VOLUME_TYPE)
        .alias("activation_60d_volume"),
    ]
    return rows.groupBy(*company_cols).agg(*aggs).select(*company_cols, *ACTIVITY_COLUMNS)


def feature_base(companies: DataFrame, daily: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Every clean company row with all activity aggregates and lifecycle labels."""
    return add_lifecycle_labels(company_activity(companies, daily), as_of)


def add_lifecycle_labels(df: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Age, idle days, early-stage flag, churn flag and lifecycle bucket from first/last dates."""
    today = F.lit(as_of).cast(DateType())
    age = F.datediff(today, F.col("first_txn_date")).cast(IntegerType())
    idle = F.datediff(today, F.col("last_txn_date")).cast(IntegerType())
    df = df.withColumns({"days_since_first_txn": age, "days_since_last_txn": idle})
    age = F.col("days_since_first_txn")
    bucket, bucket_sort = None, None
    for label, sort_key, low, high in BUCKETS:
        cond = age.between(low, high)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
        bucket_sort = F.when(cond, sort_key) if bucket_sort is None else bucket_sort.when(cond, sort_key)
    return df.withColumns(
        {
            "is_early_stage": F.when(age.between(0, EARLY_STAGE_DAYS), 1).otherwise(0).cast(IntegerType()),
            "churn_flag": F.when(F.col("first_txn_date").isNull(), "not_activated")
            .when(F.col("days_since_last_txn") <= INACTIVE_DAYS, "unchurned")
            .otherwise("churned"),
            "life_cycle_bucket": bucket,
            "life_cycle_bucket_sort": bucket_sort.cast(IntegerType()),
        }
    )


LIFECYCLE_COLUMNS = [
    "company_id",
    "company_name",
    "first_txn_date",
    "days_since_first_txn",
    *[f"activation_{h}d_txns" for h in HORIZONS],
    "activation_60d_volume",
    "last_txn_date",
    "days_since_last_txn",
    "is_early_stage",
    "churn_flag",
    "life_cycle_bucket",
    "life_cycle_bucket_sort",
]

CHURN_COLUMNS = [
    "company_id",
    "company_name",
    "company_size",
    "kyb_approval_date",
    "kyb_30d_txns",
    "first_txn_date",
    "activation_60d_txns",
    "activation_60d_volume",
    "days_since_first_txn",
    "last_txn_date",
    "churn_flag",
]

FULL_HISTORY_COLUMNS = [
    "company_id",
    "company_name",
    "company_size",
    "kyb_approval_date",
    "kyb_30d_txns",
    "first_txn_date",
    *[f"activation_{h}d_txns" for h in HORIZONS],
    "days_since_first_txn",
    "is_early_stage",
    "activation_60d_volume",
    "last_txn_date",
    "churn_flag",
    "life_cycle_bucket",
    "life_cycle_bucket_sort",
]


def lifecycle_features(companies: DataFrame, daily: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Four activation horizons, volume, recency, stage, churn flag and bucket per company row."""
    return feature_base(companies, daily, as_of).select(*LIFECYCLE_COLUMNS)


def churn_features(companies: DataFrame, daily: DataFrame, as_of: dt.date | None) -> DataFrame:
    """KYB-window count, first and last dates, 60-day count and volume, age and churn flag."""
    return feature_base(companies, daily, as_of).select(*CHURN_COLUMNS)


def full_history_features(companies: DataFrame, daily: DataFrame, as_of: dt.date | None) -> DataFrame:
    """The wide feature table: KYB count, four horizons, volume, age, stage, churn flag, bucket."""
    return feature_base(companies, daily, as_of).select(*FULL_HISTORY_COLUMNS)


def company_profile(companies: DataFrame) -> DataFrame:
    return companies.select("company_id", "company_name", "company_size", "kyb_approval_date")


def first_transaction(days: DataFrame) -> DataFrame:
    """``first_txn_date`` for each company with qualifying spend (repeated rows do not matter)."""
    return days.groupBy("company_id").agg(F.min("transaction_date").alias("first_txn_date"))


def company_activation(companies: DataFrame, days: DataFrame) -> DataFrame:
    """Company profile plus the first qualifying date (null if it never activated).

    ``days`` is any table of qualifying ``(company_id, transaction_date)``;
    repeated rows do not matter.
    """
    return company_profile(companies).join(first_transaction(days), "company_id", "left")


def activation_counts_after_first_day(companies: DataFrame, daily: DataFrame) -> DataFrame:
    """Qualifying rows in ``(first, first + 60]``: every transaction of the first day is left out."""
    base = feature_base(companies, daily, None)
    return base.select(
        "company_id", "first_txn_date", F.col("activation_60d_txns_after_first_day").cast(LongType())
    )


def kyb_window_counts(companies: DataFrame, daily: DataFrame) -> DataFrame:
    """``kyb_30d_txns`` for every company row, 0 when none or no KYB date."""
    return feature_base(companies, daily, None).select("company_id", "company_name", "kyb_30d_txns")


def kyb_window_ranking(companies: DataFrame, daily: DataFrame) -> DataFrame:
    """Company rows with at least one qualifying transaction in the KYB window, ranked by that count."""
    ranked = (
        kyb_window_counts(companies, daily)
        .where(F.col("kyb_30d_txns") > 0)
        .withColumnRenamed("kyb_30d_txns", "kyb_txn_30d")
    )
    return with_global_position(
        ranked, [F.col("kyb_txn_30d").desc(), F.col("company_id").asc(), F.col("company_name").asc()]
    )


def rank_by_activation(features: DataFrame) -> DataFrame:
    """All feature rows by 60-day activation count, highest first, with their position."""
    rows = features.select("company_id", "company_name", "activation_60d_txns")
    return with_global_position(
        rows, [F.col("activation_60d_txns").desc(), F.col("company_id").asc(), F.col("company_name").asc()]
    )


def churn_distribution(features: DataFrame) -> DataFrame:
    """Feature rows per churn flag."""
    return features.groupBy("churn_flag").agg(F.count(F.lit(1)).alias("companies"))


def active_company_count(active: DataFrame, as_of: dt.date | None, days: int = INACTIVE_DAYS) -> DataFrame:
    """Distinct non-null companies with a qualifying date strictly after ``as_of - days``.

    ``active`` holds qualifying ``(company_id, transaction_date)`` rows; repeats do not matter.
    """
    if as_of is None:
        recent = active.where(F.lit(False))
    else:
        recent = active.where(F.col("transaction_date") > F.date_sub(F.lit(as_of), days))
    return recent.agg(F.count_distinct("company_id").alias("active_companies"))
