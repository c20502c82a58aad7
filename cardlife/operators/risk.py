"""Early risk: young companies scored against mature retained companies.

The benchmark is one row per horizon (14, 30, 45, 60 days), so attaching it
to a young company is an equi-join on the horizon at the upper end of the
company's lifecycle bucket, against a table of at most four rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from cardlife.functions.ranks import cumulative_counts
from cardlife.functions.rounding import round_ratio_whole
from cardlife.operators.features import BUCKETS, HORIZONS

HEALTHY_RATIO = (8, 10)  # transactions >= 0.8 x benchmark
RISK_RATIO = (6, 10)  # transactions < 0.6 x benchmark
HEALTHY_IDLE = 7
RISK_IDLE = 14


def mature_retained(features: DataFrame) -> DataFrame:
    return features.where((F.col("churn_flag") == "unchurned") & (F.col("is_early_stage") == 0))


def retained_benchmark(features: DataFrame) -> DataFrame:
    """One row: mean activation count per horizon over mature retained rows, rounded half up."""
    sums = mature_retained(features).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"activation_{h}d_txns").alias(f"_s{h}") for h in HORIZONS]
    )
    return sums.select(*[round_ratio_whole(f"_s{h}", "_n").alias(f"benchmark_{h}d") for h in HORIZONS])


def benchmark_by_horizon(benchmark: DataFrame) -> DataFrame:
    """The benchmark row reshaped to ``(horizon_days, benchmark)``, one row per horizon."""
    return benchmark.unpivot(
        [], [f"benchmark_{h}d" for h in HORIZONS], "_metric", "benchmark"
    ).select(
        F.regexp_extract("_metric", r"(\d+)", 1).cast(IntegerType()).alias("horizon_days"),
        F.col("benchmark").cast(LongType()),
    )


def bucket_horizon(bucket_col: str = "life_cycle_bucket"):
    """Upper end of a lifecycle bucket in days (``0-14`` -> 14, ...)."""
    expr = None
    for label, _, _, high in BUCKETS:
        cond = F.col(bucket_col) == label
        expr = F.when(cond, high) if expr is None else expr.when(cond, high)
    return expr.cast(IntegerType())


def attach_benchmark(features: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Early-stage rows with the benchmark at the upper end of their lifecycle bucket (not prorated)."""
    early = features.where(F.col("is_early_stage") == 1).withColumn("horizon_days", bucket_horizon())
    return early.join(F.broadcast(benchmark_by_horizon(benchmark)), "horizon_days", "left")


def risk_label(transactions: Column, benchmark: Column, idle: Column) -> Column:
    """The label that ``early_risk`` gives; ratios compare as exact integers."""
    healthy = (idle <= HEALTHY_IDLE) & (transactions * HEALTHY_RATIO[1] >= benchmark * HEALTHY_RATIO[0])
    high = (idle > RISK_IDLE) | (transactions * RISK_RATIO[1] < benchmark * RISK_RATIO[0])
    return F.when(healthy, "Healthy").when(high, "High Risk").otherwise("Medium Risk")


def early_risk(features: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Healthy, Medium Risk or High Risk for every early-stage row; first matching rule wins.

    Healthy: idle <= 7 days and transactions >= 0.8 x benchmark.
    High Risk: idle > 14 days or transactions < 0.6 x benchmark.
    Medium Risk otherwise.  Ratios compare as exact integers; a null
    benchmark fails every comparison that uses it.
    """
    rows = attach_benchmark(features, benchmark)
    t = F.col("activation_60d_txns")
    b = F.col("benchmark")
    idle = F.col("days_since_last_txn")
    return rows.select(
        "company_id",
        "company_name",
        "days_since_first_txn",
        "life_cycle_bucket",
        t.alias("transactions"),
        F.col("activation_60d_volume").alias("total_volume"),
        "days_since_last_txn",
        b.alias("benchmark"),
        risk_label(t, b, idle).alias("risk_label"),
    )


def peer_percentile_rank(features: DataFrame) -> DataFrame:
    """Share of mature retained peers each early-stage row matches or beats at its own horizon.

    Only distinct values are ranked: peers are reduced to ``(horizon, value,
    count)`` and the young companies to distinct ``(horizon, own)`` with
    weight 0; the running peer count at each value gives the share, which is
    joined back by ``(horizon, own)``.
    """
    peers = mature_retained(features)
    peer_values = peers.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(h).alias("horizon_days"), F.col(f"activation_{h}d_txns").alias("value"))
                    for h in HORIZONS
                ]
            )
        ).alias("p")
    ).select("p.*")
    peer_counts = peer_values.groupBy("horizon_days", "value").agg(F.count(F.lit(1)).alias("_k"))

    early = features.where(F.col("is_early_stage") == 1).withColumn("horizon_days", bucket_horizon())
    own_expr = None
    for h in HORIZONS:
        cond = F.col("horizon_days") == h
        own_expr = F.when(cond, F.col(f"activation_{h}d_txns")) if own_expr is None else own_expr.when(
            cond, F.col(f"activation_{h}d_txns")
        )
    early = early.withColumn("own_txns", own_expr.cast(LongType()))
    own_values = early.select("horizon_days", F.col("own_txns").alias("value")).distinct()

    # a young company's own value counts no peer: at equal values peers come first
    stacked = peer_counts.select("horizon_days", "value", "_k").unionByName(
        own_values.select("horizon_days", "value", F.lit(0).cast(LongType()).alias("_k"))
    ).groupBy("horizon_days", "value").agg(F.sum("_k").alias("_k"))
    shares = cumulative_counts(stacked, ["horizon_days"], "value", "_k").select(
        "horizon_days",
        F.col("value").alias("own_txns"),
        F.when(F.col("_n") > 0, F.col("_upto").cast(DoubleType()) / F.col("_n")).alias("percentile"),
    )
    return early.join(shares, ["horizon_days", "own_txns"], "left").select(
        "company_id", "horizon_days", "own_txns", "percentile"
    )
