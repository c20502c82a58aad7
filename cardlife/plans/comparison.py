"""The comparison of churned and retained companies, from stored tables alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.operators import cohorts, scope
from cardlife.plans.inputs import Inputs
from cardlife.sources.raw import load_table
from cardlife.sources.sinks import materialize

#: Metrics of the report, by the column that holds them in each table of cohort figures.
LIFETIME = {"avg_total_amount": "lifetime_amount", "avg_txn_count": "lifetime_count"}
EARLY = {"avg_total_amount": "early_amount", "avg_mean_amount": "early_size", "avg_txn_count": "early_count"}
MEDIANS = {"activation_60d_txns": "median_60d_count", "activation_60d_volume": "median_60d_volume"}


def store_comparison_tables(inputs: Inputs, folder: str) -> None:
    """Write what the comparison reads: ``companies``, ``transactions_trimmed`` and ``churn_features``."""
    materialize(inputs.companies, f"{folder}/companies")
    materialize(inputs.trimmed, f"{folder}/transactions_trimmed")
    materialize(inputs.churn_features, f"{folder}/churn_features")


def _stacked(figures: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """``churn_flag, metric, value`` from one column per metric."""
    values = figures.select("churn_flag", *[F.col(c).cast("double").alias(name) for c, name in metrics.items()])
    return values.unpivot(["churn_flag"], list(metrics.values()), "metric", "value")


def cohort_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """``metric, churned, unchurned, gap``: how far churned companies lag behind retained ones.

    Reads only the tables that ``store_comparison_tables`` wrote to ``folder``. Summary and
    box-plot statistics of each cohort are written beside them. A cohort without companies has
    null figures.
    """
    features = load_table(spark, folder, "churn_features")
    spend = scope.qualifying_transactions(load_table(spark, folder, "transactions_trimmed"))
    summary = materialize(cohorts.cohort_describe(features), f"{folder}/cohort_summary")
    materialize(cohorts.cohort_box_stats(features), f"{folder}/cohort_box_stats")
    lifetime = cohorts.cohort_lifetime_averages(scope.company_daily_activity(spend), features)
    early = cohorts.cohort_early_averages(cohorts.first_days_transactions(spend), features)
    names = F.create_map(*[F.lit(x) for pair in MEDIANS.items() for x in pair])
    medians = summary.select("churn_flag", names[F.col("metric")].alias("metric"), F.col("median").alias("value"))
    values = reduce(DataFrame.unionByName, [_stacked(lifetime, LIFETIME), _stacked(early, EARLY), medians])

    metrics = [*LIFETIME.values(), *EARLY.values(), *MEDIANS.values()]
    rows = spark.range(1).select(F.explode(F.array(*map(F.lit, metrics))).alias("metric"))
    flags = [F.max(F.when(F.col("churn_flag") == flag, F.col("value"))).alias(flag) for flag in cohorts.ACTIVE_FLAGS]
    report = rows.join(values.groupBy("metric").agg(*flags), "metric", "left")
    gap = F.when(F.col("unchurned") != 0, 1 - F.col("churned") / F.col("unchurned"))
    return report.withColumn("gap", gap).select("metric", "churned", "unchurned", "gap")
