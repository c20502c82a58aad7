"""Approximate summaries for very large data, and a stratified sample.

Sketch-based aggregates merge map-side partial results, so their shuffle is
one small sketch per group and partition however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from cardlife.functions.columns import month_start
from cardlife.operators.cohorts import metric_rows

# Binary logarithm of the hashes that a distinct-count sketch keeps.
DISTINCT_LOG_ENTRIES = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_companies(qt: DataFrame) -> DataFrame:
    """Estimated distinct companies per month, from one sketch each.

    A sketch keeps up to 2 ** ``DISTINCT_LOG_ENTRIES`` hashes: smaller counts are exact, larger
    ones have a relative standard error of 0.8%. Repeated rows change no distinct count, so
    ``qt`` need not be de-duplicated. Transactions without a company are not counted.
    """
    sketch = F.theta_sketch_agg("company_id", DISTINCT_LOG_ENTRIES)
    counts = qt.groupBy(month_start("transaction_date").alias("period_date")).agg(sketch.alias("_sketch"))
    estimate = F.coalesce(F.theta_sketch_estimate("_sketch"), F.lit(0)).cast(LongType())
    return counts.select("period_date", estimate.alias("active_companies_est"))


def approx_quantiles(
    df: DataFrame, groups: list[str], value: str, probs: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact counts and approximate quantiles (values that occur in the group) per group."""
    names = list(probs)
    qs = F.percentile_approx(F.col(value), [probs[n] for n in names], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select(*groups, "n", *[F.col("_q")[i].cast(DoubleType()).alias(n) for i, n in enumerate(names)])


def approx_amount_quantiles(qt: DataFrame) -> DataFrame:
    """Per category: exact row count and approximate quartiles of the amount."""
    rows = qt.select("category", F.col("amount").cast(DoubleType()).alias("amount"))
    return approx_quantiles(rows, ["category"], "amount", {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def approx_cohort_describe(features: DataFrame) -> DataFrame:
    """Per flag and metric: exact n, mean, min, max and approximate quartiles."""
    rows = metric_rows(features)
    stats = rows.groupBy("churn_flag", "metric").agg(
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    quart = approx_quantiles(rows, ["churn_flag", "metric"], "value", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return quart.join(stats, ["churn_flag", "metric"]).select(
        "churn_flag", "metric", "n", "mean", "min", "q25", "median", "q75", "max"
    )


def top_merchants(qt: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchants (trimmed, upper-cased) with most qualifying transactions.

    Counted with one partial aggregate (map-side combine, then one row per
    merchant and partition through the shuffle); the counts are exact, which
    is within any estimation error bound.
    """
    merchant = F.upper(F.trim(F.col("merchant_name")))
    counts = (
        qt.where(F.col("merchant_name").isNotNull())
        .groupBy(merchant.alias("merchant"))
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    return counts.orderBy(F.col("est_count").desc(), F.col("merchant").asc()).limit(n)


# Buckets of the random key used to find each stratum's sample threshold.
SAMPLE_BUCKETS = 1 << 16


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float = 0.01, minimum: int = 5, seed: int = 17
) -> DataFrame:
    """A uniform sample without replacement of ``max(minimum, round(fraction * n))`` rows per stratum.

    Strata of at most ``minimum`` rows are kept whole.  Each row gets a
    pseudo-random key from a seeded hash of its values, and a stratum keeps
    the rows with the smallest keys.  The threshold is found from key counts
    per (stratum, bucket of the key), so only buckets up to the threshold are
    ranked, each by itself; a large stratum is never sorted in one task.
    Equal rows get equal keys: give them a column that tells them apart.
    """
    cols = df.columns
    # 53 bits of a seeded row hash, scaled to [0, 1)
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast(DoubleType()) / F.lit(float(1 << 53))
    keyed = df.withColumns({"_u": u, "_b": F.floor(u * SAMPLE_BUCKETS).cast(LongType())})
    sizes = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_stratum = Window.partitionBy(stratum)
    running = per_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("_c").over(per_stratum)
    share = F.round(n * F.lit(fraction)).cast(LongType())
    want = F.when(n <= minimum, n).otherwise(F.greatest(F.lit(minimum).cast(LongType()), share))
    buckets = sizes.withColumns({"_upto": F.sum("_c").over(running), "_want": want})
    # the first bucket whose running count reaches the wanted size, and how many rows it gives
    need = (F.col("_want") - F.col("_upto") + F.col("_c")).alias("_need")
    cut = (
        buckets.where(F.col("_upto") >= F.col("_want"))
        .groupBy(stratum)
        .agg(F.min_by(F.struct("_b", need), F.col("_b")).alias("_cut"))
        .select(stratum, F.col("_cut._b").alias("_cut_b"), F.col("_cut._need").alias("_need"))
    )
    same = F.col(f"r.{stratum}").eqNullSafe(F.col(f"k.{stratum}"))
    rows = keyed.alias("r").join(cut.alias("k"), same).select("r.*", "k._cut_b", "k._need")
    in_bucket = Window.partitionBy(stratum, "_b").orderBy("_u", *cols)
    ranked = rows.where(F.col("_b") <= F.col("_cut_b")).withColumn("_rn", F.row_number().over(in_bucket))
    return ranked.where((F.col("_b") < F.col("_cut_b")) | (F.col("_rn") <= F.col("_need"))).select(*cols)
