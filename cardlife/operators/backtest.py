"""Early-risk labels as they would have been at past month ends, and what came of them.

All month ends are served by one pass over company-days: a company's activation counts are fixed
once their windows have closed, and an early-stage company's count is its running total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlife.functions.columns import month_start
from cardlife.functions.rounding import round_ratio_whole
from cardlife.operators.features import BUCKETS, EARLY_STAGE_DAYS, HORIZONS, INACTIVE_DAYS
from cardlife.operators.risk import risk_label

OUTCOME_DAYS = 60


def _last_month(as_of: dt.date, days: int) -> dt.date:
    """First day of the latest month that had ended ``days`` before ``as_of``."""
    after = as_of - dt.timedelta(days=days) + dt.timedelta(days=1)
    return (after.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def month_end_states(companies: DataFrame, daily: DataFrame, as_of: dt.date, days: int = OUTCOME_DAYS) -> DataFrame:
    """Each company at each month end from its first date on, as far as the next ``days`` are known.

    Columns: ``company_id, month_end, company_rows`` (rows of ``companies`` with that id), ``age``,
    ``last_date`` and ``transactions`` up to then, and the activation counts at every horizon.
    """
    rows = companies.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count(F.lit(1)).alias("company_rows"))
    first = F.min("transaction_date").over(Window.partitionBy("company_id"))
    active = daily.join(rows, "company_id").withColumn("first", first)
    offset, n = F.datediff("transaction_date", "first"), F.col("transactions")
    counts = [F.sum(F.when(offset <= h, n).otherwise(0)).alias(f"activation_{h}d_txns") for h in HORIZONS]
    totals = active.groupBy("company_id", "company_rows", "first").agg(*counts)
    months = active.groupBy("company_id", month_start("transaction_date").alias("month")).agg(
        F.sum("transactions").alias("transactions"), F.max("transaction_date").alias("last_date")
    )
    last = F.lit(_last_month(as_of, days))
    grid = totals.where(month_start("first") <= last)
    grid = grid.withColumn("month", F.explode(F.sequence(month_start("first"), last, F.expr("interval 1 month"))))
    so_far = Window.partitionBy("company_id").orderBy("month")
    states = grid.join(months, ["company_id", "month"], "left").withColumns(
        {
            "month_end": F.last_day("month"),
            "last_date": F.max("last_date").over(so_far),
            "transactions": F.sum("transactions").over(so_far),
        }
    )
    return states.withColumn("age", F.datediff("month_end", "first")).drop("month", "first")


def early_risk_backtest(states: DataFrame, daily: DataFrame, days: int = OUTCOME_DAYS) -> DataFrame:
    """Per month end and label: companies that were early-stage, and how many had churned ``days`` later.

    ``states`` are ``month_end_states``. Labels and benchmarks are those of ``early_risk`` as of the
    month end; nothing dated later affects them.
    """
    idle = F.datediff("month_end", "last_date")
    mature = states.where((F.col("age") > EARLY_STAGE_DAYS) & (idle <= INACTIVE_DAYS))
    sums = [F.sum(F.col("company_rows") * F.col(f"activation_{h}d_txns")).alias(f"sum_{h}") for h in HORIZONS]
    means = mature.groupBy("month_end").agg(F.sum("company_rows").alias("rows"), *sums)
    means = means.select("month_end", *[round_ratio_whole(f"sum_{h}", "rows").alias(f"benchmark_{h}d") for h in HORIZONS])
    benchmark = F.coalesce(*[F.when(F.col("age").between(low, high), F.col(f"benchmark_{high}d")) for _, _, low, high in BUCKETS])
    early = states.where(F.col("age") <= EARLY_STAGE_DAYS).join(F.broadcast(means), "month_end", "left")  # a row per month
    label = risk_label(F.col("transactions"), benchmark, idle).alias("risk_label")
    early = early.select("company_id", "month_end", "last_date", label)

    later = daily.select(F.col("company_id").alias("id"), "transaction_date")
    within = F.col("transaction_date") <= F.date_add("month_end", days)
    later = early.join(later, (F.col("company_id") == F.col("id")) & (F.col("transaction_date") > F.col("month_end")) & within, "left")
    ends = later.groupBy(*early.columns).agg(F.max("transaction_date").alias("later_date"))
    churned = F.datediff(F.date_add("month_end", days), F.coalesce("later_date", "last_date")) > INACTIVE_DAYS
    result = ends.groupBy("month_end", "risk_label").agg(
        F.count(F.lit(1)).alias("companies"), F.count_if(churned).alias("churned_later")
    )
    return result.withColumn("churn_rate", F.col("churned_later").cast("double") / F.col("companies"))
