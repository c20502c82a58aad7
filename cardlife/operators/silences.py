"""How many companies that fall silent come back: a check of the idle days that stand for churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

LONGEST_LIMIT = 90
WATCHED_DAYS = 60


def churn_threshold_check(
    days: DataFrame, as_of: dt.date | None, longest: int = LONGEST_LIMIT, watched: int = WATCHED_DAYS
) -> DataFrame:
    """For each limit of 1 to ``longest`` idle days: silences beyond it, and those that ended in time.

    ``days`` holds distinct qualifying ``(company_id, transaction_date)``. A silence exceeds a limit
    of ``n`` days on day ``n + 1`` after an active day without another; it ``returned`` if the
    company spends again in the ``watched`` days after that. Silences that can't be watched so long
    before ``as_of`` don't count. Every limit has its row.

    The length of a silence settles all limits at once, so active days are reduced to counts per
    (highest limit exceeded, lowest limit at which the return is in time) before limits are listed.
    """
    own = Window.partitionBy("company_id").orderBy("transaction_date")
    known = F.datediff(F.lit(as_of).cast(DateType()), F.col("transaction_date")) - watched - 1
    gaps = days.where(F.col("company_id").isNotNull()).select(
        F.datediff(F.lead("transaction_date").over(own), "transaction_date").alias("gap"), known.alias("known")
    )
    # least() passes over the missing gap of a company's last day
    exceeded = F.least(F.lit(longest), F.col("gap") - 2, F.col("known"))
    in_time = F.when(F.col("gap").isNotNull(), F.greatest(F.lit(1), F.col("gap") - watched - 1))
    spans = gaps.select(exceeded.alias("exceeded"), in_time.alias("in_time")).where(F.col("exceeded") >= 1)
    spans = spans.withColumn("in_time", F.when(F.col("in_time") <= F.col("exceeded"), F.col("in_time")))
    counts = spans.groupBy("exceeded", "in_time").agg(F.count(F.lit(1)).alias("n"))

    limits = counts.withColumn("idle_days", F.explode(F.sequence(F.lit(1), "exceeded")))
    totals = limits.groupBy("idle_days").agg(
        F.sum("n").alias("silences"), F.sum(F.when(F.col("idle_days") >= F.col("in_time"), F.col("n"))).alias("returned")
    )
    every = days.sparkSession.range(1, longest + 1).select(F.col("id").cast(IntegerType()).alias("idle_days"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast(LongType()).alias(c)
    result = every.join(totals, "idle_days", "left").select("idle_days", number("silences"), number("returned"))
    rate = F.when(F.col("silences") > 0, F.col("returned").cast(DoubleType()) / F.col("silences"))
    return result.withColumn("return_rate", rate)
