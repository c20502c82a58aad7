"""How well, and how soon, a company's first days tell whether it will churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from cardlife.functions.ranks import cumulative_counts
from cardlife.operators import scope
from cardlife.operators.cohorts import ACTIVE_FLAGS
from cardlife.operators.features import HORIZONS

SIGNALS = ("transactions", "volume", "active_days", "active_cards", "declines", "tickets")
VALUE = DecimalType(25, 2)


def card_days(attempts: DataFrame) -> DataFrame:
    """Per company, card and day: qualifying transactions, their volume, and declined attempts.

    ``attempts`` are clean purchases and withdrawals of any status.
    """
    counts = F.coalesce(scope.qualifies(), F.lit(False))
    return attempts.groupBy("company_id", "card_id", "transaction_date").agg(
        F.count_if(counts).alias("transactions"),
        F.sum(F.when(counts, F.col("amount"))).alias("volume"),
        F.count_if(F.lower("status") == "declined").alias("declines"),
    )


def active_company_days(days: DataFrame) -> DataFrame:
    """The table of ``company_daily_activity``, from ``card_days``."""
    spent = days.where(F.col("transactions") > 0)
    return spent.groupBy("company_id", "transaction_date").agg(
        F.sum("transactions").alias("transactions"), F.sum("volume").alias("volume")
    )


def first_days_signals(features: DataFrame, days: DataFrame, tickets: DataFrame) -> DataFrame:
    """``company_id, churned, horizon_days, signal, value`` of every mature company that ever activated.

    A signal covers the days from the first qualifying date to ``horizon_days`` after it, and is 0
    if nothing happened. A card counts from the day of its first qualifying transaction on.
    """
    mature = (F.col("is_early_stage") == 0) & F.col("churn_flag").isin(*ACTIVE_FLAGS) & F.col("company_id").isNotNull()
    companies = features.where(mature).select("company_id", (F.col("churn_flag") == "churned").alias("churned"), "first_txn_date")
    companies = companies.distinct()
    who = ["company_id", "churned"]

    def in_first_days(rows: DataFrame, date: str) -> DataFrame:
        rows = rows.join(companies, "company_id").withColumn("day", F.datediff(date, "first_txn_date"))
        return rows.where(F.col("day").between(0, max(HORIZONS)))

    def stacked(rows: DataFrame, *signals: str) -> DataFrame:
        return rows.select(*who, "day", *[F.col(s).cast(VALUE).alias(s) for s in signals]).unpivot([*who, "day"], list(signals), "signal", "value")

    spent = in_first_days(days, "transaction_date")
    by_day = spent.groupBy(*who, "day").agg(
        *[F.sum(s).alias(s) for s in ("transactions", "volume", "declines")],
        F.max((F.col("transactions") > 0).cast(IntegerType())).alias("active_days"),
    )
    cards = spent.where((F.col("transactions") > 0) & F.col("card_id").isNotNull())
    cards = cards.groupBy(*who, "card_id").agg(F.min("day").alias("day")).withColumn("active_cards", F.lit(1))
    raised = in_first_days(tickets.groupBy("company_id", "created_date").agg(F.count(F.lit(1)).alias("tickets")), "created_date")
    nothing = companies.select(*who, F.lit(0).alias("day"), *[F.lit(0).alias(s) for s in SIGNALS])
    happened = stacked(nothing, *SIGNALS)
    for rows in (stacked(by_day, "transactions", "volume", "declines", "active_days"), stacked(cards, "active_cards"), stacked(raised, "tickets")):
        happened = happened.unionByName(rows)

    sums = [F.coalesce(F.sum(F.when(F.col("day") <= h, F.col("value"))), F.lit(0)).cast(VALUE).alias(str(h)) for h in HORIZONS]
    totals = happened.groupBy(*who, "signal").agg(*sums).unpivot([*who, "signal"], [str(h) for h in HORIZONS], "horizon_days", "value")
    return totals.withColumn("horizon_days", F.col("horizon_days").cast(IntegerType()))


def early_signal_strength(signals: DataFrame) -> DataFrame:
    """Per horizon and signal of ``first_days_signals``: how well it separates churned from retained companies.

    ``separation`` is the share of all pairs of a churned and a retained company in which the churned
    one has the lower value, equal values counting half: 1 tells all apart, 0.5 none. It comes from
    running counts over distinct values; no pairs are built. Every horizon and signal has its row.
    """
    by = ["horizon_days", "signal"]
    values = signals.groupBy(*by, "value").agg(
        F.count_if("churned").alias("churned"), F.count_if(~F.col("churned")).alias("unchurned")
    )
    ranked = cumulative_counts(values, by, "value", "unchurned")
    above = (F.col("_n") - F.col("_upto") + F.col("unchurned") / 2).cast(DoubleType())
    totals = ranked.groupBy(*by).agg(
        F.sum("churned").alias("churned"), F.sum("unchurned").alias("unchurned"), F.sum(F.col("churned") * above).alias("lower")
    )
    every = signals.sparkSession.createDataFrame([(h, s) for h in HORIZONS for s in SIGNALS], "horizon_days int, signal string")
    number = lambda c: F.coalesce(c, F.lit(0)).cast(LongType()).alias(c)
    pairs = F.col("churned").cast(DoubleType()) * F.col("unchurned")
    return every.join(totals, by, "left").select(
        *by, number("churned"), number("unchurned"), F.when(pairs > 0, F.col("lower") / pairs).alias("separation")
    )
