"""Monthly engagement: activity, card utilisation, peer average and a label.

Per-month tables hold one row per calendar month, so they are broadcast to
the company-month rows; everything else joins on the company key.  Ratios are
rounded exactly before any threshold applies (0.704 becomes 0.70, not high).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from cardlife.functions.columns import month_start
from cardlife.functions.rounding import round_ratio_hundredths

HIGH_UTILIZATION = Decimal("0.70")
LOW_UTILIZATION = Decimal("0.40")
LOW_ACTIVITY_RATIO = Decimal("0.5")
VOLUME = DecimalType(25, 2)


def card_months(qt: DataFrame) -> DataFrame:
    """Per company, calendar month and card: count, volume and last date.

    Activity, ever-used cards and labels all follow from this table, so that a job which needs
    several of them can store it and read the transactions once.
    """
    return qt.groupBy("company_id", month_start("transaction_date").alias("period_date"), "card_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("transaction_volume"),
        F.max("transaction_date").alias("last_txn_in_month"),
    )


def company_months(cards: DataFrame) -> DataFrame:
    """Per company and calendar month: count, volume, cards used and last date, from ``card_months``."""
    return cards.groupBy("company_id", "period_date").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("transaction_volume").cast(VOLUME).alias("transaction_volume"),
        F.count("card_id").alias("active_cards"),
        F.max("last_txn_in_month").alias("last_txn_in_month"),
    )


def monthly_activity(qt: DataFrame) -> DataFrame:
    """Per company and calendar month: count, volume, distinct cards and last date."""
    return company_months(card_months(qt))


def activated_cards(qt: DataFrame) -> DataFrame:
    """Per company: distinct cards ever used in a qualifying transaction (repeated rows do not matter)."""
    return qt.groupBy("company_id").agg(F.count_distinct("card_id").alias("activated_cards"))


def card_utilization(companies: DataFrame, activity: DataFrame, activated: DataFrame) -> DataFrame:
    """Month's cards over ever-used cards, rounded half up to hundredths, with the company name.

    A company missing from ``companies`` keeps its rows with a null name; a
    repeated company id repeats them.
    """
    a = activity.alias("m")
    b = activated.alias("e")
    rows = a.join(b, F.col("m.company_id").eqNullSafe(F.col("e.company_id")), "left").select(
        "m.*", F.coalesce(F.col("e.activated_cards"), F.lit(0)).cast(LongType()).alias("activated_cards")
    )
    names = companies.select("company_id", "company_name")
    rows = rows.join(names, "company_id", "left")
    return rows.withColumn("card_utilization", round_ratio_hundredths("active_cards", "activated_cards", 10))


def monthly_peer_average(activity: DataFrame) -> DataFrame:
    """Per month: transactions per active company, rounded half up to hundredths."""
    sums = activity.groupBy("period_date").agg(
        F.sum("transactions").alias("_t"), F.count(F.lit(1)).alias("_n")
    )
    return sums.select("period_date", round_ratio_hundredths("_t", "_n", 20).alias("avg_txns_month"))


ENGAGEMENT_COLUMNS = [
    "period_date",
    "company_id",
    "company_name",
    "transactions",
    "transaction_volume",
    "active_cards",
    "activated_cards",
    "card_utilization",
    "last_txn_in_month",
    "avg_txns_month",
    "engagement_label",
]


def monthly_engagement(companies: DataFrame, cards: DataFrame) -> DataFrame:
    """High, Medium or Low Engagement per company row and month; first matching rule wins.

    ``cards`` is the table of ``card_months``.
    High: transactions >= peer average and utilisation > 0.70.
    Low: transactions < 0.5 x peer average or utilisation < 0.40.
    """
    activity = company_months(cards)
    util = card_utilization(companies, activity, activated_cards(cards))
    peers = F.broadcast(monthly_peer_average(activity))
    rows = util.join(peers, "period_date", "left")
    t = F.col("transactions")
    avg = F.col("avg_txns_month")
    u = F.col("card_utilization")
    label = (
        F.when((t >= avg) & (u > F.lit(HIGH_UTILIZATION)), "High Engagement")
        .when((t < avg * F.lit(LOW_ACTIVITY_RATIO)) | (u < F.lit(LOW_UTILIZATION)), "Low Engagement")
        .otherwise("Medium Engagement")
    )
    return rows.withColumn("engagement_label", label).select(*ENGAGEMENT_COLUMNS)


def engagement_mix(engagement: DataFrame) -> DataFrame:
    """Rows per month and label, and their share of the month."""
    counts = engagement.groupBy("period_date", "engagement_label").agg(F.count(F.lit(1)).alias("companies"))
    month = Window.partitionBy("period_date")
    return counts.withColumn("share", F.col("companies") / F.sum("companies").over(month))


def engagement_label_transitions(engagement: DataFrame) -> DataFrame:
    """Counts of (label this month -> label next calendar month) pairs per company.

    The window walks one company's labelled months; months without a row
    break the chain.
    """
    labels = (
        engagement.where(F.col("company_id").isNotNull())
        .select("company_id", "period_date", "engagement_label")
        .distinct()
    )
    own = Window.partitionBy("company_id").orderBy("period_date")
    follows = F.lead("period_date").over(own) == F.add_months("period_date", 1)
    pairs = labels.select(
        F.col("engagement_label").alias("from_label"),
        F.when(follows, F.lead("engagement_label").over(own)).alias("to_label"),
    )
    return (
        pairs.where(F.col("to_label").isNotNull())
        .groupBy("from_label", "to_label")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def engagement_streaks(engagement: DataFrame) -> DataFrame:
    """Runs of consecutive calendar months in which a company keeps the same engagement label.

    One row per run: company, label, first and last month and its length in
    months.  A missing month or a different label ends a run.  The window
    walks one company's labelled months, a list bounded by the calendar span.
    """
    labels = (
        engagement.where(F.col("company_id").isNotNull())
        .select("company_id", "period_date", "engagement_label")
        .distinct()
    )
    month_no = F.year("period_date") * 12 + F.month("period_date")
    per_company = Window.partitionBy("company_id").orderBy("period_date")
    prev_month = F.lag(month_no).over(per_company)
    prev_label = F.lag("engagement_label").over(per_company)
    starts = (prev_month.isNull() | (month_no - prev_month != 1) | (prev_label != F.col("engagement_label"))).cast("int")
    runs = labels.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(per_company.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy("company_id", "_run").agg(
        F.first("engagement_label").alias("engagement_label"),
        F.min("period_date").alias("first_period"),
        F.max("period_date").alias("last_period"),
        F.count(F.lit(1)).alias("months"),
    ).drop("_run")
