"""Monthly and portfolio reporting tables.

Tables keyed by calendar month or by day hold one row per period, a number
bounded by the calendar span of the data rather than by its volume; windows
over them (running totals, previous month) run over those short tables only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from cardlife.functions.columns import month_start
from cardlife.operators.support import company_ticket_totals

INACTIVE_DAYS = 30
CHURN_EVENT_OFFSET = 31


def _growth(cur: str, prev: str) -> Column:
    c, p = F.col(cur).cast(DoubleType()), F.col(prev).cast(DoubleType())
    return F.when(p != 0, (c - p) / p)


def monthly_business_health(qt: DataFrame) -> DataFrame:
    """Per month: volume, transactions, active companies and growth over the previous calendar month."""
    months = qt.groupBy(month_start("transaction_date").alias("period_date")).agg(
        F.sum("amount").alias("volume"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("company_id").alias("active_companies"),
    )
    # one row per month; the row before is the previous month only if no month is missing
    ordered = Window.orderBy("period_date")
    follows = F.lag("period_date").over(ordered) == F.add_months("period_date", -1)
    figures = ("volume", "transactions", "active_companies")
    joined = months.withColumns({f"_prev_{c}": F.when(follows, F.lag(c).over(ordered)) for c in figures})
    return joined.select(
        "period_date",
        "volume",
        "transactions",
        "active_companies",
        *[_growth(c, f"_prev_{c}").alias(f"{c}_growth") for c in ("volume", "transactions", "active_companies")],
    )


def active_company_movements(days: DataFrame) -> DataFrame:
    """Per calendar month: active companies, split into new, continuing and returning ones, and those lapsed.

    ``continuing`` companies were active in the month before too, ``returning`` ones only earlier;
    ``lapsed`` ones were active in the month before but not in this one. Months without active
    companies between the first and the last have a row. ``days`` holds qualifying
    ``(company_id, transaction_date)``; repeats and null companies don't count.
    """
    months = days.where(F.col("company_id").isNotNull())
    months = months.select("company_id", month_start("transaction_date").alias("period_date")).distinct()
    own = Window.partitionBy("company_id").orderBy("period_date")
    seen = months.select(
        "period_date",
        F.months_between("period_date", F.lag("period_date").over(own)).alias("_since"),
        F.months_between(F.lead("period_date").over(own), "period_date").alias("_until"),
    )
    counts = seen.groupBy("period_date").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("_since").isNull()).alias("new"),
        F.count_if(F.col("_since") == 1).alias("continuing"),
        F.count_if(F.col("_since") > 1).alias("returning"),
        F.count_if(F.coalesce(F.col("_until") > 1, F.lit(True))).alias("_last"),
    )
    # one row per month from here on; each also stands for the empty months after it
    ordered = Window.orderBy("period_date")
    end = F.coalesce(F.add_months(F.lead("period_date").over(ordered), -1), F.col("period_date"))
    spans = counts.withColumn("_end", end)
    filled = spans.withColumn("_month", F.explode(F.sequence("period_date", "_end", F.expr("INTERVAL 1 MONTH"))))
    figures = ("active", "new", "continuing", "returning", "_last")
    here = F.col("_month") == F.col("period_date")
    filled = filled.select(F.col("_month").alias("period_date"), *[F.when(here, F.col(c)).otherwise(0).alias(c) for c in figures])
    lapsed = F.coalesce(F.lag("_last").over(ordered), F.lit(0)).cast(LongType())
    return filled.withColumn("lapsed", lapsed).drop("_last")


def currency_exposure(qt: DataFrame) -> DataFrame:
    """Per month and currency: transactions and unconverted volume."""
    return qt.groupBy(month_start("transaction_date").alias("period_date"), "currency").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("volume")
    )


def activation_cohort_retention(days: DataFrame) -> DataFrame:
    """Share of each first-month cohort with qualifying spend ``months_since`` months later.

    ``days`` holds qualifying ``(company_id, transaction_date)``; repeats do not matter.
    """
    active = days.where(F.col("company_id").isNotNull()).select(
        "company_id", month_start("transaction_date").alias("period")
    ).distinct()
    cohort = active.groupBy("company_id").agg(F.min("period").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = (
        active.join(cohort, "company_id")
        .withColumn("months_since", F.months_between("period", "cohort_month").cast(IntegerType()))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_companies"))
    )
    return cells.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_companies",
        "cohort_size",
        (F.col("active_companies") / F.col("cohort_size")).alias("retention"),
    )


def _month_end_spine(daily: DataFrame, as_of: dt.date | None) -> DataFrame:
    first = daily.agg(F.min("transaction_date").alias("_d"))
    last = F.lit(as_of).cast("date")
    return first.select(
        F.explode(F.sequence(F.trunc("_d", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m")
    ).select(F.last_day("_m").alias("month_end"))


def monthly_churn_history(companies: DataFrame, days: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Churn flag counts recomputed at every month end up to the as-of month.

    At month end ``e`` a company row counts once its KYB date or first
    qualifying date is ``<= e``; it is ``unchurned`` with spend in
    ``[e - 30, e]``, ``churned`` if activated earlier but not since, and
    ``not_activated`` before its first spend.  Per-row starts become running
    totals over month ends; spend windows touch at most two month ends per
    active day.  ``days`` holds qualifying ``(company_id, transaction_date)``
    (repeats do not matter).
    """
    daily = days.select("company_id", "transaction_date").distinct()
    spine = _month_end_spine(daily, as_of)
    rows = companies.select("company_id", "kyb_approval_date")
    first = daily.groupBy("company_id").agg(F.min("transaction_date").alias("_first"))
    rows = rows.join(first, "company_id", "left").withColumn(
        "_start", F.least("kyb_approval_date", "_first")
    )
    starts = rows.groupBy(F.last_day("_start").alias("month_end")).agg(
        F.count("_start").alias("_considered")
    )
    firsts = rows.where(F.col("_first").isNotNull()).groupBy(F.last_day("_first").alias("month_end")).agg(
        F.count(F.lit(1)).alias("_activated")
    )
    zero = F.lit(0).cast(LongType())
    events = (
        spine.select("month_end", zero.alias("_considered"), zero.alias("_activated"))
        .unionByName(starts.select("month_end", "_considered", zero.alias("_activated")))
        .unionByName(firsts.select("month_end", zero.alias("_considered"), "_activated"))
        .where(F.col("month_end").isNotNull())
        .groupBy("month_end")
        .agg(F.sum("_considered").alias("_considered"), F.sum("_activated").alias("_activated"))
    )
    upto = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    totals = events.select(
        "month_end",
        F.sum("_considered").over(upto).alias("considered"),
        F.sum("_activated").over(upto).alias("activated"),
    ).join(spine, "month_end")

    # month ends e with d <= e <= d + 30 for each active day d: at most two
    d = F.col("transaction_date")
    candidates = F.array(F.last_day(d), F.last_day(F.add_months(F.trunc(d, "month"), 1)))
    recent = (
        daily.select("company_id", F.explode(F.array_distinct(candidates)).alias("month_end"), "transaction_date")
        .where(F.col("month_end") <= F.date_add("transaction_date", INACTIVE_DAYS))
        .select("company_id", "month_end")
        .distinct()
    )
    per_id = companies.groupBy("company_id").agg(F.count(F.lit(1)).alias("_rows"))
    unchurned = (
        recent.join(per_id, "company_id")
        .groupBy("month_end")
        .agg(F.sum("_rows").alias("unchurned"))
    )
    counts = totals.join(unchurned, "month_end", "left").withColumn("unchurned", F.coalesce("unchurned", F.lit(0)))
    by_flag = {
        "unchurned": F.col("unchurned"),
        "churned": F.col("activated") - F.col("unchurned"),
        "not_activated": F.col("considered") - F.col("activated"),
    }
    flags = counts.select(
        "month_end",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("churn_flag"), v.alias("companies")) for k, v in by_flag.items()])
        ).alias("f"),
    ).select("month_end", "f.churn_flag", F.col("f.companies").cast(LongType()).alias("companies"))
    return flags.where(F.col("companies") > 0)


def retention_survival_curve(features: DataFrame) -> DataFrame:
    """Kaplan-Meier survival against churn by days since the first transaction.

    A churned row has its event at ``last - first + 31``; an unchurned row is
    censored at its age.  Rows leave the risk set after their day.
    """
    rows = features.where(F.col("first_txn_date").isNotNull() & F.col("churn_flag").isin("churned", "unchurned"))
    churned = F.col("churn_flag") == "churned"
    time = F.when(
        churned, F.datediff("last_txn_date", "first_txn_date") + CHURN_EVENT_OFFSET
    ).otherwise(F.col("days_since_first_txn"))
    per_day = rows.groupBy(time.cast(IntegerType()).alias("day")).agg(
        F.count(F.lit(1)).alias("_leaving"), F.count_if(churned).alias("events")
    )
    total = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    risk = per_day.select(
        "day",
        "events",
        (F.sum("_leaving").over(total) - F.coalesce(F.sum("_leaving").over(before), F.lit(0))).alias("at_risk"),
    ).where(F.col("events") > 0)
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    step = F.lit(1.0) - F.col("events").cast(DoubleType()) / F.col("at_risk").cast(DoubleType())
    return risk.select(
        "day",
        F.col("at_risk").cast(LongType()),
        F.col("events").cast(LongType()),
        F.product(step).over(upto).alias("survival"),
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per transaction month: rows, rows loaded after the month closed, their share, longest delay."""
    rows = raw.where(F.col("transaction_date").isNotNull()).select(
        month_start("transaction_date").alias("period_date"),
        "transaction_date",
        F.to_date("ingested_at").alias("_loaded"),
    )
    out = rows.groupBy("period_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_loaded") >= F.add_months("period_date", 1)).alias("late_rows"),
        F.max(F.datediff("_loaded", "transaction_date")).cast(IntegerType()).alias("max_delay_days"),
    )
    return out.select(
        "period_date", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_days"
    )


def onboarding_activation_lag(activation: DataFrame) -> DataFrame:
    """Per KYB month: companies onboarded, activated, mean days to first spend and activated share."""
    out = activation.groupBy(month_start("kyb_approval_date").alias("kyb_month")).agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("first_txn_date").alias("activated"),
        F.avg(F.datediff("first_txn_date", "kyb_approval_date").cast(DoubleType())).alias("avg_days_to_first_txn"),
    )
    return out.withColumn("share_activated", F.col("activated") / F.col("companies"))


def decline_rates(trimmed: DataFrame) -> DataFrame:
    """Per company and month: purchase and withdrawal attempts, declines and decline rate."""
    attempts = trimmed.where(F.lower("transaction_type").isin("purchase", "cash_withdrawal"))
    out = attempts.groupBy("company_id", month_start("transaction_date").alias("period_date")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.lower("status") == "declined").alias("declined")
    )
    return out.where(F.col("period_date").isNotNull()).withColumn(
        "decline_rate", F.col("declined") / F.col("attempts")
    )


def risk_summary(risk: DataFrame) -> DataFrame:
    """Early-stage companies and their 60-day volume per bucket and risk label."""
    return risk.groupBy("life_cycle_bucket", "risk_label").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("total_volume").cast(DecimalType(35, 2)).alias("total_volume")
    )


def company_360(features: DataFrame, report: DataFrame, engagement: DataFrame, risk: DataFrame) -> DataFrame:
    """One wide row per company: lifecycle, support load, latest engagement and risk label."""
    base = features.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.max("churn_flag").alias("churn_flag"),
        F.max("activation_60d_txns").alias("activation_60d_txns"),
        F.max("days_since_last_txn").alias("days_since_last_txn"),
    )
    tickets = company_ticket_totals(report)
    latest = engagement.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.max_by("engagement_label", "period_date").alias("latest_engagement_label")
    )
    labels = risk.groupBy("company_id").agg(F.max("risk_label").alias("risk_label"))
    out = base.join(tickets, "company_id", "left")
    out = out.join(latest, "company_id", "left").join(labels, "company_id", "left")
    return out.select(
        "company_id",
        "churn_flag",
        "activation_60d_txns",
        "days_since_last_txn",
        F.coalesce("_tickets", F.lit(0)).cast(LongType()).alias("tickets"),
        F.coalesce("_open", F.lit(0)).cast(LongType()).alias("open_tickets"),
        (F.col("_sat_sum") / F.col("_sat_n")).cast(DoubleType()).alias("avg_satisfaction"),
        "latest_engagement_label",
        "risk_label",
    )


def account_manager_portfolio(companies: DataFrame, features: DataFrame, risk: DataFrame) -> DataFrame:
    """Per account manager: companies by churn flag, high early risk, and 60-day volume."""
    managed = companies.select("company_id", "account_manager").distinct()
    per_company = features.groupBy("company_id").agg(
        F.max("churn_flag").alias("churn_flag"), F.max("activation_60d_volume").alias("_volume")
    )
    high = risk.where(F.col("risk_label") == "High Risk").select("company_id").distinct()
    high = high.withColumn("_high", F.lit(1))
    rows = managed.join(per_company, "company_id", "left").join(high, "company_id", "left")
    flag = F.col("churn_flag")
    return rows.groupBy("account_manager").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(flag == "unchurned").alias("unchurned"),
        F.count_if(flag == "churned").alias("churned"),
        F.count_if(flag == "not_activated").alias("not_activated"),
        F.count_if(F.col("_high") == 1).alias("high_risk"),
        F.coalesce(F.sum("_volume"), F.lit(0)).cast(DecimalType(35, 2)).alias("volume_60d"),
    )
