"""Support tickets: the reporting cut-off, recent tickets and support load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from cardlife.functions.columns import month_start

CUTOFF = dt.date(2024, 6, 30)
RECENT_AFTER = dt.date(2024, 3, 31)
OPEN_STATUSES = ("open", "in_progress")
LOOKBACK_DAYS = 60
SOLVED_DAYS = 30
OUTCOME_DAYS = 60

TICKET_REPORT_COLUMNS = [
    "ticket_id",
    "company_id",
    "ticket_type",
    "priority",
    "status",
    "created_date",
    "resolved_date",
    "resolution_days",
    "agent",
    "satisfaction_score",
]


def resolution_time(tickets: DataFrame) -> DataFrame:
    """Adds ``resolution_days`` = resolved minus created, null without a resolved date."""
    return tickets.withColumn(
        "resolution_days", F.datediff("resolved_date", "created_date").cast(IntegerType())
    )


def tickets_through(tickets: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Drops tickets resolved after ``cutoff``; unresolved tickets stay."""
    kept = tickets.where(F.col("resolved_date").isNull() | (F.col("resolved_date") <= F.lit(cutoff)))
    return resolution_time(kept).select(*TICKET_REPORT_COLUMNS)


def recent_tickets(tickets: DataFrame, after: dt.date = RECENT_AFTER) -> DataFrame:
    return tickets.where(F.col("created_date") > F.lit(after))


def recent_tickets_by_type(tickets: DataFrame, after: dt.date = RECENT_AFTER) -> DataFrame:
    return recent_tickets(tickets, after).groupBy("ticket_type").agg(F.count("ticket_type").alias("tickets"))


def _ticket_measures():
    return [
        F.count(F.lit(1)).alias("tickets"),
        F.count("resolved_date").alias("with_resolution"),
        F.avg(F.col("resolution_days").cast(DoubleType())).alias("avg_resolution_days"),
        F.avg(F.col("satisfaction_score").cast(DoubleType())).alias("avg_satisfaction"),
    ]


def monthly_support(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per creation month (and optionally per ``by`` columns such as priority or agent):
    tickets, with and without resolution, mean days to resolution and mean satisfaction."""
    by = list(by or [])
    by_month = report.groupBy(month_start("created_date").alias("period_date"), *by).agg(*_ticket_measures())
    return by_month.select(
        "period_date",
        *by,
        "tickets",
        "with_resolution",
        (F.col("tickets") - F.col("with_resolution")).alias("without_resolution"),
        "avg_resolution_days",
        "avg_satisfaction",
    )


def support_by_agent(report: DataFrame) -> DataFrame:
    """Per agent (null its own row): tickets, resolved, mean days and satisfaction."""
    return report.groupBy("agent").agg(*_ticket_measures()).select(
        "agent",
        "tickets",
        F.col("with_resolution").alias("resolved"),
        "avg_resolution_days",
        "avg_satisfaction",
    )


def company_ticket_totals(report: DataFrame) -> DataFrame:
    """Per company: ticket count, open tickets and the sums behind the means."""
    return report.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("_tickets"),
        F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("_open"),
        F.sum(F.col("satisfaction_score").cast(DoubleType())).alias("_sat_sum"),
        F.count("satisfaction_score").alias("_sat_n"),
        F.sum(F.col("resolution_days").cast(DoubleType())).alias("_res_sum"),
        F.count("resolution_days").alias("_res_n"),
    )


def _company_flags(features: DataFrame) -> DataFrame:
    """Distinct ``(company_id, churn_flag)``: rows of one id share the flag."""
    return features.where(F.col("company_id").isNotNull()).select("company_id", "churn_flag").distinct()


def ticket_load_by_churn_flag(features: DataFrame, report: DataFrame) -> DataFrame:
    """Per churn flag: companies, their tickets, tickets per company, mean satisfaction and days."""
    per_company = _company_flags(features).join(company_ticket_totals(report), "company_id", "left")
    out = per_company.groupBy("churn_flag").agg(
        F.count(F.lit(1)).alias("companies"),
        F.coalesce(F.sum("_tickets"), F.lit(0)).cast(LongType()).alias("tickets"),
        (F.sum("_sat_sum") / F.sum("_sat_n")).alias("avg_satisfaction"),
        (F.sum("_res_sum") / F.sum("_res_n")).alias("avg_resolution_days"),
    )
    return out.select(
        "churn_flag",
        "companies",
        "tickets",
        (F.col("tickets") / F.col("companies")).alias("tickets_per_company"),
        F.col("avg_satisfaction").cast(DoubleType()),
        F.col("avg_resolution_days").cast(DoubleType()),
    )


def tickets_before_churn(features: DataFrame, tickets: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Tickets raised in the ``days`` before each activated company's last qualifying date, by flag.

    Tickets are first counted per company and creation day (a partial
    aggregate), so a company raising a large share of all tickets joins at
    most one row per day.
    """
    companies = (
        features.where(F.col("churn_flag").isin("churned", "unchurned"))
        .select("company_id", "churn_flag", "last_txn_date")
        .distinct()
    )
    per_day = tickets.groupBy("company_id", "created_date").agg(F.count(F.lit(1)).alias("_k"))
    window = (F.col("t.created_date") >= F.date_sub(F.col("c.last_txn_date"), days)) & (
        F.col("t.created_date") <= F.col("c.last_txn_date")
    )
    matched = (
        companies.alias("c")
        .join(per_day.alias("t"), F.col("c.company_id") == F.col("t.company_id"))
        .where(window)
        .groupBy(F.col("c.company_id").alias("company_id"))
        .agg(F.sum("t._k").alias("_n"))
    )
    per_company = companies.join(matched, "company_id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    out = per_company.groupBy("churn_flag").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("_n").cast(LongType()).alias("tickets"),
        F.count_if(F.col("_n") > 0).alias("companies_with_ticket"),
    )
    return out.withColumn("tickets_per_company", F.col("tickets") / F.col("companies"))


def churn_after_tickets(tickets: DataFrame, days: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Per ticket type, solved within 30 days or not: how many companies had stopped spending 60 days later.

    ``days`` holds qualifying ``(company_id, transaction_date)``; repeats do not matter. Only tickets
    of companies that spent in the 30 days before count, and only if the 60 days after are known. A
    company has stopped if it spends nothing in the last 30 of them.

    Tickets and active days share one window per company, so neither is joined to the other.
    """
    solved = F.coalesce(F.col("resolved_date") <= F.date_add("created_date", SOLVED_DAYS), F.lit(False))
    known = F.date_add("created_date", OUTCOME_DAYS) <= F.lit(as_of).cast(DateType())
    raised = tickets.where(known & F.col("company_id").isNotNull())
    raised = raised.groupBy("company_id", F.unix_date("created_date").alias("day"), "ticket_type", solved.alias("solved"))
    active = days.where(F.col("company_id").isNotNull()).select("company_id", F.unix_date("transaction_date").alias("day"))
    active = active.distinct().withColumn("active", F.lit(1))
    rows = raised.agg(F.count(F.lit(1)).alias("tickets")).unionByName(active, allowMissingColumns=True)

    own = Window.partitionBy("company_id").orderBy("day")
    before = F.count("active").over(own.rangeBetween(-SOLVED_DAYS, 0))
    after = F.count("active").over(own.rangeBetween(OUTCOME_DAYS - SOLVED_DAYS, OUTCOME_DAYS))
    rows = rows.withColumns({"before": before, "after": after}).where(F.col("tickets").isNotNull() & (F.col("before") > 0))
    result = rows.groupBy("ticket_type", "solved").agg(
        F.sum("tickets").alias("tickets"),
        F.count_distinct("company_id").alias("companies"),
        F.sum(F.when(F.col("after") == 0, F.col("tickets")).otherwise(0)).alias("stopped"),
    )
    return result.withColumn("stop_rate", F.col("stopped").cast(DoubleType()) / F.col("tickets"))
