"""The tables behind the four dashboards, published together.

Each run writes its tables to a folder of their own and then adds one row to the list of releases.
That row is a single file, which appears whole or not at all: readers find either all tables of the
new release or all of the one before, also if a run fails. Earlier releases stay readable.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from cardlife.operators import engagement, features, reports, risk, scope, support
from cardlife.plans.inputs import Inputs
from cardlife.session import new_work_dir
from cardlife.sources.sinks import materialize
from cardlife.streaming.store import read_stored

TABLES = ("business_health", "engagement", "churn_risk", "support")
RELEASES = "release bigint, folder string, as_of date"


def dashboard_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """The four tables, all from one pass over the qualifying transactions, which is stored first."""
    work = new_work_dir(inputs.spark, "dashboard_inputs")
    spend = inputs.qualifying.select("company_id", "card_id", "transaction_date", "amount")
    spend = materialize(spend, f"{work}/spend")
    cards = materialize(engagement.card_months(spend), f"{work}/card_months")
    rows = features.lifecycle_features(inputs.companies, scope.company_daily_activity(spend), inputs.as_of)
    rows = materialize(rows, f"{work}/features")
    return {
        "business_health": reports.monthly_business_health(spend),
        "engagement": engagement.engagement_mix(engagement.monthly_engagement(inputs.companies, cards)),
        "churn_risk": reports.risk_summary(risk.early_risk(rows, risk.retained_benchmark(rows))),
        "support": support.monthly_support(support.tickets_through(inputs.tickets)),
    }


def publish(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.date | None, folder: str) -> None:
    """Write ``tables`` below ``folder`` and make them the current release once all are complete."""
    release = f"{folder}/tables-{uuid.uuid4().hex[:12]}"
    for name in TABLES:
        tables[name].write.parquet(f"{release}/{name}")
    row = spark.createDataFrame([(time.time_ns(), release, as_of)], RELEASES)
    row.coalesce(1).write.mode("append").parquet(f"{folder}/releases")


def published(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dt.date | None]:
    """The tables of the current release and its as-of date; no tables before the first release."""
    latest = read_stored(spark, f"{folder}/releases", RELEASES).orderBy(F.col("release").desc()).first()
    if latest is None:
        return {}, None
    return {name: spark.read.parquet(f"{latest.folder}/{name}") for name in TABLES}, latest.as_of


def dashboard_figures(tables: dict[str, DataFrame], as_of: dt.date | None) -> DataFrame:
    """All figures of the four tables as ``dashboard, period_date, metric, value``.

    Tables of months give a figure for each column, the other two the companies with each label.
    Figures that don't belong to a month are left out.
    """

    def columns(name: str) -> DataFrame:
        metrics = [c for c in tables[name].columns if c != "period_date"]
        doubles = tables[name].select("period_date", *[F.col(c).cast(DoubleType()).alias(c) for c in metrics])
        return doubles.unpivot(["period_date"], metrics, "metric", "value")

    companies = F.sum("companies").cast(DoubleType()).alias("value")
    at_risk = tables["churn_risk"].withColumn("period_date", F.lit(as_of).cast(DateType()))
    figures = {
        "business_health": columns("business_health"),
        "engagement": tables["engagement"].groupBy("period_date", F.col("engagement_label").alias("metric")).agg(companies),
        "churn_risk": at_risk.groupBy("period_date", F.col("risk_label").alias("metric")).agg(companies),
        "support": columns("support"),
    }
    named = [df.select(F.lit(name).alias("dashboard"), "period_date", "metric", "value") for name, df in figures.items()]
    out = named[0]
    for df in named[1:]:
        out = out.unionByName(df)
    return out.where(F.col("period_date").isNotNull())
