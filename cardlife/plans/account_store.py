"""Stored features and early-risk labels that follow new loads, and what each load changes for accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardlife.functions.columns import month_start
from cardlife.operators import features, risk, scope
from cardlife.session import new_work_dir
from cardlife.sources.sinks import materialize
from cardlife.streaming.store import BATCH_COLUMN, append_new_transactions, read_stored, write_batch

DAILY = f"company_id string, transaction_date date, transactions bigint, volume decimal(25,2), {BATCH_COLUMN} bigint"
LATEST = f"month date, transaction_date date, {BATCH_COLUMN} bigint"
ACCOUNTS = f"company_id string, churn_flag string, risk_label string, {BATCH_COLUMN} bigint"


def account_states(rows: DataFrame) -> DataFrame:
    """``company_id, churn_flag, risk_label`` of feature rows; no risk label once a company is mature."""
    known = rows.where(F.col("company_id").isNotNull())
    labels = risk.early_risk(known, risk.retained_benchmark(rows)).select("company_id", "risk_label").distinct()
    return known.select("company_id", "churn_flag").distinct().join(labels, "company_id", "left")


def changed_accounts(companies: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Companies, with each of their managers, that churned, came back, started or got another risk label.

    ``before`` and ``after`` are ``account_states``; a company missing before had not activated.
    Growing out of the early stage is no change.
    """
    old = before.select("company_id", F.col("churn_flag").alias("churn_before"), F.col("risk_label").alias("risk_before"))
    new = after.select("company_id", F.col("churn_flag").alias("churn_after"), F.col("risk_label").alias("risk_after"))
    states = new.join(old, "company_id", "left").withColumn("churn_before", F.coalesce("churn_before", F.lit("not_activated")))
    relabelled = F.col("risk_after").isNotNull() & ~F.col("risk_after").eqNullSafe(F.col("risk_before"))
    changed = states.where((F.col("churn_before") != F.col("churn_after")) | relabelled)
    managers = companies.select("company_id", "account_manager").distinct()
    return managers.join(changed, "company_id").select(
        "company_id", "account_manager", "churn_before", "churn_after", "risk_before", "risk_after"
    )


class AccountStore:
    """The tables below ``folder``: clean transactions, and per load its company-days, features and states.

    New rows only add to company-days, so a load reads none of the earlier transactions but those of
    its own months, which it must not repeat.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/{name}", schema)

    def states(self, before: int | None = None) -> DataFrame:
        """The states that the latest load left behind, or the latest one before load ``before``."""
        stored = self._read("states", ACCOUNTS)
        if before is not None:
            stored = stored.where(F.col(BATCH_COLUMN) < before)
        latest = stored.agg(F.max(BATCH_COLUMN)).first()[0]
        return stored.where(F.col(BATCH_COLUMN) == F.lit(latest)).drop(BATCH_COLUMN)

    def load(self, raw: DataFrame, companies: DataFrame, load_id: int) -> DataFrame:
        """Add raw transactions, update features and states; returns ``changed_accounts`` since the load before.

        Load ids rise. Applying the latest load again, as after a failure, stores and returns the same.
        """
        added = append_new_transactions(self.spark, f"{self.folder}/transactions", raw, load_id)
        daily = scope.company_daily_activity(scope.qualifying_transactions(added.where(F.col("transaction_date").isNotNull())))
        write_batch(daily, f"{self.folder}/daily", load_id)
        dated = added.where(F.col("transaction_date").isNotNull()).groupBy(month_start("transaction_date").alias("month"))
        write_batch(dated.agg(F.max("transaction_date").alias("transaction_date")), f"{self.folder}/latest", load_id)

        _, month, as_of = scope.month_bounds(self._read("latest", LATEST))
        daily = scope.drop_latest_month(self._read("daily", DAILY).drop(BATCH_COLUMN), month)
        rows = features.lifecycle_features(companies, daily, as_of)
        write_batch(rows, f"{self.folder}/features", load_id)
        schema = StructType([*rows.schema, StructField(BATCH_COLUMN, LongType())])
        stored = self._read("features", schema).where(F.col(BATCH_COLUMN) == load_id)
        write_batch(account_states(stored.drop(BATCH_COLUMN)), f"{self.folder}/states", load_id)

        changes = changed_accounts(companies, self.states(before=load_id), self.states())
        return materialize(changes, f"{new_work_dir(self.spark, 'alerts')}/alerts")
