"""The standard intermediate tables of one data folder, built lazily once.

``Inputs(spark, root)`` reads the raw tables under ``root`` and exposes the
clean tables, the trimmed and qualifying transactions, the daily activity
table, the as-of dates and the feature views.  Every property is a lazy
DataFrame; only the trim bound and as-of dates run a (one row per month)
aggregate when first needed.

Filters that depend on single source rows (the date bound, the qualifying
rule) are applied to the raw rows *before* exact de-duplication.  Removing
copies and a row-level filter commute, so the result is the same, but the
date bound reaches the Parquet scan and only qualifying rows are shuffled.

Exact copies cannot change a minimum, a maximum or a distinct count, so
jobs that need only those (first and last dates, active days, used cards,
active companies) read ``active_days`` / ``qualifying_copies``, which skip
the de-duplication shuffle entirely.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.functions.columns import parse_decimal
from cardlife.operators import cleaning, engagement, features, scope
from cardlife.schemas import TRANSACTION_SOURCE_COLUMNS
from cardlife.session import new_work_dir
from cardlife.sources.raw import read_raw_table
from cardlife.sources.sinks import materialize


class Inputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, entity: str) -> DataFrame:
        return read_raw_table(self.spark, self.root, entity)

    # clean tables
    @cached_property
    def companies(self) -> DataFrame:
        return cleaning.clean_companies(self.raw("companies_raw"))

    @cached_property
    def cards(self) -> DataFrame:
        return cleaning.clean_cards(self.raw("cards_raw"))

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw("transactions_raw"))

    @cached_property
    def tickets(self) -> DataFrame:
        return cleaning.clean_tickets(self.raw("support_tickets_raw"))

    # dates
    @cached_property
    def _bounds(self):
        return scope.month_bounds(self.raw("transactions_raw"))

    @property
    def latest_date(self):
        """Latest transaction date over all clean rows: the untrimmed as-of."""
        return self._bounds[0]

    @property
    def trim_month(self):
        """First day of the latest month: trimmed rows are dated before it."""
        return self._bounds[1]

    @property
    def as_of(self):
        """Latest date of the trimmed transactions, qualifying or not."""
        return self._bounds[2]

    # transaction scopes
    def _clean_where(self, cond) -> DataFrame:
        return cleaning.clean_transactions(self.raw("transactions_raw").where(cond))

    @staticmethod
    def _raw_qualifies():
        return F.coalesce(scope.qualifies(amount=parse_decimal("amount", 15, 2)), F.lit(False))

    @cached_property
    def trimmed(self) -> DataFrame:
        return self._clean_where(scope.before_date("transaction_date", self.trim_month))

    @cached_property
    def attempts(self) -> DataFrame:
        """Purchases and withdrawals of the trimmed transactions, whatever became of them."""
        kinds = F.lower("transaction_type").isin(*scope.QUALIFYING_TYPES)
        return self._clean_where(scope.before_date("transaction_date", self.trim_month) & kinds)

    @cached_property
    def qualifying(self) -> DataFrame:
        """Qualifying rows of the trimmed transactions."""
        return self._clean_where(scope.before_date("transaction_date", self.trim_month) & self._raw_qualifies())

    @cached_property
    def qualifying_with_source(self) -> DataFrame:
        """``qualifying`` plus ``source_hash`` of the raw row, in which equal clean rows differ."""
        rule = scope.before_date("transaction_date", self.trim_month) & self._raw_qualifies()
        raw = cleaning.drop_exact_duplicates(self.raw("transactions_raw").where(rule), TRANSACTION_SOURCE_COLUMNS)
        return cleaning.convert_transactions(raw.withColumn("source_hash", F.xxhash64(*TRANSACTION_SOURCE_COLUMNS)))

    @cached_property
    def qualifying_all(self) -> DataFrame:
        """Qualifying rows of all clean transactions with a date (no month dropped)."""
        return self._clean_where(F.col("transaction_date").isNotNull() & self._raw_qualifies())

    def _copies_where(self, cond) -> DataFrame:
        raw = self.raw("transactions_raw").where(cond)
        return raw.select("transaction_id", "card_id", "company_id", "transaction_date")

    @cached_property
    def qualifying_copies(self) -> DataFrame:
        """Ids, cards, companies and dates of trimmed qualifying rows, copies not removed."""
        return self._copies_where(scope.before_date("transaction_date", self.trim_month) & self._raw_qualifies())

    @cached_property
    def qualifying_all_copies(self) -> DataFrame:
        """As ``qualifying_copies`` over all dated rows (no month dropped)."""
        return self._copies_where(F.col("transaction_date").isNotNull() & self._raw_qualifies())

    @cached_property
    def active_days(self) -> DataFrame:
        """Distinct ``(company_id, transaction_date)`` with trimmed qualifying spend."""
        return self.qualifying_copies.select("company_id", "transaction_date").distinct()

    @cached_property
    def active_days_all(self) -> DataFrame:
        """Distinct ``(company_id, transaction_date)`` with qualifying spend, no month dropped."""
        return self.qualifying_all_copies.select("company_id", "transaction_date").distinct()

    @cached_property
    def daily(self) -> DataFrame:
        return scope.company_daily_activity(self.qualifying)

    @cached_property
    def daily_all(self) -> DataFrame:
        return scope.company_daily_activity(self.qualifying_all)

    # feature views
    @cached_property
    def feature_base(self) -> DataFrame:
        return features.feature_base(self.companies, self.daily, self.as_of)

    @cached_property
    def feature_base_all(self) -> DataFrame:
        return features.feature_base(self.companies, self.daily_all, self.latest_date)

    @cached_property
    def stored_features(self) -> DataFrame:
        """``feature_base`` written once as a Parquet table below the checkpoint folder.

        For jobs that read the features in several branches (a benchmark
        and the rows it scores, statistics and quantiles): one row per
        company is stored, instead of every branch re-reading and
        re-shuffling the transactions.  Reading the table back prunes
        columns and pushes filters like any other scan.
        """
        folder = new_work_dir(self.spark, "features")
        return materialize(self.feature_base, f"{folder}/features")

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{new_work_dir(self.spark, name)}/{name}")

    @cached_property
    def stored_qualifying(self) -> DataFrame:
        """``qualifying`` written once, for jobs that need both its rows and figures made from them."""
        return self._stored(self.qualifying, "qualifying")

    @cached_property
    def stored_card_months(self) -> DataFrame:
        """``engagement.card_months`` written once, for activity, used cards and peer averages."""
        return self._stored(engagement.card_months(self.qualifying), "card_months")

    @cached_property
    def stored_active_days(self) -> DataFrame:
        """``active_days`` written once, for reports that read them in several branches."""
        return self._stored(self.active_days, "active_days")

    @cached_property
    def stored_daily(self) -> DataFrame:
        """``daily`` written once, for reports on both the days and the features made from them."""
        return self._stored(self.daily, "daily")

    @cached_property
    def stored_lifecycle_features(self) -> DataFrame:
        return self.stored_features.select(*features.LIFECYCLE_COLUMNS)

    @cached_property
    def stored_churn_features(self) -> DataFrame:
        return self.stored_features.select(*features.CHURN_COLUMNS)

    @cached_property
    def lifecycle_features(self) -> DataFrame:
        return self.feature_base.select(*features.LIFECYCLE_COLUMNS)

    @cached_property
    def churn_features(self) -> DataFrame:
        return self.feature_base.select(*features.CHURN_COLUMNS)
