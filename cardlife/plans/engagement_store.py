"""A stored monthly engagement table that follows new loads, and the past labels that they change.

A load touches the months of its rows: their activity and with it the average that all companies of
the month are held to. A card used for the first time also changes what share of its cards a
company used in every other month. Only those months are computed and written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from cardlife.functions.columns import month_start
from cardlife.operators import engagement, scope
from cardlife.session import new_work_dir
from cardlife.sources.sinks import materialize
from cardlife.streaming.store import CLEAN_TABLE, MONTH_COLUMN, append_new_transactions, read_stored

MONTH = "period_date"
_KINDS = {
    MONTH: DateType(),
    "transaction_volume": engagement.VOLUME,
    "last_txn_in_month": DateType(),
    "card_utilization": DecimalType(10, 2),
    "avg_txns_month": DecimalType(20, 2),
    **dict.fromkeys(["company_id", "company_name", "card_id", "engagement_label"], StringType()),
}


def _schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, _KINDS.get(c, LongType())) for c in columns])


ENGAGEMENT = _schema(engagement.ENGAGEMENT_COLUMNS)
CARD_MONTHS = _schema(["company_id", MONTH, "card_id", "transactions", "transaction_volume", "last_txn_in_month"])


def _months(df: DataFrame, column: str = MONTH) -> set[dt.date]:
    """The months in ``df``: no more rows than the calendar has."""
    return {r[0] for r in df.select(column).distinct().collect() if r[0] is not None}


def _replace_months(df: DataFrame, path: str) -> None:
    """Write ``df`` in place of the months that it holds; other months' files stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def _labels(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("company_id").isNotNull()).select("company_id", MONTH, F.col("engagement_label").alias(name)).distinct()


class EngagementStore:
    """The tables below ``folder``: clean transactions, their card months and the monthly engagement."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @property
    def transactions(self) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/transactions", CLEAN_TABLE)

    @property
    def card_months(self) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/card_months", CARD_MONTHS)

    @property
    def engagement(self) -> DataFrame:
        """Monthly engagement of all months before the latest one."""
        return read_stored(self.spark, f"{self.folder}/engagement", ENGAGEMENT)

    def _months_to_renew(self, touched: set[dt.date], cards: DataFrame) -> set[dt.date]:
        """Touched months, new ones, and those of companies that have used more cards than before."""
        had = self.engagement.groupBy("company_id").agg(F.max("activated_cards").alias("had"))
        now = engagement.activated_cards(cards)
        changed = now.join(had, now["company_id"].eqNullSafe(had["company_id"]), "left")
        changed = changed.where(~F.col("had").eqNullSafe(F.col("activated_cards"))).select(now["company_id"].alias("id"))
        theirs = cards.join(changed, F.col("company_id").eqNullSafe(F.col("id")), "left_semi")
        present = _months(cards)
        return present & (touched | _months(theirs) | (present - _months(self.engagement)))

    def load(self, raw: DataFrame, companies: DataFrame, load_id: int) -> DataFrame:
        """Add a load of raw transactions and bring all tables up to date; returns the restated labels.

        One row per company and month that the table already covered and whose label differs:
        ``company_id, period_date, label_before`` (null without a row before) ``, label_after``.
        Applying the load of one ``load_id`` again changes nothing. ``companies`` is the clean
        table; its changes only show in months that are written again.
        """
        _, covered, _ = scope.month_bounds(self.transactions)
        append_new_transactions(self.spark, f"{self.folder}/transactions", raw, load_id)
        touched = _months(raw.select(month_start("transaction_date").alias(MONTH)))
        again = scope.qualifying_transactions(self.transactions.where(F.col(MONTH_COLUMN).isin(list(touched))))
        _replace_months(engagement.card_months(again), f"{self.folder}/card_months")

        _, latest, _ = scope.month_bounds(self.transactions)
        cards = scope.drop_latest_month(self.card_months, latest, MONTH)
        renewed = list(self._months_to_renew(touched, cards))
        rows = engagement.monthly_engagement(companies, cards).where(F.col(MONTH).isin(renewed))
        work = new_work_dir(self.spark, "engagement")
        rows = materialize(rows, f"{work}/renewed")

        after = _labels(scope.drop_latest_month(rows, covered, MONTH), "label_after")
        before = _labels(self.engagement.where(F.col(MONTH).isin(renewed)), "label_before")
        restated = after.join(before, ["company_id", MONTH], "left").where(~F.col("label_before").eqNullSafe(F.col("label_after")))
        restated = materialize(restated.select("company_id", MONTH, "label_before", "label_after"), f"{work}/restated")
        _replace_months(rows, f"{self.folder}/engagement")
        return restated
