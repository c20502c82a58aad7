"""Card funnel and dormant cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

DORMANT_DAYS = 30


def used_cards(qt: DataFrame) -> DataFrame:
    """Distinct card ids with a qualifying transaction and the latest such date.

    Repeated transaction rows change neither, so ``qt`` need not be de-duplicated.
    """
    cards = qt.where(F.col("card_id").isNotNull())
    return cards.groupBy("card_id").agg(F.max("transaction_date").alias("last_txn_date"))


def card_activation_funnel(cards: DataFrame, qt: DataFrame) -> DataFrame:
    """Per company: cards issued, activated and used for spend; mean days from issue to activation."""
    used = used_cards(qt).select("card_id", F.lit(True).alias("_used"))
    rows = cards.join(used, "card_id", "left")
    return rows.groupBy("company_id").agg(
        F.count_distinct("card_id").alias("cards_issued"),
        F.count_distinct(F.when(F.col("activation_date").isNotNull(), F.col("card_id"))).alias("cards_activated"),
        F.count_distinct(F.when(F.col("_used"), F.col("card_id"))).alias("cards_used"),
        F.avg(F.datediff("activation_date", "issued_date").cast(DoubleType())).alias("avg_days_to_activate"),
    )


def dormant_cards(cards: DataFrame, qt: DataFrame, as_of: dt.date | None, days: int = DORMANT_DAYS) -> DataFrame:
    """Active cards whose latest qualifying transaction is missing or before ``as_of - days``."""
    active = cards.where(F.col("status") == "active").select("card_id", "company_id").distinct()
    rows = active.join(used_cards(qt), "card_id", "left")
    today = F.lit(as_of).cast("date")
    dormant = rows.where(F.col("last_txn_date").isNull() | (F.col("last_txn_date") < F.date_sub(today, days)))
    idle = F.datediff(today, "last_txn_date").cast(IntegerType())
    return dormant.select("card_id", "company_id", "last_txn_date", idle.alias("days_idle"))
