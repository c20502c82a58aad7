"""Transaction scope: the latest-month trim, the as-of date and the qualifying rule.

The trim bound and the as-of date are single dates.  They are found with one
small aggregate (one row per calendar month) and then used as literals, so
the date filter reaches the Parquet scan and a table partitioned by month is
pruned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from cardlife.functions.columns import month_start

QUALIFYING_STATUS = "success"
QUALIFYING_TYPES = ("purchase", "cash_withdrawal")


def month_bounds(
    txns: DataFrame, date_col: str = "transaction_date"
) -> tuple[dt.date | None, dt.date | None, dt.date | None]:
    """``(latest_date, latest_month_start, latest_date_before_that_month)`` of a table.

    One aggregate grouped by month; only the two latest month rows reach the
    driver.  All three are None when no row has a date.
    """
    rows = (
        txns.where(F.col(date_col).isNotNull())
        .groupBy(month_start(date_col).alias("m"))
        .agg(F.max(date_col).alias("d"))
        .orderBy(F.col("m").desc())
        .limit(2)
        .collect()
    )
    if not rows:
        return None, None, None
    latest, month = rows[0]["d"], rows[0]["m"]
    before = rows[1]["d"] if len(rows) > 1 else None
    return latest, month, before


def before_date(date_col: str, bound: dt.date | None) -> Column:
    """``date_col < bound``; never true without a bound."""
    if bound is None:
        return F.lit(False)
    return F.col(date_col) < F.lit(bound)


def drop_latest_month(txns: DataFrame, month: dt.date | None, date_col: str = "transaction_date") -> DataFrame:
    """Rows dated before ``month``, the first day of the latest month; null dates dropped."""
    return txns.where(before_date(date_col, month))


def as_of_frame(spark, as_of: dt.date | None) -> DataFrame:
    """The one-row as-of table."""
    return spark.range(1).select(F.lit(as_of).cast(DateType()).alias("as_of"))


def qualifies(status="status", txn_type="transaction_type", amount="amount") -> Column:
    """Successful purchase or cash withdrawal with a positive amount; letter case ignored."""
    s = F.col(status) if isinstance(status, str) else status
    t = F.col(txn_type) if isinstance(txn_type, str) else txn_type
    a = F.col(amount) if isinstance(amount, str) else amount
    return (
        (F.lower(s) == F.lit(QUALIFYING_STATUS))
        & F.lower(t).isin(*QUALIFYING_TYPES)
        & (a > F.lit(0))
    )


def qualifying_transactions(txns: DataFrame) -> DataFrame:
    """The rows that count as real spend; columns and repeats unchanged."""
    return txns.where(F.coalesce(qualifies(), F.lit(False)))


def company_daily_activity(qt: DataFrame) -> DataFrame:
    """One row per company and day: qualifying transactions and volume.

    The compact input of every lifecycle feature: its size is bounded by
    companies times active days, however many transactions a company makes.
    """
    return qt.groupBy("company_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("volume")
    )
