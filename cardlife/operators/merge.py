"""Keeping stored transaction tables current as new raw rows land.

``latest_state`` keeps the latest loaded version of each transaction id;
``stored_source_rows`` gives back what was landed from stored clean rows that
keep the raw text of their converted columns.  Merging the same batch again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlife.functions.columns import parse_decimal
from cardlife.schemas import TRANSACTION_SOURCE_COLUMNS

STATE_COLUMNS = [*TRANSACTION_SOURCE_COLUMNS, "ingested_at"]


def latest_state(rows: DataFrame) -> DataFrame:
    """One row per non-null transaction id: the latest loaded version.

    Ties on ``ingested_at`` go to the greatest status, then the greatest
    amount text, then the greatest of the remaining columns in table order
    (nulls lowest), so the choice never depends on arrival order.  The columns
    in that order are one struct, whose maximum is the whole version: a
    partial aggregate that carries each row once.  Merging the stored state with any batch
    gives the state of all rows seen, whatever the batch boundaries.
    """
    first = ["ingested_at", "status", "amount"]
    rest = [c for c in STATE_COLUMNS if c not in ("transaction_id", *first)]
    picked = (
        rows.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.struct(*first, *rest)).alias("_r"))
    )
    return picked.select("transaction_id", *[f"_r.{c}" for c in STATE_COLUMNS if c != "transaction_id"])


def merge_latest_state(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The state after applying ``batch`` (raw rows) to ``stored`` (raw-typed state)."""
    rows = batch.select(*STATE_COLUMNS)
    if stored is not None:
        rows = stored.select(*STATE_COLUMNS).unionByName(rows)
    return latest_state(rows)


def convert_state(state: DataFrame) -> DataFrame:
    """Amount text converted as in cleaning."""
    return state.withColumn("amount", parse_decimal("amount", 15, 2))


# Raw text of the converted columns is kept next to them so that rows that
# differ only in how a value was written (``12.5`` and ``12.50``) stay apart.
RAW_TEXT = {"amount": "amount_text", "merchant_name": "merchant_text"}


def stored_source_rows(stored: DataFrame) -> DataFrame:
    """The source rows, as they were landed, of a clean table that keeps the raw text."""
    return stored.select([F.col(RAW_TEXT.get(c, c)).alias(c) for c in TRANSACTION_SOURCE_COLUMNS])
