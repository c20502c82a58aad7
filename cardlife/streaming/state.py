"""The latest version of every transaction, kept in a stored table that takes one batch after another.

Each batch adds the latest versions among its own rows under its id, so applying it again replaces
exactly what it wrote. Reading folds the batches; ``compact`` writes the folded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from cardlife.operators.merge import STATE_COLUMNS, convert_state, latest_state
from cardlife.schemas import TRANSACTIONS_RAW
from cardlife.streaming.store import BATCH_COLUMN, read_stored, write_batch

_TABLE = StructType([*(TRANSACTIONS_RAW[c] for c in STATE_COLUMNS), StructField(BATCH_COLUMN, LongType())])
#: The batch id of folded rows; batches have ids from 0 on.
FOLDED = -1


def merge_batch(table: str, raw: DataFrame, batch_id: int) -> None:
    """Merge raw rows into ``table``, keyed by transaction id; rows without id are left out."""
    write_batch(latest_state(raw.select(*STATE_COLUMNS)), table, batch_id)


def _folded(spark: SparkSession, table: str) -> DataFrame:
    stored = read_stored(spark, table, _TABLE)
    rows = stored.drop(BATCH_COLUMN)
    # a batch holds each id once, so that a single one is folded already
    return latest_state(rows) if stored.select(BATCH_COLUMN).distinct().count() > 1 else rows


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per transaction id, its latest loaded version, with the amount as a decimal."""
    return convert_state(_folded(spark, table))


def compact(spark: SparkSession, table: str, into: str) -> None:
    """Write one row per transaction id of ``table`` to ``into``, an unused folder that takes later batches."""
    write_batch(_folded(spark, table), into, FOLDED)
