"""A clean transaction table that grows batch by batch without duplicates.

The table is partitioned by batch id and by the month of the transaction
date.  A new batch is compared only with the stored months it touches (a
literal partition filter, so other months are never read), and it replaces
only its own batch partitions, so replaying a batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from cardlife.functions.columns import blank_to_null, month_start, parse_decimal
from cardlife.operators.copies import repeated_hashes, split_rows, with_hashes
from cardlife.operators.merge import RAW_TEXT, stored_source_rows
from cardlife.schemas import TRANSACTION_SOURCE_COLUMNS, TRANSACTIONS_RAW
from cardlife.session import new_work_dir
from cardlife.sources.sinks import materialize

BATCH_COLUMN = "_batch"
MONTH_COLUMN = "_month"
_CLEAN_AMOUNT = StructField("amount", DecimalType(15, 2))
#: The stored clean table: source columns, raw text of converted ones, load time and partitions.
CLEAN_TABLE = StructType(
    [_CLEAN_AMOUNT if c == "amount" else TRANSACTIONS_RAW[c] for c in TRANSACTION_SOURCE_COLUMNS]
    + [StructField(c, StringType()) for c in RAW_TEXT.values()]
    + [StructField("first_loaded", TimestampNTZType()), StructField(BATCH_COLUMN, LongType()), StructField(MONTH_COLUMN, DateType())]
)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path`` with a declared schema: no rows if no batch has written any."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Replace the partitions of ``batch_id`` under ``path`` with ``df`` (also split by ``by``)."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, *by)
        .parquet(path)
    )


def stored_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows stored by batches other than ``batch_id``."""
    stored = read_partitioned(spark, path)
    if stored is None:
        return None
    return stored.where(F.col(BATCH_COLUMN) != F.lit(batch_id))


def _repeated(batch_raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Hashes of the batch's rows that may be copies, of each other or of rows of ``stored``."""
    store = lambda hashes: materialize(hashes, f"{new_work_dir(batch_raw.sparkSession, 'copies')}/hashes")
    rows = None if stored is None else stored_source_rows(stored)
    return repeated_hashes(batch_raw, TRANSACTION_SOURCE_COLUMNS, store, rows)


def possible_copies(stored: DataFrame, batch_raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The source rows of ``stored`` whose hash a row of the batch has too: all its copies, hardly any others.

    Only hashes are shuffled for it. Those found are written, so that Spark knows how few they are.
    """
    repeated = _repeated(batch_raw, stored) if repeated is None else repeated
    return with_hashes(stored_source_rows(stored), TRANSACTION_SOURCE_COLUMNS, repeated)


def first_loads(batch_raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct source row of a batch that isn't ``stored``, with its earliest load time and raw text.

    Only rows that may have a copy are grouped; all others are taken as they are.
    """
    repeated = _repeated(batch_raw, stored)
    rows = batch_raw.select(*TRANSACTION_SOURCE_COLUMNS, F.col("ingested_at").alias("first_loaded"))
    single, rows = split_rows(rows, TRANSACTION_SOURCE_COLUMNS, repeated)
    rows = rows.withColumn("_stored", F.lit(False))
    if stored is not None:
        never = F.lit(None).cast(TimestampNTZType()).alias("first_loaded")
        rows = rows.unionByName(possible_copies(stored, batch_raw, repeated).select("*", never, F.lit(True).alias("_stored")))
    loads = rows.groupBy(*TRANSACTION_SOURCE_COLUMNS).agg(
        F.min("first_loaded").alias("first_loaded"), F.max("_stored").alias("_stored")
    )
    return single.unionByName(loads.where(~F.col("_stored")).drop("_stored"))


def append_new_transactions(spark: SparkSession, table: str, batch_raw: DataFrame, batch_id: int) -> DataFrame:
    """Add the rows of ``batch_raw`` that ``table`` does not hold; returns the added rows.

    A row equal to a stored row in the ten source columns adds nothing, so
    applying the same batch twice changes nothing.  The returned rows carry
    clean columns, the raw text of converted columns and ``first_loaded``.
    """
    stored = stored_before(spark, table, batch_id)
    if stored is not None:
        # one row per calendar month present in the batch, read from its raw rows: copies don't matter
        months = [r[0] for r in batch_raw.select(month_start("transaction_date")).distinct().collect()]
        month = F.col(MONTH_COLUMN).cast("date")
        touched = month.isin([m for m in months if m is not None])
        if None in months:
            touched = touched | month.isNull()
        stored = stored.where(touched)
    new = first_loads(batch_raw, stored).select(
        *TRANSACTION_SOURCE_COLUMNS, *[F.col(c).alias(t) for c, t in RAW_TEXT.items()], "first_loaded"
    ).withColumns(
        {
            "amount": parse_decimal("amount", 15, 2),
            "merchant_name": blank_to_null("merchant_name"),
            MONTH_COLUMN: month_start("transaction_date"),
        }
    )
    write_batch(new, table, batch_id, by=(MONTH_COLUMN,))
    added = read_stored(spark, table, CLEAN_TABLE).where(F.col(BATCH_COLUMN) == F.lit(batch_id))
    return added.drop(BATCH_COLUMN, MONTH_COLUMN)


def clean_view(table: DataFrame) -> DataFrame:
    """The ten clean columns of a stored table."""
    return table.select(*TRANSACTION_SOURCE_COLUMNS)


def merge_clean_batch(spark: SparkSession, table: str, batch_raw: DataFrame, batch_id: int) -> DataFrame:
    """Merge a landed batch of raw rows into the stored clean table; returns the whole table."""
    append_new_transactions(spark, table, batch_raw, batch_id)
    return clean_view(read_stored(spark, table, CLEAN_TABLE))

