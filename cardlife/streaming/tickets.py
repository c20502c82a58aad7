"""Streaming support tickets into a clean table and the daily open backlog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from cardlife.functions.columns import parse_decimal, parse_ymd_date
from cardlife.schemas import SUPPORT_TICKETS_RAW
from cardlife.streaming.store import read_stored, stored_before, write_batch

RAW_COLUMNS = [f.name for f in SUPPORT_TICKETS_RAW.fields]


def _handle_batch(table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*RAW_COLUMNS).dropDuplicates()
        stored = stored_before(spark, table, batch_id)
        if stored is not None:
            same = reduce(lambda a, b: a & b, [F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")) for c in RAW_COLUMNS])
            rows = rows.alias("b").join(stored.alias("s"), same, "left_anti")
        write_batch(rows, table, batch_id)

    return handle


def run_ticket_stream(spark: SparkSession, landing: str, out_root: str, files_per_batch: int = 1) -> StreamingQuery:
    """Append each batch's new distinct raw ticket rows to ``<out_root>/tickets``."""
    root = out_root.rstrip("/")
    stream = (
        spark.readStream.schema(SUPPORT_TICKETS_RAW).option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )
    return (
        stream.writeStream.foreachBatch(_handle_batch(f"{root}/tickets"))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_clean_tickets(spark: SparkSession, out_root: str) -> DataFrame:
    raw = read_stored(spark, f"{out_root.rstrip('/')}/tickets", SUPPORT_TICKETS_RAW).select(*RAW_COLUMNS)
    return raw.withColumns(
        {
            "resolved_date": parse_ymd_date("resolved_date"),
            "satisfaction_score": parse_decimal("satisfaction_score", 3, 1),
        }
    )


def ticket_backlog(tickets: DataFrame) -> DataFrame:
    """Per day from the first to the last creation date: opened, resolved and open tickets.

    A ticket is open on day ``x`` when ``created <= x`` and it is unresolved
    or ``x < resolved``; it stops being open on ``greatest(created, resolved)``.
    Running totals over the day spine give the open count.
    """
    created = tickets.where(F.col("created_date").isNotNull())
    spine = created.agg(F.min("created_date").alias("_a"), F.max("created_date").alias("_b")).select(
        F.explode(F.sequence("_a", "_b")).alias("day")
    )
    zero = F.lit(0).cast(LongType())
    opened = created.groupBy(F.col("created_date").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    resolved = tickets.where(F.col("resolved_date").isNotNull()).groupBy(F.col("resolved_date").alias("day")).agg(
        F.count(F.lit(1)).alias("resolved")
    )
    closes = (
        created.where(F.col("resolved_date").isNotNull())
        .groupBy(F.greatest("created_date", "resolved_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_closed"))
    )
    days = (
        spine.join(opened, "day", "left")
        .join(resolved, "day", "left")
        .join(closes, "day", "left")
        .select(
            "day",
            F.coalesce("opened", zero).alias("opened"),
            F.coalesce("resolved", zero).alias("resolved"),
            F.coalesce("_closed", zero).alias("_closed"),
        )
    )
    # one row per calendar day: a short table, so a running window over it is cheap
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "day",
        "opened",
        "resolved",
        (F.sum("opened").over(upto) - F.sum("_closed").over(upto)).cast(LongType()).alias("open_tickets"),
    )
