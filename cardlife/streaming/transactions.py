"""Streaming jobs over landed raw transaction files.

``run_transaction_stream`` reads the landing folder as a file stream (files
in arrival order, ``files_per_batch`` at a time) and for every micro-batch:

1. appends the batch's new clean rows to the clean table (copies of rows
   already stored, in this or any earlier batch, are dropped);
2. writes per-batch changes of the daily activity, the monthly business
   health and the qualifying company days (for idle-gap alerts).

Every output is a table partitioned by batch id; the ``current_*`` functions
fold the partitions into the maintained result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType

from cardlife.functions.columns import month_start
from cardlife.operators.scope import qualifies
from cardlife.schemas import TRANSACTIONS_RAW
from cardlife.streaming.store import (
    BATCH_COLUMN,
    CLEAN_TABLE,
    append_new_transactions,
    clean_view,
    read_partitioned,
    read_stored,
    write_batch,
)

# A month's figures close at 00:00 on this day of the following month (load time).
CLOSE_DAY = 3
IDLE_DAYS = 30

# Columns of the stored change tables, so that one without any row yet can be read.
_BATCH = f"{BATCH_COLUMN} long"
DAILY = f"company_id string, transaction_date date, transactions long, volume decimal(25,2), {_BATCH}"
MONTHLY = f"period_date date, volume decimal(25,2), transactions long, dropped_rows long, {_BATCH}"
MONTHLY_COMPANIES = f"period_date date, company_id string, {_BATCH}"
COMPANY_DAYS = f"company_id string, transaction_date date, {_BATCH}"
LATEST = f"latest_date date, {_BATCH}"
LOAD_MARKS = f"loaded_until timestamp_ntz, {_BATCH}"
CLOSED_MONTHS = f"period_date date, volume decimal(25,2), transactions long, active_companies long, {_BATCH}"
IDLE_STATE = f"company_id string, last_date date, alerted_from date, {_BATCH}"
ALERTS = f"company_id string, idle_from date, alert_date date, {_BATCH}"


class TransactionStreamPaths:
    """Folders of one stream's outputs and checkpoint, all below ``root``."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.root = root
        self.clean = f"{root}/clean_transactions"
        self.daily = f"{root}/daily_changes"
        self.monthly = f"{root}/monthly_changes"
        self.monthly_companies = f"{root}/monthly_company_changes"
        self.company_days = f"{root}/company_day_changes"
        self.latest = f"{root}/latest_date_changes"
        self.load_marks = f"{root}/load_marks"
        self.closed_months = f"{root}/closed_months"
        self.idle_state = f"{root}/idle_state"
        self.raised_alerts = f"{root}/raised_alerts"
        self.checkpoint = f"{root}/_checkpoint"


def _handle_batch(paths: TransactionStreamPaths):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = append_new_transactions(spark, paths.clean, batch, batch_id)
        ok = F.coalesce(qualifies(), F.lit(False)) & F.col("transaction_date").isNotNull()
        q = added.where(ok)
        write_batch(
            q.groupBy("company_id", "transaction_date").agg(
                F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("volume")
            ),
            paths.daily,
            batch_id,
        )
        period = month_start("transaction_date")
        close = F.date_add(F.add_months(period, 1), CLOSE_DAY - 1).cast("timestamp_ntz")
        counted = F.col("first_loaded") < close
        write_batch(
            q.groupBy(period.alias("period_date")).agg(
                F.sum(F.when(counted, F.col("amount"))).alias("volume"),
                F.count_if(counted).alias("transactions"),
                F.count_if(~counted).alias("dropped_rows"),
            ),
            paths.monthly,
            batch_id,
        )
        write_batch(
            q.where(counted & F.col("company_id").isNotNull())
            .select(period.alias("period_date"), "company_id")
            .distinct(),
            paths.monthly_companies,
            batch_id,
        )
        write_batch(q.select("company_id", "transaction_date").distinct(), paths.company_days, batch_id)
        write_batch(added.agg(F.max("transaction_date").alias("latest_date")), paths.latest, batch_id)
        write_batch(batch.agg(F.max("ingested_at").alias("loaded_until")), paths.load_marks, batch_id)
        _emit_closed_months(spark, paths, batch_id)
        _raise_idle_alerts(spark, paths, q.select("company_id", "transaction_date"), batch_id)

    return handle


def _raise_idle_alerts(spark: SparkSession, paths: "TransactionStreamPaths", days: DataFrame, batch_id: int) -> None:
    """Write the idle-gap alerts that the batch's qualifying ``days`` or its latest date newly raise.

    The state holds each company's last date and the last one that an alert was raised for. Only
    companies with new days have their gaps worked out again; of all others only those count whose
    last date has become too old. A late row can later close a gap that was already raised; the
    alerts of the whole stream are ``current_idle_alerts``.
    """
    as_of = read_stored(spark, paths.latest, LATEST).where(F.col(BATCH_COLUMN) <= batch_id).agg(F.max("latest_date")).first()[0]
    if as_of is None:
        return
    today, earlier = F.lit(as_of).cast(DateType()), F.col(BATCH_COLUMN) < batch_id
    same = lambda a, b: F.col(f"{a}.company_id").eqNullSafe(F.col(f"{b}.company_id"))
    changed = days.groupBy("company_id").agg(F.max("transaction_date").alias("last_date"))
    state = read_stored(spark, paths.idle_state, IDLE_STATE).where(earlier).groupBy("company_id")
    state = state.agg(F.max("last_date").alias("last_date"), F.max("alerted_from").alias("alerted_from"))
    due = (F.datediff(today, "last_date") > IDLE_DAYS) & ~F.coalesce(F.col("alerted_from") >= F.col("last_date"), F.lit(False))
    due = state.where(due).alias("s").join(changed.alias("c"), same("s", "c"), "left_anti")
    due = due.select("company_id", F.col("last_date").alias("idle_from"), F.date_add("last_date", IDLE_DAYS + 1).alias("alert_date"))

    stored = read_stored(spark, paths.company_days, COMPANY_DAYS).where(F.col(BATCH_COLUMN) <= batch_id)
    theirs = stored.alias("d").join(changed.alias("c"), same("d", "c"), "left_semi")
    gaps = idle_gaps(theirs, today).select("company_id", "idle_from", "alert_date")
    raised = read_stored(spark, paths.raised_alerts, ALERTS).where(earlier)
    known = same("g", "r") & (F.col("g.idle_from") == F.col("r.idle_from"))
    alerts = due.unionByName(gaps.alias("g").join(raised.alias("r"), known, "left_anti"))
    write_batch(alerts, paths.raised_alerts, batch_id)

    written = read_stored(spark, paths.raised_alerts, ALERTS).where(F.col(BATCH_COLUMN) == batch_id)
    none = F.lit(None).cast(DateType())
    news = changed.withColumn("alerted_from", none).unionByName(
        written.select("company_id", none.alias("last_date"), F.col("idle_from").alias("alerted_from"))
    )
    write_batch(news, paths.idle_state, batch_id)


def _month_close(period) -> F.Column:
    """00:00 on the third day of the following month, in load time."""
    return F.date_add(F.add_months(period, 1), CLOSE_DAY - 1).cast("timestamp_ntz")


def _emit_closed_months(spark: SparkSession, paths: "TransactionStreamPaths", batch_id: int) -> None:
    """Write, once, the figures of every month that closed by the latest load time seen.

    Rows of a month loaded after its close are dropped, so a closed month's
    counted figures are final when it is emitted.  Months emitted by earlier
    batches are not written again; a replayed batch rewrites only its own
    partition.
    """
    upto = F.col(BATCH_COLUMN) <= F.lit(batch_id)
    loaded_until = read_stored(spark, paths.load_marks, LOAD_MARKS).where(upto).agg(F.max("loaded_until")).first()[0]
    if loaded_until is None:
        return
    health = current_monthly_health(spark, paths.root, upto)
    closed = health.where(_month_close(F.col("period_date")) <= F.lit(loaded_until).cast("timestamp_ntz"))
    earlier = read_partitioned(spark, paths.closed_months)
    if earlier is not None:
        done = earlier.where(F.col(BATCH_COLUMN) < F.lit(batch_id)).select("period_date")
        closed = closed.join(done, "period_date", "left_anti")
    write_batch(closed.drop("dropped_rows"), paths.closed_months, batch_id)


def run_transaction_stream(
    spark: SparkSession, landing: str, out_root: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Process everything landed so far (``availableNow``), resuming from the checkpoint."""
    paths = TransactionStreamPaths(out_root)
    stream = (
        spark.readStream.schema(TRANSACTIONS_RAW).option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )
    return (
        stream.writeStream.foreachBatch(_handle_batch(paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def raised_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """Idle-gap alerts as they were raised, with the batch that raised them."""
    return read_stored(spark, TransactionStreamPaths(out_root).raised_alerts, ALERTS)


def emitted_months(spark: SparkSession, out_root: str) -> DataFrame:
    """The monthly figures emitted as each month closed, one row per closed month."""
    return read_stored(spark, TransactionStreamPaths(out_root).closed_months, CLOSED_MONTHS).drop(BATCH_COLUMN)


def current_clean_transactions(spark: SparkSession, out_root: str) -> DataFrame:
    return clean_view(read_stored(spark, TransactionStreamPaths(out_root).clean, CLEAN_TABLE))


def current_daily_activity(spark: SparkSession, out_root: str) -> DataFrame:
    """Per company and day: qualifying transactions and volume over all batches."""
    changes = read_stored(spark, TransactionStreamPaths(out_root).daily, DAILY)
    return changes.groupBy("company_id", "transaction_date").agg(
        F.sum("transactions").cast(LongType()).alias("transactions"),
        F.sum("volume").cast(DecimalType(25, 2)).alias("volume"),
    )


def current_monthly_health(spark: SparkSession, out_root: str, batches=None) -> DataFrame:
    """Per month: counted volume, transactions, active companies and rows dropped after closing.

    ``batches`` optionally restricts the changes read (a condition on the batch id).
    """
    paths = TransactionStreamPaths(out_root)
    keep = F.lit(True) if batches is None else batches
    sums = read_stored(spark, paths.monthly, MONTHLY).where(keep).groupBy("period_date").agg(
        F.sum("volume").cast(DecimalType(25, 2)).alias("volume"),
        F.sum("transactions").cast(LongType()).alias("transactions"),
        F.sum("dropped_rows").cast(LongType()).alias("dropped_rows"),
    )
    companies = (
        read_stored(spark, paths.monthly_companies, MONTHLY_COMPANIES)
        .where(keep)
        .select("period_date", "company_id")
        .distinct()
        .groupBy("period_date")
        .agg(F.count(F.lit(1)).alias("active_companies"))
    )
    out = sums.join(companies, "period_date", "left")
    return out.select(
        "period_date",
        "volume",
        "transactions",
        F.coalesce("active_companies", F.lit(0)).cast(LongType()).alias("active_companies"),
        "dropped_rows",
    )


def idle_gaps(company_days: DataFrame, as_of) -> DataFrame:
    """Gaps of more than 30 days between a company's qualifying dates, or before ``as_of``.

    One row per gap after date ``d``: ``alert_date = d + 31`` and the date the
    company spent again (null if it has not).  The window walks each
    company's distinct days, a list bounded by the calendar span.
    """
    days = company_days.select("company_id", "transaction_date").distinct()
    nxt = F.lead("transaction_date").over(Window.partitionBy("company_id").orderBy("transaction_date"))
    rows = days.withColumn("resumed_on", nxt)
    until = F.coalesce(F.col("resumed_on"), as_of)
    gaps = rows.where(F.datediff(until, F.col("transaction_date")) > IDLE_DAYS)
    return gaps.select(
        "company_id",
        F.col("transaction_date").alias("idle_from"),
        F.date_add("transaction_date", IDLE_DAYS + 1).alias("alert_date"),
        "resumed_on",
    )


def current_idle_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    paths = TransactionStreamPaths(out_root)
    latest = read_stored(spark, paths.latest, LATEST).agg(F.max("latest_date").alias("_as_of"))
    days = read_stored(spark, paths.company_days, COMPANY_DAYS)
    as_of = latest.first()["_as_of"]
    return idle_gaps(days, F.lit(as_of).cast(DateType()))
