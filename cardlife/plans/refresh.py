"""End-to-end refresh from the raw tables to the early-risk labels, resumable.

Every stage writes its table under ``out`` and marks it complete with
Spark's ``_SUCCESS`` file.  A rerun with the same ``out`` reads completed
stages back instead of recomputing them, so a run stopped part-way resumes
from the last written table.  Later stages read the written tables, never a
recomputation of earlier ones; in particular the latest month is dropped
once, from the stored clean transactions, and the trim is never applied to
its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cardlife.operators import cleaning, copies, engagement, features, quality, risk, scope, support
from cardlife.schemas import TRANSACTION_SOURCE_COLUMNS
from cardlife.session import new_work_dir
from cardlife.sources.raw import RAW_TABLES, raw_path, read_raw_table
from cardlife.sources.sinks import materialize

STAGES = [
    "clean_companies",
    "clean_cards",
    "clean_transactions",
    "clean_tickets",
    "key_checks",
    "trimmed_transactions",
    "qualifying_transactions",
    "company_daily_activity",
    "lifecycle_features",
    "retained_benchmark",
    "early_risk",
    "card_months",
    "company_month_engagement",
    "support_tickets_report",
]


def _done(spark: SparkSession, path: str) -> bool:
    """True once a stage's table was written completely (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def _stage(spark: SparkSession, out: str, name: str, build) -> DataFrame:
    path = f"{out.rstrip('/')}/{name}"
    if not _done(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_folder(spark: SparkSession, root: str, base: str) -> str:
    """Where to run a refresh of ``root`` below ``base``: its unfinished run's folder, or else a new one.

    Runs belong together if they read the same files by path, size and time of change. Only one
    may be at work at a time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = files.load([raw_path(root, name) for name in RAW_TABLES])
    mark = files.agg(F.hex(F.bit_xor(F.xxhash64("path", "modificationTime", "length")))).first()[0]
    run = 0
    while _done(spark, f"{base}/refresh-{mark}/{run}/{STAGES[-1]}"):
        run += 1
    return f"{base}/refresh-{mark}/{run}"


def churn_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run (or resume) every stage; returns the stored early-risk table."""

    def raw(name: str) -> DataFrame:
        return read_raw_table(spark, root, name)

    def clean_transactions() -> DataFrame:
        store = lambda hashes: materialize(hashes, f"{new_work_dir(spark, 'copies')}/hashes")
        rows = copies.drop_copies(raw("transactions_raw"), TRANSACTION_SOURCE_COLUMNS, store)
        return cleaning.convert_transactions(rows)

    companies = _stage(spark, out, "clean_companies", lambda: cleaning.clean_companies(raw("companies_raw")))
    cards = _stage(spark, out, "clean_cards", lambda: cleaning.clean_cards(raw("cards_raw")))
    txns = _stage(spark, out, "clean_transactions", clean_transactions)
    tickets = _stage(spark, out, "clean_tickets", lambda: cleaning.clean_tickets(raw("support_tickets_raw")))

    def orphans(column: str, parent: DataFrame) -> DataFrame:
        store = lambda keys: materialize(keys, f"{new_work_dir(spark, 'missing')}/{column}")
        rows = quality.rows_without_parent(txns, column, parent, store)
        return quality.foreign_key_violations(rows, "transaction_id", column, parent, column, "transactions")

    def key_checks() -> DataFrame:
        pk = [
            quality.primary_key_violations(companies, "company_id", "companies"),
            quality.primary_key_violations(cards, "card_id", "cards"),
            quality.primary_key_violations(txns, "transaction_id", "transactions"),
            quality.primary_key_violations(tickets, "ticket_id", "tickets"),
        ]
        fk = [
            quality.foreign_key_violations(cards, "card_id", "company_id", companies, "company_id", "cards"),
            orphans("card_id", cards),
            orphans("company_id", companies),
            quality.foreign_key_violations(tickets, "ticket_id", "company_id", companies, "company_id", "tickets"),
        ]
        rows = [
            df.select(F.lit("primary_key").alias("check"), "table_name", "key_value", F.col("n").cast("long"))
            for df in pk
        ] + [
            df.select(
                F.lit("foreign_key").alias("check"),
                F.col("child_table").alias("table_name"),
                "key_value",
                F.lit(1).cast("long").alias("n"),
            )
            for df in fk
        ]
        out_df = rows[0]
        for r in rows[1:]:
            out_df = out_df.unionByName(r)
        return out_df

    _stage(spark, out, "key_checks", key_checks)

    def trimmed() -> DataFrame:
        _, month, _ = scope.month_bounds(txns)
        return scope.drop_latest_month(txns, month)

    trimmed_df = _stage(spark, out, "trimmed_transactions", trimmed)
    qt = _stage(spark, out, "qualifying_transactions", lambda: scope.qualifying_transactions(trimmed_df))
    daily = _stage(spark, out, "company_daily_activity", lambda: scope.company_daily_activity(qt))

    def lifecycle() -> DataFrame:
        as_of: dt.date | None = trimmed_df.agg(F.max("transaction_date")).first()[0]
        return features.lifecycle_features(companies, daily, as_of)

    feats = _stage(spark, out, "lifecycle_features", lifecycle)
    bench = _stage(spark, out, "retained_benchmark", lambda: risk.retained_benchmark(feats))
    labels = _stage(spark, out, "early_risk", lambda: risk.early_risk(feats, bench))
    used = _stage(spark, out, "card_months", lambda: engagement.card_months(qt))
    _stage(spark, out, "company_month_engagement", lambda: engagement.monthly_engagement(companies, used))
    _stage(spark, out, "support_tickets_report", lambda: support.tickets_through(tickets))
    return labels
