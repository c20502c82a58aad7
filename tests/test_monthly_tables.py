"""Month tables, the sample of equal rows, and the resumed refresh, with small built cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cardlife.operators import approx, cleaning, engagement, reports
from cardlife.plans import refresh
from cardlife.plans.inputs import Inputs
from cardlife.schemas import TRANSACTION_SOURCE_COLUMNS
from tests.rows import txns

D = dt.date


def test_movements_of_active_companies(spark):
    days = [
        ("A", D(2024, 1, 3)), ("A", D(2024, 1, 9)), ("A", D(2024, 2, 1)), ("A", D(2024, 5, 1)),
        ("B", D(2024, 1, 31)), ("C", D(2024, 5, 2)), (None, D(2024, 3, 1)),
    ]
    out = reports.active_company_movements(spark.createDataFrame(days, "company_id string, transaction_date date"))
    assert out.columns == ["period_date", "active", "new", "continuing", "returning", "lapsed"]
    assert sorted(map(tuple, out.collect())) == [
        (D(2024, 1, 1), 2, 2, 0, 0, 0),
        (D(2024, 2, 1), 1, 0, 1, 0, 1),
        (D(2024, 3, 1), 0, 0, 0, 0, 1),
        (D(2024, 4, 1), 0, 0, 0, 0, 0),
        (D(2024, 5, 1), 2, 1, 0, 1, 0),
    ]


def test_label_changes_need_consecutive_months(spark):
    rows = [("A", D(2024, 1, 1), "High"), ("A", D(2024, 2, 1), "Low"), ("A", D(2024, 2, 1), "Low"),
            ("A", D(2024, 4, 1), "High"), ("B", D(2024, 3, 1), "High"), (None, D(2024, 4, 1), "Low")]
    labels = spark.createDataFrame(rows, "company_id string, period_date date, engagement_label string")
    assert [tuple(r) for r in engagement.engagement_label_transitions(labels).collect()] == [("High", "Low", 1)]


def test_activity_counts_each_card_once_and_no_null_card(spark):
    rows = [("T1", "A", D(2024, 1, 1), "1", "success", "purchase", "K1"),
            ("T2", "A", D(2024, 1, 9), "2", "success", "purchase", "K1"),
            ("T3", "A", D(2024, 1, 5), "4.50", "success", "purchase", None)]
    (row,) = engagement.monthly_activity(cleaning.clean_transactions(txns(spark, rows))).collect()
    assert (row.transactions, float(row.transaction_volume), row.active_cards) == (3, 7.5, 1)
    assert row.last_txn_in_month == D(2024, 1, 9)


def test_rows_that_cleaning_makes_equal_are_drawn_one_by_one(spark):
    # made up for this test: one amount written in 40 ways
    rows = [("T", "A", D(2024, 1, 1), "1." + "0" * n) for n in range(1, 41)]
    raw = txns(spark, rows).withColumn("source_hash", F.xxhash64(*TRANSACTION_SOURCE_COLUMNS))
    clean = cleaning.convert_transactions(raw)
    assert clean.drop("source_hash", "ingested_at").distinct().count() == 1
    drawn = {tuple(sorted(r.source_hash for r in approx.stratified_sample(clean, "company_id", seed=s).collect())) for s in (1, 2, 3)}
    assert all(len(set(d)) == 5 for d in drawn) and len(drawn) == 3


def test_engagement_reads_the_transactions_once(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    table = engagement.monthly_engagement(inputs.companies, inputs.stored_card_months)
    assert not [f for f in table.inputFiles() if "transactions_raw" in f]


def test_refresh_goes_on_in_the_folder_of_an_unfinished_run(spark, odd_dir, small_dir):
    base = tempfile.mkdtemp(prefix="refresh-runs-")
    first = refresh.run_folder(spark, odd_dir, base)
    spark.range(1).write.parquet(os.path.join(first, refresh.STAGES[0]))
    assert refresh.run_folder(spark, odd_dir, base) == first
    assert refresh.run_folder(spark, small_dir, base) != first
    spark.range(1).write.parquet(os.path.join(first, refresh.STAGES[-1]))
    assert refresh.run_folder(spark, odd_dir, base) not in (first, None)
