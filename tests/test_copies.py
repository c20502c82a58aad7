"""Exact copies are removed without moving or grouping the rows that have none."""

import datetime as dt

import pytest

from cardlife.operators import cleaning, copies
from cardlife.plans import refresh
from cardlife.schemas import CARDS_RAW, SUPPORT_TICKETS_RAW, TRANSACTION_SOURCE_COLUMNS
from tests.rows import companies, txns

DAY = dt.date(2024, 5, 2)
ROWS = [("T1", "C1", DAY, "12.5"), ("T1", "C1", DAY, "12.50"), ("T2", None, None, None), ("T2", None, None, None), ("T3", "C1", DAY, "1")]


@pytest.mark.parametrize("most_sent", [copies.MOST_SENT, 0])
def test_one_of_each_set_of_copies_stays(spark, tmp_path, monkeypatch, most_sent):
    monkeypatch.setattr(copies, "MOST_SENT", most_sent)

    def store(hashes):
        hashes.write.parquet(str(tmp_path / "hashes"))
        return spark.read.parquet(str(tmp_path / "hashes"))

    raw = txns(spark, ROWS + ROWS[:1])
    kept = copies.drop_copies(raw, TRANSACTION_SOURCE_COLUMNS, store)
    assert spark.read.parquet(str(tmp_path / "hashes")).count() == 2
    assert sorted((r["transaction_id"], r["amount"] or "") for r in kept.collect()) == [
        ("T1", "12.5"), ("T1", "12.50"), ("T2", ""), ("T3", "1"),
    ]


def test_a_refresh_groups_only_rows_that_may_have_copies(spark, tmp_path, monkeypatch):
    raw = txns(spark, ROWS)
    tables = {
        "companies_raw": companies(spark, [("C1", "A Ltd", DAY)]),
        "cards_raw": spark.createDataFrame([], CARDS_RAW),
        "transactions_raw": raw,
        "support_tickets_raw": spark.createDataFrame([], SUPPORT_TICKETS_RAW),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    plans, convert = [], cleaning.convert_transactions

    def convert_and_keep_plan(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return convert(rows)

    monkeypatch.setattr(cleaning, "convert_transactions", convert_and_keep_plan)
    refresh.churn_refresh(spark, str(tmp_path), str(tmp_path / "out"))
    assert "LeftAnti" in plans[0]
    assert spark.read.parquet(str(tmp_path / "out" / "clean_transactions")).count() == 4
