"""Streams, merges and estimates that begin with nothing to store."""

import datetime as dt
import tempfile

import pytest

from cardlife.operators.approx import approx_monthly_active_companies
from cardlife.schemas import TRANSACTIONS_RAW
from cardlife.sources.raw import bind_schema
from cardlife.streaming import transactions as stream
from cardlife.streaming.store import merge_clean_batch


def raw_row(number: int, status: str = "success") -> dict:
    """A made-up raw transaction."""
    day = dt.date(2024, 1, 1) + dt.timedelta(days=number)
    row = {f.name: "x" for f in TRANSACTIONS_RAW.fields}
    row |= {"transaction_id": f"TX{number}", "transaction_date": day, "amount": "5.00", "status": status}
    return row | {"transaction_type": "purchase", "ingested_at": dt.datetime(2024, 1, 2) + dt.timedelta(days=number)}


def raw_rows(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in TRANSACTIONS_RAW.fields) for r in rows], TRANSACTIONS_RAW)


def test_stream_whose_first_batch_has_no_qualifying_row(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out = f"{work}/landing", f"{work}/out"
    raw_rows(spark, [raw_row(0, "declined")]).coalesce(1).write.parquet(landing)
    stream.run_transaction_stream(spark, landing, out).awaitTermination()
    assert stream.current_monthly_health(spark, out).collect() == []
    assert stream.current_daily_activity(spark, out).collect() == []
    assert stream.current_idle_alerts(spark, out).collect() == []
    assert stream.current_clean_transactions(spark, out).count() == 1
    raw_rows(spark, [raw_row(1), raw_row(2)]).coalesce(1).write.mode("append").parquet(landing)
    stream.run_transaction_stream(spark, landing, out).awaitTermination()
    (month,) = stream.current_monthly_health(spark, out).collect()
    assert (month["transactions"], month["active_companies"]) == (2, 1)


def test_merge_after_an_empty_first_batch(spark):
    table = f"{tempfile.mkdtemp(prefix='merge-')}/clean"
    assert merge_clean_batch(spark, table, raw_rows(spark, []), 0).collect() == []
    assert merge_clean_batch(spark, table, raw_rows(spark, [raw_row(1), raw_row(1)]), 1).count() == 1


def test_small_months_are_counted_exactly(spark):
    rows = [(dt.date(2024, month, 1 + k % 28), f"C{k}") for month, n in ((1, 90), (2, 40_000)) for k in range(n)]
    found = approx_monthly_active_companies(spark.createDataFrame(rows * 2, "transaction_date date, company_id string"))
    small, large = (r["active_companies_est"] for r in found.orderBy("period_date").collect())
    assert small == 90
    assert large == pytest.approx(40_000, rel=0.05)


def test_a_file_with_too_many_columns_is_refused(spark):
    wide = raw_rows(spark, [raw_row(1)]).selectExpr("*", "1 as more")
    with pytest.raises(ValueError, match="expected"):
        bind_schema(wide, "transactions_raw")
