"""Rows that a stored clean table already holds are found without reading all of it into a join."""

import datetime as dt

from cardlife.session import new_work_dir
from cardlife.streaming.store import CLEAN_TABLE, append_new_transactions, possible_copies, read_stored
from tests.rows import txns

DAY = dt.date(2024, 5, 2)


def test_only_rows_that_a_batch_repeats_are_compared(spark):
    table = f"{new_work_dir(spark, 'stored')}/transactions"
    append_new_transactions(spark, table, txns(spark, [(f"T{i}", "C1", DAY, "12.5") for i in range(50)]), 0)
    batch = txns(spark, [("T1", "C1", DAY, "12.5"), ("T2", "C1", DAY, "12.50"), ("T99", None, DAY, None), ("T99", None, DAY, None)])
    copies = possible_copies(read_stored(spark, table, CLEAN_TABLE), batch)
    assert [(r["transaction_id"], r["amount"]) for r in copies.collect()] == [("T1", "12.5")]
    added = append_new_transactions(spark, table, batch, 1)
    assert sorted(r["transaction_id"] for r in added.collect()) == ["T2", "T99"]
    assert append_new_transactions(spark, table, batch, 2).count() == 0
