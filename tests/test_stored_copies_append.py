"""A batch is added to a stored clean table without grouping the rows that have no copy."""

import datetime as dt

from cardlife.streaming.store import first_loads
from tests.rows import txns

DAY = dt.date(2024, 5, 2)


def test_rows_without_a_copy_are_not_grouped(spark):
    raw = txns(spark, [("T1", "C1", DAY, "12.5"), ("T2", "C1", DAY, "3"), ("T2", "C1", DAY, "3")])
    loads = first_loads(raw)
    assert "LeftAnti" in loads._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["transaction_id"], r["first_loaded"]) for r in loads.collect()) == [
        ("T1", dt.datetime(2024, 8, 1)), ("T2", dt.datetime(2024, 8, 1)),
    ]
