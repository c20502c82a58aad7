"""Transactions whose card or company is missing are found before any of them are cleaned."""

import datetime as dt

from cardlife.plans import jobs
from cardlife.schemas import SUPPORT_TICKETS_RAW
from tests.rows import cards, companies, txns

DAY = dt.date(2024, 1, 1)


def test_only_orphans_are_cleaned(spark, tmp_path):
    orphan = ("T2", "B", DAY, "2")
    tables = {
        "companies_raw": companies(spark, [("A", "A Ltd", DAY), (None, "?", DAY)]),
        "cards_raw": cards(spark, [("CD1", "A", DAY, "2024-01-01", "active")]),
        "transactions_raw": txns(
            spark, [("T1", "A", DAY, "1"), orphan, orphan, ("T3", None, DAY, "3"), ("T4", "A", DAY, "4", "success", "fee", "CD9")]
        ),
        "support_tickets_raw": spark.createDataFrame([], SUPPORT_TICKETS_RAW),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = jobs.foreign_key_violations(spark, str(tmp_path))
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [
        ("transactions", "card_id", "T4", "CD9"), ("transactions", "company_id", "T2", "B"),
    ]
