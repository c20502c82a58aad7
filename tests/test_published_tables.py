"""Dashboards appear together or not at all; account states follow loads."""

import os

import pytest
from pyspark.sql import functions as F

from cardlife.plans import dashboards, jobs
from cardlife.plans.account_store import AccountStore
from cardlife.plans.inputs import Inputs
from tests.rows import D, companies, txns

SOURCES = {
    "business_health": "monthly_business_health",
    "engagement": "engagement_mix",
    "churn_risk": "risk_summary",
    "support": "monthly_support",
}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_figures_are_named_after_columns_and_labels(spark):
    month = D(2024, 1, 1)
    tables = {
        "business_health": spark.createDataFrame([(month, 7, None)], "period_date date, volume int, volume_growth double"),
        "engagement": spark.createDataFrame([(month, "High Engagement", 2), (None, "Low Engagement", 1)], "period_date date, engagement_label string, companies int"),
        "churn_risk": spark.createDataFrame([("0-14", "Healthy", 2), ("15-30", "Healthy", 3)], "life_cycle_bucket string, risk_label string, companies int"),
        "support": spark.createDataFrame([(None, 4)], "period_date date, tickets int"),
    }
    assert _rows(dashboards.dashboard_figures(tables, D(2024, 1, 31))) == [
        ("business_health", month, "volume", 7.0), ("business_health", month, "volume_growth", None),
        ("churn_risk", D(2024, 1, 31), "Healthy", 5.0), ("engagement", month, "High Engagement", 2.0),
    ]


def test_accounts_equal_a_full_computation_of_each_load(spark, small_dir, tmp_path):
    inputs = Inputs(spark, small_dir)
    raw, people = inputs.raw("transactions_raw"), inputs.companies
    early = F.col("ingested_at") < F.lit("2024-05-20").cast("timestamp_ntz")
    for table in ("companies_raw", "cards_raw", "support_tickets_raw"):
        os.makedirs(tmp_path / "first", exist_ok=True)
        os.symlink(os.path.join(small_dir, f"{table}.parquet"), tmp_path / "first" / f"{table}.parquet")
    raw.where(early).write.parquet(str(tmp_path / "first" / "transactions_raw.parquet"))

    def states(folder):
        flags = {r.company_id: r.churn_flag for r in Inputs(spark, folder).lifecycle_features.collect()}
        labels = {r.company_id: r.risk_label for r in jobs.early_risk(spark, folder).collect()}
        return {c: (flag, labels.get(c)) for c, flag in flags.items()}

    old, new = states(str(tmp_path / "first")), states(small_dir)
    changed = {c for c in new if old[c][0] != new[c][0] or (new[c][1] and new[c][1] != old[c][1])}
    managers = people.select("company_id", "account_manager").distinct().collect()
    want = sorted(((*m, old[m[0]][0], new[m[0]][0], old[m[0]][1], new[m[0]][1]) for m in managers if m[0] in changed), key=str)

    store = AccountStore(spark, str(tmp_path / "store"))
    store.load(raw.where(early), people, 0)
    got = _rows(store.load(raw.where(~early), people, 1))
    assert want and got == want
    assert _rows(store.load(raw.where(~early), people, 1)) == want  # the same load again
    assert _rows(store.load(raw.limit(0), people, 2)) == []
    assert _rows(store.load(raw.where(~early), people, 3)) == []  # rows that are stored already


def test_no_companies_give_no_alerts(spark, tmp_path):
    rows = txns(spark, [("T1", "A", D(2024, 1, 30), "5"), ("T2", "B", D(2024, 2, 1), "5")])
    assert _rows(AccountStore(spark, str(tmp_path)).load(rows, companies(spark, []), 0)) == []


def test_first_spend_alerts_the_account_manager(spark, tmp_path):
    people = companies(spark, [("A", "a", D(2024, 1, 1)), ("B", "b", D(2024, 1, 1))])
    store = AccountStore(spark, str(tmp_path))
    assert _rows(store.load(txns(spark, []), people, 0)) == []
    rows = [("T1", "A", D(2024, 1, 30), "5"), ("T2", "B", D(2024, 2, 1), "5")]  # February isn't complete
    assert _rows(store.load(txns(spark, rows), people, 1)) == [("A", "Manager A", "not_activated", "unchurned", None, "Medium Risk")]
