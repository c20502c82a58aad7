"""Invariants that hold on any input, and plan properties of every job."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from cardlife.operators import cleaning, cohorts, engagement
from cardlife.plans import jobs
from cardlife.plans.inputs import Inputs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_horizon_counts_are_ordered_and_one_row_per_company_row(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    feats = inputs.lifecycle_features
    bad = feats.where(
        (F.col("activation_14d_txns") > F.col("activation_30d_txns"))
        | (F.col("activation_30d_txns") > F.col("activation_45d_txns"))
        | (F.col("activation_45d_txns") > F.col("activation_60d_txns"))
    )
    assert bad.count() == 0
    assert feats.count() == inputs.companies.count()


def test_monthly_counts_sum_to_qualifying_rows(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    total = engagement.monthly_activity(inputs.qualifying).agg(F.sum("transactions")).first()[0]
    assert total == inputs.qualifying.count()


def test_cleaning_is_idempotent(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    once = inputs.companies
    assert _rows(cleaning.clean_companies(once)) == _rows(once)
    cards = inputs.raw("cards_raw")
    assert _rows(cleaning.drop_exact_duplicates(cleaning.drop_exact_duplicates(cards))) == _rows(
        cleaning.drop_exact_duplicates(cards)
    )


def test_early_averages_agree_with_the_feature_window(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    feats = inputs.churn_features
    early = cohorts.cohort_early_averages(cohorts.first_days_transactions(inputs.qualifying), feats)
    got = {r.churn_flag: (r.companies, r.avg_total_amount) for r in early.collect()}
    # the first-60-day rows are the activation window, so one feature row per company gives the same means
    per_company = feats.where(F.col("activation_60d_txns") > 0).select(
        "company_id", "churn_flag", "activation_60d_volume"
    ).distinct()
    want = {
        r.churn_flag: (r.n, r.mean)
        for r in per_company.groupBy("churn_flag")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("activation_60d_volume").cast("double")).alias("mean"))
        .collect()
    }
    for flag, (n, mean) in got.items():
        assert want[flag][0] == n
        assert want[flag][1] == pytest.approx(mean, rel=1e-9)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = _rows(jobs.lifecycle_features(spark, small_dir))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(jobs.lifecycle_features(spark, small_dir)) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


PLAN_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "root"]
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_have_no_python_udf_or_cartesian_product(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    plan = buf.getvalue()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


@pytest.mark.parametrize(
    "job",
    ["first_days_transactions", "churned_cohort_transactions", "retained_cohort_transactions", "cohort_early_averages", "category_spend_mix", "sample_transactions_by_company"],
)
def test_jobs_on_stored_spend_do_not_read_raw_transactions_again(spark, odd_dir, job):
    files = getattr(jobs, job)(spark, odd_dir).inputFiles()
    assert files and not [f for f in files if "transactions_raw" in f]
