"""Backtest and forecast against runs that know nothing but the past; the stored cohort comparison."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from cardlife.operators import backtest, features, forecast, risk
from cardlife.plans import comparison, jobs
from cardlife.plans.inputs import Inputs
from tests.rows import D, companies


def test_backtest_equals_a_run_for_each_month_end(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    daily, people = inputs.stored_daily, inputs.companies.cache()
    want = {}
    for end in (D(2023, 3, 31), D(2023, 7, 31), D(2024, 2, 29), D(2024, 3, 31)):
        then = features.lifecycle_features(people, daily.where(F.col("transaction_date") <= end), end)
        later = end + dt.timedelta(days=60)
        flags = features.lifecycle_features(people, daily.where(F.col("transaction_date") <= later), later)
        churned = {r.company_id for r in flags.where("churn_flag = 'churned'").collect()}
        labels = defaultdict(set)
        for r in risk.early_risk(then, risk.retained_benchmark(then)).collect():
            labels[r.risk_label].add(r.company_id)
        for label, ids in labels.items():
            n = len(ids & churned)
            want[end, label] = (len(ids), n, n / len(ids))
    rows = jobs.early_risk_backtest(spark, small_dir).collect()
    got = {(r.month_end, r.risk_label): (r.companies, r.churned_later, r.churn_rate) for r in rows}
    assert len(got) == len(rows) and len(want) > 8
    assert {k: v for k, v in got.items() if k[0] in {end for end, _ in want}} == want
    assert max(end for end, _ in got) == D(2024, 4, 30) - dt.timedelta(days=0 if inputs.as_of >= D(2024, 6, 29) else 30)


def _days(spark, rows):
    return spark.createDataFrame([(who, day, n, None) for who, day, n in rows], "company_id string, transaction_date date, transactions long, volume decimal(25,2)")


def test_backtest_labels_by_hand(spark):
    # M is mature and retained with 10 transactions; Y begins in March and stops, Z goes on
    rows = [("M", D(2024, 1, 1), 10), ("M", D(2024, 3, 20), 1), ("Y", D(2024, 3, 10), 3), ("Z", D(2024, 3, 28), 8), ("Z", D(2024, 5, 15), 1)]
    people = companies(spark, [(i, i, None) for i in "MYZ"])
    daily = _days(spark, rows)
    states = backtest.month_end_states(people, daily, D(2024, 6, 1))
    got = {tuple(r) for r in backtest.early_risk_backtest(states, daily).where("month_end = '2024-03-31'").collect()}
    assert got == {(D(2024, 3, 31), "High Risk", 1, 1, 1.0), (D(2024, 3, 31), "Healthy", 1, 0, 0.0)}


def _auc(rows):
    gone, here = ([r.score for r in rows if r.churned == y] for y in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in gone for b in here) / (len(gone) * len(here))


def test_forecast_ranks_companies_and_never_looks_ahead(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    daily, as_of = inputs.stored_daily, inputs.as_of
    before = as_of - dt.timedelta(days=31)

    def scores(rows):
        states = forecast.company_states(rows, forecast.scoring_days(as_of)).cache()
        return forecast.churn_forecast(states, as_of).collect()

    rows = scores(daily)
    known = [r for r in rows if r.scored_on == before]
    last = {r[0]: r[1] for r in daily.where(F.col("transaction_date") <= before).groupBy("company_id").agg(F.max("transaction_date")).collect()}
    assert {r.company_id for r in known} == {i for i, d in last.items() if i and (before - d).days <= 30}
    after = {r[0] for r in daily.where(F.col("transaction_date") > before).select("company_id").distinct().collect()}
    assert all(r.churned == (r.company_id not in after) for r in known)
    assert all(r.churned is None for r in rows if r.scored_on == as_of) and all(0 <= r.score <= 1 for r in rows)
    assert _auc(known) >= 0.7
    # without anything after the earlier day, its scores are the same
    past = {r.company_id: r.score for r in scores(daily.where(F.col("transaction_date") <= before)) if r.scored_on == before}
    assert {i: round(s, 9) for i, s in past.items()} == {r.company_id: round(r.score, 9) for r in known}


def test_forecast_with_nothing_to_learn_from(spark):
    rows = _days(spark, [("A", D(2024, 6, 1), 1), ("B", D(2024, 6, 29), 1), (None, D(2024, 6, 29), 1)])
    states = forecast.company_states(rows, forecast.scoring_days(D(2024, 6, 30)))
    got = {r.company_id: r.score for r in forecast.churn_forecast(states, D(2024, 6, 30)).collect()}
    assert set(got) == {"A", "B"} and 0 <= got["B"] < got["A"] < 1


def test_comparison_runs_again_on_the_stored_tables(spark, small_dir, tmp_path):
    first = sorted(map(tuple, jobs.cohort_comparison_report(spark, small_dir).collect()))
    comparison.store_comparison_tables(Inputs(spark, small_dir), str(tmp_path))
    again = comparison.cohort_comparison(spark, str(tmp_path))
    assert not [p for p in again.inputFiles() if small_dir in p]
    assert sorted(map(tuple, again.collect())) == first and len(first) == 7
    averages = {r.churn_flag: r for r in jobs.cohort_early_averages(spark, small_dir).collect()}
    values = {r[0]: r[1:] for r in first}
    churned, retained = (float(averages[f].avg_txn_count) for f in ("churned", "unchurned"))
    assert values["early_count"] == (churned, retained, 1 - churned / retained)
