"""Quantiles, global positions, copies, sampling and survival against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlife.functions.ordering import with_global_position
from cardlife.functions.quantiles import exact_quantiles
from cardlife.functions.ranks import cumulative_counts
from cardlife.operators import approx, cohorts, quality, reports


def test_quantiles_of_one_two_three_ten(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 10)], "g string, v double")
    r = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "m": 0.5, "q3": 0.75}).first()
    assert (r.q1, r.m, r.q3) == (1.75, 2.5, 4.75)


def test_quantiles_match_numpy_on_random_groups(spark):
    rng = random.Random(3)
    rows = [(f"g{rng.randint(0, 4)}", float(rng.choice([rng.randint(0, 20), rng.random() * 100]))) for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: (r.a, r.b, r.c) for r in exact_quantiles(df, ["g"], "v", {"a": 0.25, "b": 0.5, "c": 0.9}).collect()}
    for g in got:
        vals = np.array([v for k, v in rows if k == g])
        want = np.percentile(vals, [25, 50, 90])
        assert got[g] == pytest.approx(tuple(want), rel=1e-12, abs=1e-9)


def test_box_stats_whiskers_and_outlier(spark):
    rows = [(f"C{i}", "churned", v, float(v)) for i, v in enumerate((1, 2, 3, 10))]
    feats = spark.createDataFrame(rows, "company_id string, churn_flag string, activation_60d_txns bigint, activation_60d_volume double")
    r = cohorts.cohort_box_stats(feats).where(F.col("metric") == "activation_60d_txns").first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (1.75, 2.5, 4.75, 1.0, 3.0, 1)


def test_global_position_follows_the_order_over_many_partitions(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "n int, k string").repartition(9)
    out = with_global_position(df, [F.col("n").desc(), F.col("k")]).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.n, r.k, r.position) for r in sorted(out, key=lambda r: r.position)] == [
        (n, k, i + 1) for i, (n, k) in enumerate(want)
    ]


def test_surplus_copies_numbers_large_copy_sets_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPY_CHUNK", 3)
    rows = [("a", 1)] * 8 + [("b", 2)] * 2 + [("c", 3)]
    df = spark.createDataFrame(rows, "x string, y int")
    got = sorted((r.x, r.rn) for r in quality.surplus_copies(df, ["x", "y"]).collect())
    assert got == [("a", n) for n in range(2, 9)] + [("b", 2)]


def test_stratified_sample_sizes_and_membership(spark):
    rows = []
    for company, n in (("A", 3), ("B", 5), ("C", 6), ("D", 749), ("E", 1200)):
        rows += [(company, f"{company}{i}", i) for i in range(n)]
    df = spark.createDataFrame(rows, "company_id string, tid string, v int").repartition(5)
    sample = approx.stratified_sample(df, "company_id", seed=11).collect()
    sizes = Counter(r.company_id for r in sample)
    assert sizes == {"A": 3, "B": 5, "C": 5, "D": 7, "E": 12}
    assert len({r.tid for r in sample}) == len(sample)
    assert {r.tid for r in sample} <= {t for _, t, _ in rows}
    again = approx.stratified_sample(df.repartition(3), "company_id", seed=11).collect()
    assert sorted(r.tid for r in again) == sorted(r.tid for r in sample)


def test_kaplan_meier_matches_hand_computation(spark):
    import datetime as dt

    first = dt.date(2024, 1, 1)
    # (days from first to last, churned?, age)
    obs = [(0, True, 100), (0, True, 100), (9, True, 100), (0, False, 31), (50, False, 60), (5, False, 40)]
    rows = [(f"C{i}", first, first + dt.timedelta(days=d), "churned" if c else "unchurned", age) for i, (d, c, age) in enumerate(obs)]
    feats = spark.createDataFrame(rows, "company_id string, first_txn_date date, last_txn_date date, churn_flag string, days_since_first_txn int")
    got = [(r.day, r.at_risk, r.events, r.survival) for r in reports.retention_survival_curve(feats).orderBy("day").collect()]
    times = [(d + 31 if c else age, c) for d, c, age in obs]
    surv, want = 1.0, []
    for t in sorted({t for t, c in times if c}):
        at_risk = sum(1 for u, _ in times if u >= t)
        ev = sum(1 for u, c in times if u == t and c)
        surv *= 1 - ev / at_risk
        want.append((t, at_risk, ev, surv))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])


def test_approximate_quantiles_stay_within_rank_error(spark):
    rng = random.Random(9)
    vals = [round(rng.lognormvariate(3, 1), 2) for _ in range(5000)]
    df = spark.createDataFrame([("x", v) for v in vals], "category string, amount double")
    r = approx.approx_quantiles(df, ["category"], "amount", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).first()
    s = sorted(vals)
    for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        assert q in vals
        lo, hi = s.index(q), len(s) - 1 - s[::-1].index(q)
        assert min(abs(lo - p * len(s)), abs(hi - p * len(s))) <= 0.01 * len(s) or lo <= p * len(s) <= hi


def test_top_merchants_normalises_names(spark):
    rows = [("T1", " shop a "), ("T2", "SHOP A"), ("T3", "shop b"), ("T4", None)]
    df = spark.createDataFrame(rows, "transaction_id string, merchant_name string")
    got = [(r.merchant, r.est_count) for r in approx.top_merchants(df, 5).collect()]
    assert got == [("SHOP A", 2), ("SHOP B", 1)]


def test_running_counts_of_one_group_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(5000).selectExpr("'a' as g", "id as v", "1L as w")
        got = cumulative_counts(rows, ["g"], "v", "w").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert all(r["_upto"] == r.v + 1 and r["_n"] == 5000 for r in got) and len(got) == 5000
    assert len({r.task for r in got}) > 4
