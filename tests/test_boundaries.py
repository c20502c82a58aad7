"""Boundary cases of the cleaning, scope, feature, risk and engagement rules, with literal answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardlife.operators import cleaning, engagement, features, quality, risk, scope, support
from tests.rows import D, cards, companies, tickets, txns


def test_company_in_two_letter_cases_becomes_one_row(spark):
    raw = companies(spark, [("CO1", "Acme Ltd", D(2024, 1, 1)), ("CO1", "  ACME LTD ", D(2024, 1, 1))])
    out = cleaning.clean_companies(raw).collect()
    assert [r.company_name for r in out] == ["ACME LTD"]


def test_sharp_s_upper_cases_fully(spark):
    raw = companies(spark, [("CO1", "Straße", D(2024, 1, 1))])
    assert cleaning.clean_companies(raw).first().company_name == "STRASSE"


def test_amount_written_two_ways_keeps_both_rows_and_breaks_the_key(spark):
    raw = txns(spark, [("T1", "CO1", D(2024, 1, 5), "10.0"), ("T1", "CO1", D(2024, 1, 5), "10.00")])
    clean = cleaning.clean_transactions(raw)
    assert sorted(r.amount for r in clean.collect()) == [Decimal("10.00"), Decimal("10.00")]
    pk = quality.primary_key_violations(clean, "transaction_id", "transactions").collect()
    assert [(r.key_value, r.n) for r in pk] == [("T1", 2)]


def test_blank_and_impossible_dates_become_null_and_only_the_impossible_is_reported(spark):
    raw = cards(spark, [("C1", "CO1", D(2024, 1, 1), "", "inactive"), ("C2", "CO1", D(2024, 1, 1), "2024-02-30", "active"),
                        ("C3", "CO1", D(2024, 1, 1), "2024-3-5", "active")])
    clean = {r.card_id: r.activation_date for r in cleaning.clean_cards(raw).collect()}
    assert clean == {"C1": None, "C2": None, "C3": D(2024, 3, 5)}
    bad = quality.unparseable_dates(raw, "activation_date", "card_id", "cards_raw").collect()
    assert [(r.row_id, r.value) for r in bad] == [("C2", "2024-02-30")]


def test_latest_month_is_dropped_even_when_complete(spark):
    raw = txns(spark, [("T1", "CO1", D(2024, 6, 30), "5"), ("T2", "CO1", D(2024, 7, 1), "5"), ("T3", "CO1", D(2024, 7, 31), "5")])
    latest, month, before = scope.month_bounds(raw)
    assert (latest, month, before) == (D(2024, 7, 31), D(2024, 7, 1), D(2024, 6, 30))
    kept = scope.drop_latest_month(cleaning.clean_transactions(raw), month).collect()
    assert [r.transaction_id for r in kept] == ["T1"]


def test_only_positive_successful_purchases_qualify(spark):
    raw = txns(spark, [("T1", "CO1", D(2024, 1, 1), None), ("T2", "CO1", D(2024, 1, 1), "0"), ("T3", "CO1", D(2024, 1, 1), "-4"),
                       ("T4", "CO1", D(2024, 1, 1), "0.01"), ("T5", "CO1", D(2024, 1, 1), "3", "SUCCESS", "Purchase"),
                       ("T6", "CO1", D(2024, 1, 1), "3", " success"), ("T7", "CO1", D(2024, 1, 1), "3", "success", "refund")])
    kept = scope.qualifying_transactions(cleaning.clean_transactions(raw)).collect()
    assert sorted(r.transaction_id for r in kept) == ["T4", "T5"]


def test_declined_latest_row_still_sets_as_of(spark):
    raw = txns(spark, [("T1", "CO1", D(2024, 5, 3), "5"), ("T2", "CO1", D(2024, 5, 20), "5", "declined"), ("T3", "CO1", D(2024, 6, 2), "5")])
    assert scope.month_bounds(raw)[2] == D(2024, 5, 20)


def _features(spark, comp_rows, txn_rows, as_of):
    qt = scope.qualifying_transactions(cleaning.clean_transactions(txns(spark, txn_rows)))
    comp = cleaning.clean_companies(companies(spark, comp_rows))
    return {r.company_id: r for r in features.feature_base(comp, scope.company_daily_activity(qt), as_of).collect()}


def test_kyb_window_counts_days_zero_to_twenty_nine(spark):
    kyb = D(2024, 1, 10)
    rows = [(f"T{i}", "CO1", kyb + dt.timedelta(days=o), "5") for i, o in enumerate([-1, 0, 29, 30])]
    f = _features(spark, [("CO1", "A", kyb)], rows, D(2024, 3, 1))
    assert f["CO1"].kyb_30d_txns == 2
    assert f["CO1"].first_txn_date == kyb - dt.timedelta(days=1)


def test_activation_horizons_and_first_day_variant(spark):
    first = D(2024, 1, 1)
    rows = [(f"T{i}", "CO1", first + dt.timedelta(days=o), "5") for i, o in enumerate([0, 0, 14, 15, 60, 61])]
    f = _features(spark, [("CO1", "A", first)], rows, D(2024, 6, 1))["CO1"]
    assert (f.activation_14d_txns, f.activation_30d_txns, f.activation_45d_txns, f.activation_60d_txns) == (3, 4, 4, 5)
    assert f.activation_60d_txns_after_first_day == 3
    assert f.activation_60d_volume == Decimal("25.00")


def test_idle_days_and_active_count(spark):
    as_of = D(2024, 6, 30)
    comp = [("CO1", "A", D(2024, 1, 1)), ("CO2", "B", D(2024, 1, 1)), ("CO3", "C", D(2024, 1, 1))]
    rows = [("T1", "CO1", as_of - dt.timedelta(days=29), "5"), ("T2", "CO2", as_of - dt.timedelta(days=30), "5"),
            ("T3", "CO3", as_of - dt.timedelta(days=31), "5")]
    f = _features(spark, comp, rows, as_of)
    assert [f[c].churn_flag for c in ("CO1", "CO2", "CO3")] == ["unchurned", "unchurned", "churned"]
    days = scope.company_daily_activity(cleaning.clean_transactions(txns(spark, rows)))
    assert features.active_company_count(days, as_of).first().active_companies == 1


def test_lifecycle_buckets_and_early_stage(spark):
    as_of = D(2024, 6, 30)
    ages = [14, 15, 30, 31, 45, 46, 60, 61]
    comp = [(f"CO{a}", "A", D(2024, 1, 1)) for a in ages]
    rows = [(f"T{a}", f"CO{a}", as_of - dt.timedelta(days=a), "5") for a in ages]
    f = _features(spark, comp, rows, as_of)
    assert [f[f"CO{a}"].life_cycle_bucket_sort for a in ages] == [1, 2, 2, 3, 3, 4, 4, None]
    assert [f[f"CO{a}"].is_early_stage for a in ages] == [1, 1, 1, 1, 1, 1, 1, 0]


def test_company_without_spend_keeps_its_row(spark):
    f = _features(spark, [("CO1", "A", D(2024, 1, 1)), ("CO2", "B", D(2024, 1, 1))], [("T1", "CO1", D(2024, 2, 1), "5")], D(2024, 6, 30))
    r = f["CO2"]
    assert (r.activation_60d_txns, r.activation_60d_volume, r.is_early_stage, r.kyb_30d_txns) == (0, Decimal("0.00"), 0, 0)
    assert (r.first_txn_date, r.days_since_first_txn, r.life_cycle_bucket, r.churn_flag) == (None, None, None, "not_activated")


def _lifecycle_rows(spark, rows):
    schema = "company_id string, company_name string, days_since_first_txn int, life_cycle_bucket string, " \
             "activation_14d_txns bigint, activation_30d_txns bigint, activation_45d_txns bigint, activation_60d_txns bigint, " \
             "activation_60d_volume decimal(25,2), days_since_last_txn int, is_early_stage int, churn_flag string"
    return spark.createDataFrame(rows, schema)


def test_benchmark_rounds_half_up(spark):
    feats = _lifecycle_rows(spark, [("A", "a", 90, None, 2, 2, 2, 2, Decimal(1), 1, 0, "unchurned"),
                                    ("B", "b", 90, None, 3, 3, 3, 3, Decimal(1), 1, 0, "unchurned")])
    assert risk.retained_benchmark(feats).first().benchmark_60d == 3


def test_risk_labels_against_a_benchmark_of_ten(spark):
    mature = [("M", "m", 200, None, 10, 10, 10, 10, Decimal(1), 1, 0, "unchurned")]
    young = [(f"Y{i}", "y", 50, "46-60", 0, 0, 0, n, Decimal(1), idle, 1, "unchurned")
             for i, (n, idle) in enumerate([(8, 7), (8, 8), (6, 14), (5, 0), (20, 15)])]
    feats = _lifecycle_rows(spark, mature + young)
    out = {r.company_id: r.risk_label for r in risk.early_risk(feats, risk.retained_benchmark(feats)).collect()}
    assert [out[f"Y{i}"] for i in range(5)] == ["Healthy", "Medium Risk", "Medium Risk", "High Risk", "High Risk"]


def test_risk_labels_without_a_benchmark(spark):
    feats = _lifecycle_rows(spark, [("Y1", "y", 5, "0-14", 3, 3, 3, 3, Decimal(1), 0, 1, "unchurned"),
                                    ("Y2", "y", 20, "15-30", 3, 3, 3, 3, Decimal(1), 15, 1, "churned")])
    out = {r.company_id: (r.benchmark, r.risk_label) for r in risk.early_risk(feats, risk.retained_benchmark(feats)).collect()}
    assert out == {"Y1": (None, "Medium Risk"), "Y2": (None, "High Risk")}


def test_utilization_and_peer_average_round_exactly(spark):
    rows = [(f"T{i}", "CO1", D(2024, 1, 2), "1", "success", "purchase", f"C{i}") for i in range(200)]
    rows += [(f"U{i}", "CO1", D(2024, 2, 2), "1", "success", "purchase", f"C{i}") for i in range(57)]
    qt = cleaning.clean_transactions(txns(spark, rows))
    util = engagement.card_utilization(companies(spark, [("CO1", "A", D(2024, 1, 1))]), engagement.monthly_activity(qt), engagement.activated_cards(qt))
    got = {r.period_date: r.card_utilization for r in util.collect()}
    assert got[D(2024, 2, 1)] == Decimal("0.29")

    act = spark.createDataFrame([(f"CO{i}", D(2024, 1, 1), 2 if i < 51 else 1) for i in range(101)],
                                "company_id string, period_date date, transactions bigint")
    assert engagement.monthly_peer_average(act).first().avg_txns_month == Decimal("1.50")


def test_engagement_thresholds_on_rounded_utilization(spark):
    # 100 cards ever used; in January each company uses 71, 70, 40 or 39 of them, at the peer average
    rows = []
    for co, used in (("A", 71), ("B", 70), ("C", 40), ("D", 39)):
        rows += [(f"{co}h{i}", co, D(2024, 2, 3), "1", "success", "purchase", f"{co}{i}") for i in range(100)]
        rows += [(f"{co}j{i}", co, D(2024, 1, 3), "1", "success", "purchase", f"{co}{i}") for i in range(used)]
    comp = companies(spark, [(c, c, D(2023, 1, 1)) for c in "ABCD"])
    out = engagement.monthly_engagement(comp, engagement.card_months(cleaning.clean_transactions(txns(spark, rows))))
    jan = {r.company_id: (r.card_utilization, r.engagement_label) for r in out.where(F.col("period_date") == D(2024, 1, 1)).collect()}
    # the January peer average is 55; only companies at or above it can be high
    assert jan["A"] == (Decimal("0.71"), "High Engagement")
    assert jan["B"] == (Decimal("0.70"), "Medium Engagement")
    assert jan["C"] == (Decimal("0.40"), "Medium Engagement")
    assert jan["D"] == (Decimal("0.39"), "Low Engagement")


def test_ticket_cutoff_keeps_unresolved_and_through_june(spark):
    raw = tickets(spark, [("K1", "CO1", D(2024, 6, 1), None, "4"), ("K2", "CO1", D(2024, 6, 1), "2024-06-30", "n/a"),
                          ("K3", "CO1", D(2024, 6, 1), "2024-7-1", " 4.0")])
    clean = cleaning.clean_tickets(raw)
    sat = {r.ticket_id: r.satisfaction_score for r in clean.collect()}
    assert sat == {"K1": Decimal("4.0"), "K2": None, "K3": Decimal("4.0")}
    kept = {r.ticket_id: r.resolution_days for r in support.tickets_through(clean).collect()}
    assert kept == {"K1": None, "K2": 29}
