"""Churn threshold, early signals, tickets before churn and segments, on hand-built rows with literal answers."""

import datetime as dt

import pytest

from cardlife.operators import cleaning, features, scope, segments, signals, silences, support
from tests.rows import D, companies, tickets, txns

DAY = dt.timedelta(days=1)
START = D(2024, 1, 1)


def _days(spark, rows):
    return spark.createDataFrame([(who, START + n * DAY) for who, n in rows], "company_id string, transaction_date date")


def test_a_silence_counts_for_every_limit_that_it_exceeds(spark):
    # A is silent for days 1 to 9 and back on day 10; the silence after day 10 can't be watched long enough
    days = _days(spark, [("A", 0), ("A", 10), (None, 0)])
    found = {r.idle_days: tuple(r)[1:] for r in silences.churn_threshold_check(days, START + 70 * DAY).collect()}
    assert sorted(found) == list(range(1, 91))
    assert found[1] == (1, 1, 1.0) and found[8] == (1, 1, 1.0)
    assert found[9] == (0, 0, None) and found[90] == (0, 0, None)


def test_a_return_after_the_watched_days_is_none(spark):
    # back on day 70: a limit of 8 days is exceeded on day 9, a return counts until day 69
    found = {r.idle_days: tuple(r)[1:] for r in silences.churn_threshold_check(_days(spark, [("A", 0), ("A", 70)]), START + 75 * DAY).collect()}
    assert found[8] == (1, 0, 0.0) and found[9] == (1, 1, 1.0) and found[14] == (1, 1, 1.0) and found[15] == (0, 0, None)


@pytest.mark.parametrize("as_of", [None, START])
def test_without_silences_every_limit_has_its_row(spark, as_of):
    assert silences.churn_threshold_check(_days(spark, []), as_of).count() == 90


def test_only_tickets_of_active_companies_count(spark):
    day = lambda n: START + n * DAY
    rows = tickets(spark, [
        ("T1", "A", day(40), str(day(70)), None),  # solved on the last day that counts; A stops after day 69
        ("T2", "A", day(39), str(day(70)), None),  # solved a day late; A spends on the first of the last 30 days
        ("T3", "B", day(40), None, None),  # B spent 31 days before
        ("T4", "A", day(61), None, None),  # its 60 days aren't known yet
    ])
    days = _days(spark, [("A", 10), ("A", 69), ("A", 69), ("B", 9)])
    found = support.churn_after_tickets(cleaning.clean_tickets(rows), days, day(120)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(False, 1, 1, 0, 0.0), (True, 1, 1, 1, 1.0)]


def _features(spark, people, rows, as_of):
    daily = scope.company_daily_activity(cleaning.clean_transactions(txns(spark, rows)))
    return features.feature_base(people, daily, as_of)


def test_a_company_with_two_plans_counts_once_where_plans_are_totalled(spark):
    people = companies(spark, [("A", "a", START), ("B", "b", START)])
    other = people.where("company_id = 'A'").selectExpr("* except (plan)", "'Premium' as plan").select(*people.columns)
    people = cleaning.clean_companies(people.unionByName(other))
    rows = _features(spark, people, [("T1", "A", START, "5"), ("T2", "A", START, "6")], START + 50 * DAY)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in segments.segment_scorecard(rows).collect()}
    assert len(found) == 12
    assert found[0, 0, 0, None, None, None] == (2, 1, 1, 1.0, 2.0)
    assert found[0, 0, 1, None, None, "Free"] == (2, 1, 1, 1.0, 2.0)
    assert found[0, 0, 1, None, None, "Premium"] == (1, 1, 1, 1.0, 2.0)
    assert found[1, 1, 0, "Retail", "SMB", None] == (2, 1, 1, 1.0, 2.0)


def test_signals_compare_every_churned_with_every_retained_company(spark):
    people = cleaning.clean_companies(companies(spark, [(c, c, START) for c in "ABCD"]))
    late = START + 100 * DAY
    raw = txns(spark, [
        ("T1", "A", START, "10"), ("T2", "B", START, "20"), ("T3", "B", START + 20 * DAY, "5", "success", "purchase", "CD2"),
        ("T4", "C", START, "15"), ("T5", "C", START + 14 * DAY, "5"), ("T6", "C", late, "1"),
        ("T7", "A", START, "1", "declined"), ("T8", "D", late, "1"),  # D is still young
    ])
    days = signals.card_days(cleaning.clean_transactions(raw))
    rows = features.feature_base(people, signals.active_company_days(days), late)
    asked = cleaning.clean_tickets(tickets(spark, [("H1", "C", START, None, None), ("H2", "C", START - DAY, None, None)]))
    found = {(r[0], r[1]): tuple(r)[2:] for r in signals.early_signal_strength(signals.first_days_signals(rows, days, asked)).collect()}
    assert len(found) == 24 and {v[:2] for v in found.values()} == {(2, 1)}
    # A and B have churned, C is retained: 1 and 1 against 2 transactions, after 30 days 1 and 2
    assert found[14, "transactions"][2] == 1.0 and found[30, "transactions"][2] == 0.75
    assert found[14, "volume"][2] == 0.75 and found[60, "volume"][2] == 0.5
    assert found[14, "active_cards"][2] == 0.5 and found[30, "active_cards"][2] == 0.25
    assert found[14, "declines"][2] == 0.25 and found[14, "tickets"][2] == 1.0
    nobody = signals.first_days_signals(rows.limit(0), days, asked)
    assert {tuple(r)[2:] for r in signals.early_signal_strength(nobody).collect()} == {(0, 0, None)}
