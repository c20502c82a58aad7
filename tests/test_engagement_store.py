"""A stored engagement table that takes loads equals one computed from all rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cardlife.operators import cleaning, engagement, scope
from cardlife.plans.engagement_store import EngagementStore
from cardlife.plans.inputs import Inputs
from tests.rows import D, companies, txns


def _rows(df):
    return sorted((tuple(r) for r in df.select(*engagement.ENGAGEMENT_COLUMNS).collect()), key=str)


def _whole(companies, raw):
    clean = cleaning.clean_transactions(raw)
    qualifying = scope.qualifying_transactions(scope.drop_latest_month(clean, scope.month_bounds(clean)[1]))
    return engagement.monthly_engagement(companies, engagement.card_months(qualifying))


def test_loads_add_up_to_a_full_computation(spark, small_dir, tmp_path):
    inputs = Inputs(spark, small_dir)
    raw, store = inputs.raw("transactions_raw"), EngagementStore(spark, str(tmp_path))
    before = None
    for k, (a, b) in enumerate([(2022, 2024.25), (2024.25, 2024.5), (2024.5, 2030)]):
        day = F.year("ingested_at") + (F.month("ingested_at") - 1) / 12
        restated = store.load(raw.where((day >= a) & (day < b)), inputs.companies, k)
        want = _whole(inputs.companies, raw.where(day < b))
        assert _rows(store.engagement) == _rows(want)
        now = {(r.company_id, r.period_date): r.engagement_label for r in want.collect() if r.company_id}
        if before:
            last = max(m for _, m in before)
            changed = {(*k, before.get(k), label) for k, label in now.items() if k[1] <= last and before.get(k) != label}
            assert changed and {tuple(r) for r in restated.collect()} == changed
        before = now
    assert store.load(raw.where(day >= 2024.5), inputs.companies, 2).count() == 0
    assert _rows(store.engagement) == _rows(want)


def _files(folder):
    return {p: os.stat(os.path.join(d, p)).st_mtime_ns for d, _, names in os.walk(folder) for p in names if p.startswith("part-")}


def test_only_affected_months_are_written_again(spark, tmp_path):
    people = cleaning.clean_companies(companies(spark, [("A", "a", D(2024, 1, 1)), ("B", "b", D(2024, 1, 1))]))
    row = lambda i, who, month, card="K1": (f"T{i}", who, D(2024, month, 5), "10", "success", "purchase", card)
    store = EngagementStore(spark, str(tmp_path))
    first = [row(1, "A", 1), row(2, "A", 2), row(3, "B", 3), row(4, "B", 4), row(5, "B", 5)]
    assert store.load(txns(spark, first), people, 0).count() == 0
    files = _files(tmp_path / "engagement")
    # a late row with a new card of A: its month changes, and A's share of used cards in January
    restated = store.load(txns(spark, [row(6, "A", 2, "K2"), row(7, "A", 2, "K3")]), people, 1).collect()
    assert [tuple(r) for r in restated] == [("A", dt.date(2024, 1, 1), "High Engagement", "Low Engagement")]
    kept = {r[0] for r in store.engagement.where(F.month("period_date") > 2).select(F.input_file_name()).collect()}
    assert len(kept) == 2 and {os.path.basename(p) for p in kept} <= set(files)
    assert store.load(txns(spark, []), people, 2).count() == 0
