"""Round trips, resumable refresh, restartable streams, idempotent merges and the churn model."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cardlife.operators import cleaning, merge
from cardlife.plans import jobs, refresh
from cardlife.schemas import TRANSACTION_SOURCE_COLUMNS
from cardlife.sources.raw import load_table, read_raw, read_raw_table
from cardlife.sources.sinks import materialize, register_views
from cardlife.streaming import tickets as ticket_stream
from cardlife.streaming import transactions as txn_stream
from cardlife.streaming.store import append_new_transactions, merge_clean_batch
from tests.rows import D, txns


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_raw_csv_reads_with_the_declared_schema_and_parquet_round_trips(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "cards.csv")
    with open(path, "w") as f:
        f.write("card_id,company_id,cardholder_name,card_type,issued_date,activation_date,status,card_limit\n")
        f.write("C1,CO1,Ann,Virtual,2024-01-02,,inactive,500\n")
        f.write("C2,CO1,Bo,Physical,2024-01-03,2024-1-9,active,\n")
    cards = read_raw(spark, "cards_raw", path, fmt="csv")
    got = {r.card_id: (r.activation_date, r.card_limit) for r in cards.collect()}
    assert got == {"C1": (None, 500), "C2": ("2024-1-9", None)}
    raw = read_raw_table(spark, small_dir, "companies_raw")
    folder = tempfile.mkdtemp(prefix="rt-")
    stored = materialize(raw, os.path.join(folder, "companies"))
    assert _multiset(stored) == _multiset(raw)
    assert _multiset(load_table(spark, folder, "companies")) == _multiset(raw)
    register_views(spark, {"stored_companies": stored})
    assert spark.sql("SELECT count(*) AS n FROM stored_companies").first().n == raw.count()


def test_load_raw_tables_stores_every_row(spark, small_dir):
    counts = {r.table_name: r.rows for r in jobs.load_raw_tables(spark, small_dir).collect()}
    for name, n in counts.items():
        assert n == read_raw_table(spark, small_dir, name).count()


def test_refresh_resumes_from_written_stages(spark, small_dir):
    full = tempfile.mkdtemp(prefix="refresh-full-")
    first = _multiset(refresh.churn_refresh(spark, small_dir, full))
    partial = tempfile.mkdtemp(prefix="refresh-partial-")
    # a run stopped after the clean tables: write only those stages
    for name, entity, fn in (("clean_companies", "companies_raw", cleaning.clean_companies),
                             ("clean_transactions", "transactions_raw", cleaning.clean_transactions)):
        fn(read_raw_table(spark, small_dir, entity)).write.parquet(os.path.join(partial, name))
    assert _multiset(refresh.churn_refresh(spark, small_dir, partial)) == first
    # a rerun over a complete folder reads everything back and changes nothing
    assert _multiset(refresh.churn_refresh(spark, small_dir, full)) == first
    trimmed = spark.read.parquet(os.path.join(full, "trimmed_transactions"))
    assert trimmed.agg(F.max("transaction_date")).first()[0] < dt.date(2024, 7, 1)


def _land(spark, df, folder, slots):
    ordered = df.orderBy("ingested_at", *TRANSACTION_SOURCE_COLUMNS).collect()
    size = -(-len(ordered) // slots)
    for i in range(slots):
        part = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"b{i:03d}"))


def test_transaction_stream_restarts_without_loss_or_duplicates(spark, small_dir):
    raw = read_raw_table(spark, small_dir, "transactions_raw").where(F.col("company_id") < "CO000000040")
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    early = raw.where(F.col("ingested_at") < F.lit(dt.datetime(2024, 3, 1)))
    late = raw.where(F.col("ingested_at") >= F.lit(dt.datetime(2024, 3, 1)))
    _land(spark, early, landing, 2)
    txn_stream.run_transaction_stream(spark, landing, out).awaitTermination()
    # the stream stops; more files land; it starts again from its checkpoint
    _land(spark, late, os.path.join(landing, "later"), 2)
    txn_stream.run_transaction_stream(spark, landing, out).awaitTermination()
    assert _multiset(txn_stream.current_clean_transactions(spark, out)) == _multiset(cleaning.clean_transactions(raw))
    # every month emitted at its close carries its final counted figures, and only once
    final = {r.period_date: r for r in txn_stream.current_monthly_health(spark, out).collect()}
    emitted = txn_stream.emitted_months(spark, out).collect()
    assert emitted and len({r.period_date for r in emitted}) == len(emitted)
    for r in emitted:
        f = final[r.period_date]
        assert (r.volume, r.transactions, r.active_companies) == (f.volume, f.transactions, f.active_companies)
    # every alert of the whole stream was raised by some batch as the stream advanced, once
    raised = [(r.company_id, r.idle_from) for r in txn_stream.raised_alerts(spark, out).collect()]
    assert len(raised) == len(set(raised))
    final_alerts = {(r.company_id, r.idle_from) for r in txn_stream.current_idle_alerts(spark, out).collect()}
    assert final_alerts and final_alerts <= set(raised)


def test_rerunning_a_batch_changes_nothing(spark):
    rows = [("T1", "CO1", D(2024, 1, 5), "10.0"), ("T1", "CO1", D(2024, 1, 5), "10.00"), ("T2", "CO1", D(2024, 1, 6), "5")]
    batch = txns(spark, rows)
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "clean")
    append_new_transactions(spark, table, batch.limit(1), 0)
    append_new_transactions(spark, table, batch, 1)
    append_new_transactions(spark, table, batch, 1)
    once = _multiset(merge_clean_batch(spark, table, batch, 2))
    assert once == _multiset(cleaning.clean_transactions(batch))


def test_latest_state_is_independent_of_batches(spark, small_dir):
    raw = read_raw_table(spark, small_dir, "transactions_raw")
    whole = merge.latest_state(raw)
    cut = F.lit(dt.datetime(2024, 2, 1))
    state = merge.merge_latest_state(None, raw.where(F.col("ingested_at") >= cut))
    state = merge.merge_latest_state(state, raw.where(F.col("ingested_at") < cut))
    state = merge.merge_latest_state(state, raw.where(F.col("ingested_at") < cut))
    assert _multiset(state) == _multiset(whole)


def test_ticket_backlog_counts_open_days(spark):
    from tests.rows import tickets

    raw = tickets(spark, [("K1", "CO1", D(2024, 1, 1), "2024-01-03", None), ("K2", "CO1", D(2024, 1, 2), None, None),
                          ("K3", "CO1", D(2024, 1, 4), "2024-01-02", None)])
    got = [tuple(r) for r in ticket_stream.ticket_backlog(cleaning.clean_tickets(raw)).orderBy("day").collect()]
    assert got == [(D(2024, 1, 1), 1, 0, 1), (D(2024, 1, 2), 1, 1, 2), (D(2024, 1, 3), 0, 1, 1), (D(2024, 1, 4), 1, 0, 1)]


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_model_separates_classes_and_scores_from_the_stored_model(spark, small_dir):
    scored = jobs.churn_model_training(spark, small_dir).collect()
    assert all(0.0 <= r.score <= 1.0 for r in scored)
    assert _auc([(r.score, r.label) for r in scored]) >= 0.6
    young = jobs.churn_score_new_accounts(spark, small_dir).collect()
    assert young and all(0.0 <= r.churn_score <= 1.0 for r in young)
