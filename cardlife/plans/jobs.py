"""Complete jobs, each from a folder of raw tables to one result table.

Every function takes ``(spark, root)``: ``root`` holds the raw tables as
``<root>/<name>.parquet``.  Jobs that store tables write them under a new
folder below the session's checkpoint root and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardlife.operators import approx, backtest, cleaning, cohorts, engagement, features, forecast, keys, model, quality
from cardlife.operators import reports, risk, scope, segments, signals, silences
from cardlife.operators import support
from cardlife.operators import cards as card_ops
from cardlife.plans import comparison, dashboards, refresh
from cardlife.plans.inputs import Inputs
from cardlife.schemas import RAW_KEYS, TRANSACTION_SOURCE_COLUMNS
from cardlife.session import lasting_root, new_work_dir
from cardlife.sources.raw import RAW_TABLES
from cardlife.sources.sinks import materialize, register_views

#: Stands in for the as-of date of a folder without dated transactions.
NO_DATE = dt.date(1970, 1, 1)

# ---------------------------------------------------------------- loading


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the four raw tables unchanged; one row per table with the rows stored.

    A stored table whose row count differs from its input's is an error.
    """
    inputs = Inputs(spark, root)
    out = new_work_dir(spark, "raw")
    counts = []
    for name in RAW_TABLES:
        stored = materialize(inputs.raw(name), f"{out}/{name}")
        rows, read = stored.count(), inputs.raw(name).count()
        if rows != read:
            raise RuntimeError(f"{name}: stored {rows} rows of {read}")
        counts.append((name, rows))
    schema = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])
    return spark.createDataFrame(counts, schema)


# ---------------------------------------------------------------- cleaning


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return materialize(df, f"{new_work_dir(spark, name)}/{name}")


def _store_clean(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Write one clean table with its audit reports beside it; return the stored table.

    Reports (computed from the stored table): key violations, references
    without a parent, the raw-to-clean reconciliation and, for cards and
    tickets, the date texts that do not parse.
    """
    raw_name, key = CLEAN_TABLES[name]
    folder = new_work_dir(spark, f"clean_{name}")
    stored = materialize(_clean(inputs, name), f"{folder}/{name}")
    quality.primary_key_violations(stored, key, name).write.parquet(f"{folder}/primary_key_violations")
    quality.reconcile(inputs.raw(raw_name), stored, key, name).write.parquet(f"{folder}/reconcile")
    parents = {
        "cards": [("company_id", inputs.companies, "company_id")],
        "transactions": [("card_id", inputs.cards, "card_id"), ("company_id", inputs.companies, "company_id")],
        "tickets": [("company_id", inputs.companies, "company_id")],
    }.get(name, [])
    if parents:
        _union(
            [quality.foreign_key_violations(stored, key, col, parent, pkey, name) for col, parent, pkey in parents]
        ).write.parquet(f"{folder}/foreign_key_violations")
    dates = {"cards": "activation_date", "tickets": "resolved_date"}.get(name)
    if dates:
        bad = quality.unparseable_dates(inputs.raw(raw_name), dates, key, raw_name)
        bad.write.parquet(f"{folder}/unparseable_dates")
    return stored


def clean_companies(spark: SparkSession, root: str) -> DataFrame:
    return _store_clean(spark, Inputs(spark, root), "companies")


def clean_cards(spark: SparkSession, root: str) -> DataFrame:
    return _store_clean(spark, Inputs(spark, root), "cards")


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _store_clean(spark, Inputs(spark, root), "transactions")


def clean_tickets(spark: SparkSession, root: str) -> DataFrame:
    return _store_clean(spark, Inputs(spark, root), "tickets")


def enforce_keys(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean tables with their keys enforced; one row per table with what became of its rows."""
    inputs, folder = Inputs(spark, root), new_work_dir(spark, "keys")
    tables = {name: _clean(inputs, name) for name in keys.KEYS}
    return keys.enforce_keys(tables, lambda df, name: materialize(df, f"{folder}/{name}"))


# ---------------------------------------------------------------- scope


def trim_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, Inputs(spark, root).trimmed, "transactions_trimmed")


def qualifying_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).qualifying


def as_of_date(spark: SparkSession, root: str) -> DataFrame:
    return scope.as_of_frame(spark, Inputs(spark, root).as_of)


def company_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, Inputs(spark, root).daily, "company_daily_activity")


# ---------------------------------------------------------------- features


def lifecycle_features(spark: SparkSession, root: str) -> DataFrame:
    df = Inputs(spark, root).lifecycle_features
    register_views(spark, {"lifecycle_features": df})
    return df


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    df = Inputs(spark, root).churn_features
    register_views(spark, {"churn_features": df})
    return df


def churn_features_untrimmed(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).feature_base_all.select(*features.CHURN_COLUMNS)


def full_history_features(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).feature_base_all.select(*features.FULL_HISTORY_COLUMNS)


def company_activation(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return features.company_activation(inputs.companies, inputs.active_days_all)


def kyb_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every company row with its qualifying transactions in the 30 days from KYB approval, 0 if none."""
    inputs = Inputs(spark, root)
    return inputs.feature_base_all.select("company_id", "company_name", "kyb_approval_date", "kyb_30d_txns")


def kyb_window_ranking(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return features.kyb_window_ranking(inputs.companies, inputs.daily_all)


def activation_counts_after_first_day(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return features.activation_counts_after_first_day(inputs.companies, inputs.daily_all)


def churn_distribution(spark: SparkSession, root: str) -> DataFrame:
    return features.churn_distribution(Inputs(spark, root).churn_features)


def rank_by_activation(spark: SparkSession, root: str) -> DataFrame:
    return features.rank_by_activation(Inputs(spark, root).lifecycle_features)


def active_company_count(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return features.active_company_count(inputs.active_days_all, inputs.latest_date)


# ---------------------------------------------------------------- early risk


def retained_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return risk.retained_benchmark(Inputs(spark, root).lifecycle_features)


def early_risk(spark: SparkSession, root: str) -> DataFrame:
    feats = Inputs(spark, root).stored_lifecycle_features
    df = risk.early_risk(feats, risk.retained_benchmark(feats))
    register_views(spark, {"early_engagement_companies": df})
    return df


def peer_percentile_rank(spark: SparkSession, root: str) -> DataFrame:
    return risk.peer_percentile_rank(Inputs(spark, root).stored_lifecycle_features)


# ---------------------------------------------------------------- engagement


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return engagement.monthly_activity(Inputs(spark, root).qualifying)


def activated_cards(spark: SparkSession, root: str) -> DataFrame:
    return engagement.activated_cards(Inputs(spark, root).qualifying_copies)


def card_utilization(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    cards = inputs.stored_card_months
    rows = engagement.card_utilization(
        inputs.companies, engagement.company_months(cards), engagement.activated_cards(cards)
    )
    return rows.select(
        "period_date", "company_id", "company_name", "active_cards", "activated_cards", "card_utilization"
    )


def monthly_peer_average(spark: SparkSession, root: str) -> DataFrame:
    return engagement.monthly_peer_average(engagement.monthly_activity(Inputs(spark, root).qualifying))


def monthly_engagement(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    df = engagement.monthly_engagement(inputs.companies, inputs.stored_card_months)
    register_views(spark, {"company_month_engagement": df})
    return df


def engagement_mix(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return engagement.engagement_mix(engagement.monthly_engagement(inputs.companies, inputs.stored_card_months))


def engagement_label_transitions(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return engagement.engagement_label_transitions(
        engagement.monthly_engagement(inputs.companies, inputs.stored_card_months)
    )


def engagement_streaks(spark: SparkSession, root: str) -> DataFrame:
    """How long each company stays in one engagement label, month after month."""
    inputs = Inputs(spark, root)
    return engagement.engagement_streaks(engagement.monthly_engagement(inputs.companies, inputs.stored_card_months))


# ---------------------------------------------------------------- audits


CLEAN_TABLES = {
    "companies": ("companies_raw", "company_id"),
    "cards": ("cards_raw", "card_id"),
    "transactions": ("transactions_raw", "transaction_id"),
    "tickets": ("support_tickets_raw", "ticket_id"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _union([quality.key_profile(inputs.raw(t), RAW_KEYS[t], t) for t in RAW_TABLES])


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(Inputs(spark, root).raw("transactions_raw"), "transaction_id")


def duplicate_key_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_rows(Inputs(spark, root).raw("transactions_raw"), "transaction_id")


def surplus_copies(spark: SparkSession, root: str) -> DataFrame:
    return quality.surplus_copies(Inputs(spark, root).raw("transactions_raw"), TRANSACTION_SOURCE_COLUMNS)


def blank_counts(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _union([quality.blank_counts(inputs.raw(t), t) for t in RAW_TABLES])


def blank_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.blank_rows(Inputs(spark, root).raw("transactions_raw"), "amount")


def lowest_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.lowest_values(Inputs(spark, root).raw("transactions_raw"), "amount", "transaction_id", 10)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_counts(Inputs(spark, root).raw("transactions_raw"), "transaction_type")


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_values(Inputs(spark, root).raw("transactions_raw"), "status")


def unparseable_dates(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    cards = quality.unparseable_dates(inputs.raw("cards_raw"), "activation_date", "card_id", "cards_raw")
    tickets = quality.unparseable_dates(
        inputs.raw("support_tickets_raw"), "resolved_date", "ticket_id", "support_tickets_raw"
    )
    return cards.unionByName(tickets)


def _clean(inputs: Inputs, name: str) -> DataFrame:
    return {
        "companies": inputs.companies,
        "cards": inputs.cards,
        "transactions": inputs.transactions,
        "tickets": inputs.tickets,
    }[name]


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _union(
        [quality.primary_key_violations(_clean(inputs, n), key, n) for n, (_, key) in CLEAN_TABLES.items()]
    )


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows without a parent; of the transactions, only those that refer to a missing one are cleaned."""
    inputs = Inputs(spark, root)
    c, k, s, raw = inputs.companies, inputs.cards, inputs.tickets, inputs.raw("transactions_raw")

    def orphans(column: str, raw_parent: str) -> DataFrame:
        store = lambda keys: _store(spark, keys, f"missing_{column}")
        return cleaning.clean_transactions(quality.rows_without_parent(raw, column, inputs.raw(raw_parent), store))

    return _union(
        [
            quality.foreign_key_violations(k, "card_id", "company_id", c, "company_id", "cards"),
            quality.foreign_key_violations(
                orphans("card_id", "cards_raw"), "transaction_id", "card_id", k, "card_id", "transactions"
            ),
            quality.foreign_key_violations(
                orphans("company_id", "companies_raw"), "transaction_id", "company_id", c, "company_id", "transactions"
            ),
            quality.foreign_key_violations(s, "ticket_id", "company_id", c, "company_id", "tickets"),
        ]
    )


def reconcile_clean(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _union(
        [
            quality.reconcile(inputs.raw(raw), _clean(inputs, n), key, n)
            for n, (raw, key) in CLEAN_TABLES.items()
        ]
    )


# ---------------------------------------------------------------- support


def tickets_through_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, support.tickets_through(Inputs(spark, root).tickets), "support_tickets_report")


def recent_tickets(spark: SparkSession, root: str) -> DataFrame:
    return support.recent_tickets(Inputs(spark, root).tickets)


def recent_tickets_by_type(spark: SparkSession, root: str) -> DataFrame:
    return support.recent_tickets_by_type(Inputs(spark, root).tickets)


def monthly_support(spark: SparkSession, root: str) -> DataFrame:
    return support.monthly_support(support.tickets_through(Inputs(spark, root).tickets))


def monthly_support_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Monthly support figures split by ticket priority."""
    return support.monthly_support(support.tickets_through(Inputs(spark, root).tickets), by=["priority"])


def support_by_agent(spark: SparkSession, root: str) -> DataFrame:
    return support.support_by_agent(support.tickets_through(Inputs(spark, root).tickets))


def ticket_load_by_churn_flag(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return support.ticket_load_by_churn_flag(inputs.churn_features, support.tickets_through(inputs.tickets))


def tickets_before_churn(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return support.tickets_before_churn(inputs.lifecycle_features, inputs.tickets)


def churn_after_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Which support problems, solved or not, are followed by companies that stop spending."""
    inputs = Inputs(spark, root)
    return support.churn_after_tickets(inputs.tickets, inputs.qualifying_copies, inputs.as_of)


# ---------------------------------------------------------------- cohorts


def _spend_with_features(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """The stored qualifying transactions and the churn features made from them: one pass over the raw rows."""
    spend = inputs.stored_qualifying
    return spend, features.churn_features(inputs.companies, scope.company_daily_activity(spend), inputs.as_of)


def first_days_transactions(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.first_days_transactions(Inputs(spark, root).stored_qualifying)


def churned_cohort_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying transactions of the companies flagged churned, for drill-down."""
    return cohorts.cohort_transactions(*_spend_with_features(Inputs(spark, root)), "churned")


def retained_cohort_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying transactions of the companies flagged as retained, for drill-down."""
    return cohorts.cohort_transactions(*_spend_with_features(Inputs(spark, root)), "unchurned")


def cohort_lifetime_averages(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    daily = inputs.stored_daily
    rows = features.feature_base(inputs.companies, daily, inputs.as_of).select(*features.CHURN_COLUMNS)
    return cohorts.cohort_lifetime_averages(daily, rows)


def cohort_early_averages(spark: SparkSession, root: str) -> DataFrame:
    spend, rows = _spend_with_features(Inputs(spark, root))
    return cohorts.cohort_early_averages(cohorts.first_days_transactions(spend), rows)


def cohort_describe(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_describe(Inputs(spark, root).stored_churn_features)


def cohort_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_box_stats(Inputs(spark, root).stored_churn_features)


def cohort_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole cohort comparison, from tables stored first."""
    folder = new_work_dir(spark, "comparison")
    comparison.store_comparison_tables(Inputs(spark, root), folder)
    return comparison.cohort_comparison(spark, folder)


def early_engagement_gap(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.early_engagement_gap(Inputs(spark, root).churn_features)


def category_spend_mix(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.category_spend_mix(*_spend_with_features(Inputs(spark, root)))


# ---------------------------------------------------------------- reports


def early_risk_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What became of companies with each early-risk label, for every month end."""
    inputs = Inputs(spark, root)
    states = backtest.month_end_states(inputs.companies, inputs.stored_daily, inputs.as_of or NO_DATE)
    return backtest.early_risk_backtest(_store(spark, states, "month_end_states"), inputs.stored_daily)


def churn_threshold_check(spark: SparkSession, root: str) -> DataFrame:
    """How many companies come back after exceeding each possible limit of idle days."""
    inputs = Inputs(spark, root)
    return silences.churn_threshold_check(inputs.active_days, inputs.as_of)


def early_signal_strength(spark: SparkSession, root: str) -> DataFrame:
    """How soon, and by which signals, churned companies can be told from retained ones."""
    inputs = Inputs(spark, root)
    days = _store(spark, signals.card_days(inputs.attempts), "card_days")
    rows = features.feature_base(inputs.companies, signals.active_company_days(days), inputs.as_of)
    rows = _store(spark, rows, "features")
    values = signals.first_days_signals(rows, days, inputs.tickets)
    return signals.early_signal_strength(_store(spark, values, "signals"))


def segment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """In which industries, company sizes and plans customers activate and churn."""
    return segments.segment_scorecard(Inputs(spark, root).feature_base)


def monthly_business_health(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_business_health(Inputs(spark, root).qualifying)


def active_company_movements(spark: SparkSession, root: str) -> DataFrame:
    """Why the number of active companies changed from month to month."""
    return reports.active_company_movements(Inputs(spark, root).active_days)


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.currency_exposure(Inputs(spark, root).qualifying)


def activation_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.activation_cohort_retention(Inputs(spark, root).stored_active_days)


def monthly_churn_history(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return reports.monthly_churn_history(inputs.companies, inputs.stored_active_days, inputs.as_of)


def retention_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    return reports.retention_survival_curve(Inputs(spark, root).lifecycle_features)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrival_report(Inputs(spark, root).raw("transactions_raw"))


def onboarding_activation_lag(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return reports.onboarding_activation_lag(features.company_activation(inputs.companies, inputs.active_days_all))


def decline_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.decline_rates(Inputs(spark, root).trimmed)


def risk_summary(spark: SparkSession, root: str) -> DataFrame:
    feats = Inputs(spark, root).stored_lifecycle_features
    return reports.risk_summary(risk.early_risk(feats, risk.retained_benchmark(feats)))


def company_360(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    feats = inputs.stored_lifecycle_features
    return reports.company_360(
        feats,
        support.tickets_through(inputs.tickets),
        engagement.monthly_engagement(inputs.companies, inputs.stored_card_months),
        risk.early_risk(feats, risk.retained_benchmark(feats)),
    )


def account_manager_portfolio(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    feats = inputs.stored_lifecycle_features
    return reports.account_manager_portfolio(
        inputs.companies, feats, risk.early_risk(feats, risk.retained_benchmark(feats))
    )


def card_activation_funnel(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return card_ops.card_activation_funnel(inputs.cards, inputs.qualifying_copies)


def dormant_cards(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return card_ops.dormant_cards(inputs.cards, inputs.qualifying_copies, inputs.as_of)


# ---------------------------------------------------------------- approximate and sampled


def approx_monthly_active_companies(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_active_companies(Inputs(spark, root).qualifying_copies)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_amount_quantiles(Inputs(spark, root).qualifying)


def approx_cohort_describe(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_cohort_describe(Inputs(spark, root).stored_churn_features)


def approx_top_merchants(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_merchants(Inputs(spark, root).qualifying)


def sample_transactions_by_company(spark: SparkSession, root: str) -> DataFrame:
    rows = _store(spark, Inputs(spark, root).qualifying_with_source, "qualifying")
    return approx.stratified_sample(rows, "company_id").drop("source_hash")


# ---------------------------------------------------------------- model


def churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Scores of companies active on the as-of date, and of a day whose outcome is known."""
    inputs = Inputs(spark, root)
    states = forecast.company_states(inputs.daily, forecast.scoring_days(inputs.as_of or NO_DATE))
    return forecast.churn_forecast(_store(spark, states, "company_states"), inputs.as_of or NO_DATE)


def churn_model_training(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    path = f"{new_work_dir(spark, 'churn_model')}/model"
    return model.churn_model_training(inputs.stored_features, path)


def churn_score_new_accounts(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    path = f"{new_work_dir(spark, 'churn_model')}/model"
    model.fit_churn_model(inputs.stored_features, path)
    return model.churn_score_new_accounts(inputs.stored_features, path)


def company_segments(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    feats = inputs.stored_lifecycle_features
    base = feats.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.max("activation_60d_txns").alias("activation_60d_txns"),
        F.max("activation_60d_volume").alias("activation_60d_volume"),
        F.max("days_since_last_txn").alias("days_since_last_txn"),
    )
    tickets = support.company_ticket_totals(support.tickets_through(inputs.tickets)).select(
        "company_id", F.col("_tickets").alias("tickets")
    )
    profile = base.join(tickets, "company_id", "left").withColumn("tickets", F.coalesce("tickets", F.lit(0)))
    return model.company_segments(profile)


# ---------------------------------------------------------------- end to end


def publish_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Store and publish the tables behind the four dashboards; returns their figures."""
    inputs, folder = Inputs(spark, root), new_work_dir(spark, "dashboards")
    dashboards.publish(spark, dashboards.dashboard_tables(inputs), inputs.as_of, folder)
    return dashboards.dashboard_figures(*dashboards.published(spark, folder))


def churn_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables to early-risk labels, every intermediate table written.

    A run over the same files that was stopped part-way is resumed; a finished one is not reused.
    """
    return refresh.churn_refresh(spark, root, refresh.run_folder(spark, root, lasting_root(spark)))
