"""Tests for model quality on holdout data and for feature leakage."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_list, sort_array, when

from tallyhouse import schemas
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.models import (
    anomalies,
    failures,
    forecast,
    purchases,
    recommendations,
    segments,
)
from tallyhouse.queries import predictions
from tallyhouse.queries.defaults import FORECAST_CUTOFF, TRAINING_CUTOFF
from tallyhouse.queries.definitions import get_query_sql
from tallyhouse.schemas import ENTITY_KEY, USER_KEY
from tallyhouse.sources.dataset import Dataset
from tests.builders import at, event, make_df, session, transaction
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    open_database,
    get_physical_plan,
    collect_sorted_rows,
)

LABELLED_SESSIONS_SQL = f"""
    SELECT project, user_id, id, first_successful_transaction NOTNULL AS paid, created_at
    FROM user_sessions JOIN ({get_query_sql("session_overview")}) USING (project, user_id, id)
"""
HOLDOUT_LABELS_SQL = f"""
    SELECT * EXCLUDE created_at FROM ({LABELLED_SESSIONS_SQL}) WHERE created_at >= '{TRAINING_CUTOFF}'
"""
HOLDOUT_OUTCOMES_SQL = f"""
    SELECT project, user_id, id, success FROM user_transactions
    WHERE created_at >= '{TRAINING_CUTOFF}'
"""
USER_COUNTS_SQL = f"""
    SELECT project, user_id, n_sessions, n_events, n_payments
    FROM ({get_query_sql("user_lifetime_value")})
"""
FORECAST_HOURS_SQL = f"""
    WITH hours AS ({get_query_sql("hourly_temperatures")})
    SELECT location, a.hour_start, a.temp AS actual_temp, b.temp AS earlier_temp
    FROM hours AS a JOIN hours AS b USING (location)
    WHERE a.hour_start >= '{FORECAST_CUTOFF}' AND b.hour_start = a.hour_start - INTERVAL 6 HOUR
"""
POPULARITY_BASELINE_SQL = f"""
    WITH seen AS (
      SELECT DISTINCT project, user_id, page_id FROM user_events
      WHERE created_at < '{TRAINING_CUTOFF}'
    ),
    popularity AS (
      SELECT id AS page_id, (SELECT count(*) FROM seen WHERE page_id = id) AS n FROM site_pages
    )
    SELECT project, user_id,
           row_number() OVER (PARTITION BY project, user_id ORDER BY n DESC, page_id)::INT AS place,
           page_id
    FROM (SELECT * FROM (SELECT DISTINCT project, user_id FROM seen), popularity)
    ANTI JOIN seen USING (project, user_id, page_id)
    QUALIFY place <= 10
"""


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with open_database(data_dir) as database:
        return database.sql(sql).df()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def count_visited_recommendations(
    data_dir: str, recommended: pd.DataFrame, cutoff_op: str
) -> int:
    visits_sql = (
        "SELECT DISTINCT project, user_id, page_id FROM user_events WHERE created_at"
    )
    return len(
        recommended.merge(
            run_sql(data_dir, f"{visits_sql} {cutoff_op} '{TRAINING_CUTOFF}'")
        )
    )


def test_purchase_model_beats_base_rate_and_can_be_reloaded(
    spark, large_data, tmp_path
):
    result = predictions.session_purchase_model(spark, large_data, str(tmp_path))
    assert_matches_sql(result.drop("probability"), HOLDOUT_LABELS_SQL, large_data)
    scored = result.toPandas()
    labelled = run_sql(large_data, LABELLED_SESSIONS_SQL)
    base_rate = labelled.paid[labelled.created_at < TRAINING_CUTOFF].mean()
    assert area_under_roc(scored.probability, scored.paid) >= 0.69
    brier_scores = [
        ((prob - scored.paid) ** 2).mean() for prob in (scored.probability, base_rate)
    ]
    assert brier_scores[0] < brier_scores[1]

    dataset = Dataset(spark, large_data)
    classifier = purchases.PURCHASE_CLASSIFIER
    model = classifier.load(spark, f"{tmp_path}/session_purchase_model")
    features_df = purchases.purchase_features(
        dataset.sessions, dataset.events, dataset.transactions
    )
    holdout_df = features_df.where(
        col("created_at") >= timestamp_literal(TRAINING_CUTOFF)
    )
    rescored_df = classifier.score(model, holdout_df, "probability")
    assert_rows(rescored_df.select(result.columns), collect_sorted_rows(result))


def test_purchase_features_do_not_leak_current_session_payments(spark):
    sessions = make_df(spark, schemas.SESSIONS, [session(1, 1, "10:00", "10:20")])
    events = make_df(spark, schemas.EVENTS, [event(1, 1, "10:05", name="checkout")])
    prior_payments = [transaction(1, 1, "09:59:59.999999", 5)]
    later_payments = [transaction(1, 2, "10:00", 5), transaction(1, 3, "11:00", 5)]
    unpaid_df, paid_df = (
        purchases.purchase_features(
            sessions, events, make_df(spark, schemas.TRANSACTIONS, rows)
        )
        for rows in [prior_payments, prior_payments + later_payments]
    )
    assert (unpaid_df.first().paid, paid_df.first().paid) == (False, True)
    assert collect_sorted_rows(paid_df.drop("paid")) == collect_sorted_rows(
        unpaid_df.drop("paid")
    )


def test_failure_model_meets_holdout_auc_threshold(spark, large_data):
    result = predictions.payment_failure_model(spark, large_data)
    assert_matches_sql(
        result.drop("failure_probability"), HOLDOUT_OUTCOMES_SQL, large_data
    )
    labelled = result.dropna().toPandas()
    assert area_under_roc(labelled.failure_probability, ~labelled.success) >= 0.67


def test_failure_features_do_not_leak_own_or_simultaneous_outcomes(spark):
    rates = make_df(
        spark, schemas.EXCHANGE_RATES, [("USD", "USD", Decimal(1), at("+00:00").date())]
    )

    def collect_features(success: bool) -> list[tuple]:
        rows = [transaction(1, 1, "09:00", 5, success=False)]
        rows += [
            transaction(1, txn_id, "10:00", 5, success=success) for txn_id in (2, 3)
        ]
        result = failures.failure_features(
            make_df(spark, schemas.TRANSACTIONS, rows), rates
        )
        assert not any(row.has_rate for row in result.collect())
        return collect_sorted_rows(
            result.select(*ENTITY_KEY, *failures.FAILURE_CLASSIFIER.features)
        )

    assert collect_features(True) == collect_features(False)


def test_model_without_training_data_predicts_neutral_probability(spark, small_data):
    scored = predictions.payment_failure_model(
        spark, small_data, cutoff=datetime(2000, 1, 1)
    )
    assert_rows(scored.select("failure_probability").distinct(), [(0.5,)])


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, large_data
):
    result = predictions.user_segments(spark, large_data)
    assert_matches_sql(result.drop("segment"), USER_COUNTS_SQL, large_data)
    users = result.toPandas()
    log_counts = np.log1p(users[segments.COUNT_FEATURES])
    scaled_features = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.3 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("n_kinds", [1, 2, 4])
def test_few_distinct_feature_vectors_get_separate_segments(spark, n_kinds):
    event_counts = [1] * 200 + list(range(2, n_kinds + 1))
    rows = [
        event(user, n, "10:00")
        for user, count in enumerate(event_counts)
        for n in range(count)
    ]
    result = segments.user_segments(
        make_df(spark, schemas.SESSIONS, []),
        make_df(spark, schemas.EVENTS, rows),
        make_df(spark, schemas.TRANSACTIONS, []),
    )
    assignments = collect_sorted_rows(result.select("n_events", "segment").distinct())
    assert len(assignments) == len({segment for _, segment in assignments}) == n_kinds


def test_recommendations_beat_popularity_baseline(spark, large_data):
    recommended = predictions.page_recommendations(spark, large_data).toPandas()
    baseline = run_sql(large_data, POPULARITY_BASELINE_SQL)
    assert len(recommended.drop_duplicates([*USER_KEY, "page_id"])) == len(baseline)
    assert count_visited_recommendations(large_data, recommended, "<") == 0
    assert count_visited_recommendations(
        large_data, recommended, ">="
    ) > count_visited_recommendations(large_data, baseline, ">=")


def test_recommendations_return_all_unvisited_pages_for_small_catalogue(spark):
    pages = make_df(
        spark, schemas.PAGES, [(page, "page", at("00:00")) for page in (1, 2, 3, 4)]
    )
    visits = {1: [1, 2], 2: [1], 3: [404], 4: [1, 2, 3, 4]}
    rows = [
        event(user, page, "10:00", page=page)
        for user in visits
        for page in visits[user]
    ]
    result = recommendations.page_recommendations(
        make_df(spark, schemas.EVENTS, rows), pages
    )
    per_user_df = result.groupBy("user_id").agg(
        sort_array(collect_list("page_id")), sort_array(collect_list("place"))
    )
    expected = [
        (1, [3, 4], [1, 2]),
        (2, [2, 3, 4], [1, 2, 3]),
        (3, [1, 2, 3, 4], [1, 2, 3, 4]),
    ]
    assert_rows(per_user_df, expected)


def test_recommendations_plan_avoids_anti_join_sort_and_shuffle(spark):
    pages = make_df(
        spark, schemas.PAGES, [(page, "page", at("00:00")) for page in range(1, 9)]
    )
    rows = [
        event(user, n, "10:00", page=n)
        for user in (1, 3, 5)
        for n in range(1, user + 1)
    ]
    result = recommendations.page_recommendations(
        make_df(spark, schemas.EVENTS, rows), pages, 2
    )
    assert_rows(
        result, [("shop", user, n, user + n) for user in (1, 3, 5) for n in (1, 2)]
    )
    plan = get_physical_plan(result, "simple")
    assert not any(
        operator in plan
        for operator in ("LeftAnti", "Window", "Sort", "hashpartitioning")
    )


def test_forecast_beats_persistence_baseline(spark, medium_data):
    result = predictions.temperature_forecast(spark, medium_data)
    assert_matches_sql(result.drop("forecast_temp"), FORECAST_HOURS_SQL, medium_data)
    hourly = result.toPandas()
    mae = (
        hourly[["forecast_temp", "earlier_temp"]]
        .sub(hourly.actual_temp, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_temp <= 0.7 * mae.earlier_temp


def test_forecast_ignores_last_five_hours(spark, small_data):
    history = Dataset(spark, small_data).history
    is_recent = col("datetime") >= "2025-03-28 07:00:00"
    perturbed_history = history.withColumn(
        "temp", col("temp") + when(is_recent, 8).otherwise(0)
    )
    is_target_hour = col("hour_start") == timestamp_literal(datetime(2025, 3, 28, 12))
    original_forecast, perturbed_forecast = (
        forecast.temperature_forecast(df, FORECAST_CUTOFF)
        .where(is_target_hour)
        .drop("actual_temp")
        for df in (history, perturbed_history)
    )
    assert not original_forecast.isEmpty()
    assert_rows(perturbed_forecast, collect_sorted_rows(original_forecast))


def test_anomaly_scores_rank_automated_account_first_and_flag_few_accounts(
    spark, medium_data
):
    scores = predictions.unusual_account_scores(spark, medium_data).toPandas()
    top_account = scores.loc[scores.score.idxmax()]
    assert (top_account.project, top_account.user_id, top_account.unusual) == (
        "shop_north",
        7,
        True,
    )
    assert scores.unusual.mean() < 0.02
    assert len(scores) == len(run_sql(medium_data, USER_COUNTS_SQL))


def test_account_review_model_meets_holdout_auc_threshold(spark, large_data):
    scored = predictions.account_review_model(spark, large_data).toPandas()
    holdout = scored[scored.held_out]
    assert len(holdout) > 300 and not scored.duplicated(USER_KEY).any()
    for verdict in ["automated", "abusive"]:
        probability_col = f"{verdict}_probability"
        assert scored[probability_col].between(0, 1).all()
        assert (
            area_under_roc(holdout[probability_col], holdout.verdict == verdict) >= 0.85
        )


def test_card_testing_account_is_flagged_by_failures_per_day(spark):
    normal_rows = [
        transaction(user, n, "10:00", 5)
        for user in range(40)
        for n in range(1 + user % 2)
    ]
    card_testing_rows = [
        transaction(99, n, "10:00", 1, success=False) for n in range(60)
    ]
    scores = anomalies.unusual_account_scores(
        make_df(spark, schemas.SESSIONS, []),
        make_df(spark, schemas.EVENTS, []),
        make_df(spark, schemas.TRANSACTIONS, normal_rows + card_testing_rows),
    )
    flagged_df = scores.where("unusual").select("user_id", "main_signal")
    assert_rows(flagged_df, [(99, "failures_per_day")])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "estimate", "rest_sql"),
    [
        (predictions.session_purchase_model, "probability", HOLDOUT_LABELS_SQL),
        (
            predictions.payment_failure_model,
            "failure_probability",
            HOLDOUT_OUTCOMES_SQL,
        ),
        (predictions.user_segments, "segment", USER_COUNTS_SQL),
        (predictions.temperature_forecast, "forecast_temp", FORECAST_HOURS_SQL),
    ],
    ids=["purchases", "failures", "segments", "forecast"],
)
def test_predictions_are_finite_for_all_edge_case_rows(
    spark, awkward_data, query, estimate, rest_sql
):
    result = query(spark, awkward_data)
    assert_matches_sql(result.drop(estimate), rest_sql, awkward_data)
    assert np.isfinite(result.select(estimate).toPandas()[estimate]).all()
