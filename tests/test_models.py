"""Compare models with simple baselines on held-out data and check for leakage past the cutoff."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from showtally import Sources
from showtally.catalog import load_sql
from showtally.functions.times import WEEK, timestamp_lit
from showtally.models.active_users import (
    forecast_active_users,
    query_active_users_forecast,
)
from showtally.models.churn import predict_churn, query_churn_model
from showtally.models.features import get_training_cutoffs
from showtally.models.host_income import forecast_host_income, query_host_gift_forecast
from showtally.models.propensity import predict_payments, query_payment_propensity_model
from showtally.models.recommendations import query_host_recommendations, recommend_hosts
from showtally.models.robots import predict_robots, query_robot_device_model
from showtally.models.segments import query_spender_segments
from showtally.operators.series import date_range
from showtally.sources.schemas import GIFTS, PAYMENTS
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.tables import (
    LAUNCH_REQUEST,
    at,
    make_log_line,
    read_tables,
    token,
    write_tables,
)

CUTOFF = date(2024, 3, 4)
LAST_WEEK = date(2024, 3, 11)


@pytest.fixture
def sources(spark, medium_dir):
    return Sources.parquet(spark, medium_dir)


def until(df, time_col, cutoff):
    return df.filter(F.col(time_col) < timestamp_lit(cutoff))


def columns(df, *names):
    return np.array(df.select(*names).collect(), dtype=float).T


def area_under_roc(labels, scores):
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def test_churn_model_beats_recency_baseline_without_leakage(sources):
    result = predict_churn(sources.launches, CUTOFF)
    history_df = until(sources.launches, "ts", CUTOFF)
    recency = history_df.groupBy("identity").agg(
        (timestamp_lit(CUTOFF) - F.max("ts")).cast("long").alias("away")
    )
    scored_df = result.predictions.join(recency, "identity")
    churned, probability, recency = columns(scored_df, "churned", "probability", "away")
    assert area_under_roc(churned, probability) > area_under_roc(churned, recency)
    assert np.mean((probability - churned) ** 2) < churned.var()
    assert result.quality == pytest.approx(
        {
            "rows": len(churned),
            "area_under_roc": area_under_roc(churned, probability),
            "squared_error": np.mean((probability - churned) ** 2),
            "constant_squared_error": churned.var(),
        }
    )
    history_only_df = predict_churn(history_df, CUTOFF).predictions
    assert_rows_equal(
        history_only_df.drop("churned"), result.predictions.drop("churned").collect()
    )


def test_payment_model_beats_recent_payments_baseline_without_leakage(sources):
    scored_df = predict_payments(sources, CUTOFF).predictions
    paid, probability, recent_payments = columns(
        scored_df, "paid", "probability", "recent_payments"
    )
    assert area_under_roc(paid, probability) > area_under_roc(paid, recent_payments)
    assert np.mean((probability - paid) ** 2) < paid.var()
    history_tables = {
        PAYMENTS: until(sources.payments, "complete_time", CUTOFF),
        GIFTS: until(sources.gifts, "send_time", CUTOFF),
    }
    history_only_df = predict_payments(
        sources.with_tables(history_tables), CUTOFF
    ).predictions
    assert_rows_equal(history_only_df.drop("paid"), scored_df.drop("paid").collect())


def test_robot_model_beats_request_count_baseline_without_label_leakage(sources):
    scored_df = predict_robots(sources.requests, sources.devices).predictions
    is_robot, probability, requests = columns(
        scored_df, "is_robot", "probability", "requests"
    )
    assert (
        area_under_roc(is_robot, probability)
        > (1 + area_under_roc(is_robot, requests)) / 2
    )
    flipped_labels_df = sources.devices.withColumn(
        "is_robot", F.col("is_robot") != (F.col("did") % 5 == 0)
    )
    rescored_df = predict_robots(sources.requests, flipped_labels_df).predictions
    held_out_rows = scored_df.filter("fold = 0").drop("is_robot").collect()
    assert_rows_equal(rescored_df.filter("fold = 0").drop("is_robot"), held_out_rows)


def test_hourly_forecast_beats_last_week_baseline_without_leakage(sources):
    result = forecast_active_users(sources.launches, LAST_WEEK)
    actual, week_before, forecast = columns(result, "actual", "week_before", "forecast")
    assert np.abs(forecast - actual).mean() < np.abs(week_before - actual).mean()
    history_only_df = forecast_active_users(
        until(sources.launches, "ts", LAST_WEEK), LAST_WEEK
    )
    assert_rows_equal(history_only_df.drop("actual"), result.drop("actual").collect())


def test_income_forecast_beats_last_week_baseline_without_leakage(sources):
    result = forecast_host_income(sources.shows, sources.gifts, LAST_WEEK).predictions
    actual, last_week, forecast = np.log1p(
        columns(result, "actual", "last_week", "forecast")
    )
    assert np.mean((forecast - actual) ** 2) < np.mean((last_week - actual) ** 2)
    shows_df = until(sources.shows, "start_time", LAST_WEEK).drop("close_time")
    history_only = forecast_host_income(
        shows_df, until(sources.gifts, "send_time", LAST_WEEK), LAST_WEEK
    )
    assert_rows_equal(
        history_only.predictions.drop("actual"), result.drop("actual").collect()
    )


def test_training_cutoffs_cover_every_week_of_history():
    days = [date(1970, 1, 1), *date_range(date(2023, 1, 3), LAST_WEEK)]
    cutoffs = get_training_cutoffs(days, LAST_WEEK, WEEK)
    assert cutoffs == [date(2023, 1, 2) + i * WEEK for i in range(62)]
    assert cutoffs[-1] == LAST_WEEK - WEEK


def test_earliest_week_affects_both_forecasts(sources_of):
    def get_forecast_totals(first_week_count):
        mondays = [at("01-01 10:00") + i * WEEK for i in range(10)]
        weekly_counts = [first_week_count, 4, *[5] * 8]
        events = [
            (time, n)
            for time, count in zip(mondays, weekly_counts)
            for n in range(count)
        ]
        sources = sources_of(
            access_log=[
                ("access.log", make_log_line(t, LAUNCH_REQUEST, token(n)))
                for t, n in events
            ],
            live_histories=[
                (room, at("01-01") - WEEK, None, "live") for room in (1, 2)
            ],
            income_log=[("a", 1, time, "vcy", 1) for time, _ in events],
        )
        # Room 2 has the same history in both runs, so only training can change its forecast.
        income_df = forecast_host_income(
            sources.shows, sources.gifts, LAST_WEEK
        ).predictions
        hourly_df = forecast_active_users(sources.launches, LAST_WEEK)
        return [
            columns(df, "forecast").sum()
            for df in (hourly_df, income_df.filter("rid = 2"))
        ]

    assert all(a != b for a, b in zip(get_forecast_totals(4), get_forecast_totals(6)))


def get_hosts_by_sender(data_dir):
    train_hosts = defaultdict(set)
    test_hosts = defaultdict(set)
    for sender, host, time, _, _ in read_tables(data_dir)["income_log"]:
        if None not in (sender, host, time):
            (train_hosts if time.date() < CUTOFF else test_hosts)[sender].add(host)
    return train_hosts, test_hosts


def validate_recommendations(result, train_hosts):
    """Return each sender's recommended hosts, asserting they are complete, unseen and ranked."""
    all_hosts = set().union(*train_hosts.values())
    rows_by_sender = defaultdict(list)
    for row in sorted(result.collect(), key=lambda row: (-row.score, row.compere_id)):
        rows_by_sender[row.uuid].append(row)
    assert rows_by_sender.keys() <= train_hosts.keys()
    recommended = {
        sender: {row.compere_id for row in rows_by_sender[sender]}
        for sender in train_hosts
    }
    for sender, seen in train_hosts.items():
        assert recommended[sender] <= all_hosts - seen and len(
            recommended[sender]
        ) == min(10, len(all_hosts - seen))
        assert [row.place for row in rows_by_sender[sender]] == list(
            range(1, len(recommended[sender]) + 1)
        )
    return recommended


def test_recommendations_beat_popularity_baseline_without_leakage(sources, medium_dir):
    train_hosts, test_hosts = get_hosts_by_sender(medium_dir)
    result = recommend_hosts(sources.gifts, CUTOFF)
    recommended = validate_recommendations(result.predictions, train_hosts)
    sender_counts = Counter(host for hosts in train_hosts.values() for host in hosts)
    popular_hosts = sorted(sender_counts, key=lambda host: (-sender_counts[host], host))
    baseline_hits = sum(
        not test_hosts[sender].isdisjoint(
            [host for host in popular_hosts if host not in seen][:10]
        )
        for sender, seen in train_hosts.items()
    )
    hits = sum(
        not test_hosts[sender].isdisjoint(hosts)
        for sender, hosts in recommended.items()
    )
    assert result.quality["hits"] == hits > baseline_hits
    history_only = recommend_hosts(until(sources.gifts, "send_time", CUTOFF), CUTOFF)
    assert_rows_equal(history_only.predictions, result.predictions.collect())


def test_recommendations_with_few_unseen_hosts(spark, odd_dir):
    validate_recommendations(
        query_host_recommendations(spark, odd_dir), get_hosts_by_sender(odd_dir)[0]
    )


def test_segments_have_lower_inertia_than_amount_quintiles(spark, medium_dir):
    result = query_spender_segments(spark, medium_dir).orderBy("amount", "uuid")
    *features, segment = columns(
        result, "recency_days", "payments", "amount", "segment"
    )
    points = np.log1p(features).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = [points[segment == i] for i in range(5)]
    mean_amounts = [features[2][segment == i].mean() for i in range(5)]
    assert mean_amounts == sorted(mean_amounts)
    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert np.mean(np.argmin(distances, axis=0) == segment) >= 0.98

    def compute_inertia(groups):
        return sum(len(group) * group.var(axis=0).sum() for group in groups)

    assert compute_inertia(clusters) < compute_inertia(np.array_split(points, 5))


@pytest.mark.parametrize(
    ("amounts", "segments"), [([5, 5], [0, 0]), ([9, 5, 5], [1, 0, 0])]
)
def test_fewer_distinct_payers_than_segments(spark, tmp_path, amounts, segments):
    payments = [(str(i), amount, at("03-01")) for i, amount in enumerate(amounts)]
    result = query_spender_segments(
        spark, write_tables(tmp_path, payment_history=payments)
    )
    assert [row.segment for row in sorted(result.collect())] == segments


@pytest.mark.parametrize(
    ("query", "observed", "prediction", "highest"),
    [
        (query_churn_model, "churn_outcomes", "probability", 1),
        (query_payment_propensity_model, "payment_outcomes", "probability", 1),
        (query_robot_device_model, "robot_labels", "probability", 1),
        (query_host_gift_forecast, "host_weekly_income", "forecast", 1e30),
        (query_active_users_forecast, "hourly_active_users", "forecast", 1e30),
    ],
)
def test_observed_columns_match_sql_on_edge_case_tables(
    spark, odd_dir, query, observed, prediction, highest
):
    result = query(spark, odd_dir)
    assert_matches_sql(result.drop(prediction), load_sql(observed), odd_dir)
    (values,) = columns(result, prediction)
    assert np.all((values >= 0) & (values <= highest))
