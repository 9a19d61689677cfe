"""Tests for the ML models: holdout accuracy, deterministic output columns and data leakage."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from grandstand.definitions import load_definition
from grandstand.learning import anomalies, queries, recommendations, segments
from grandstand.models.star import Star
from grandstand.sources.schemas import EVENTS
from tests.sites import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_event,
    at_minute,
    to_sorted_rows,
    run_sql,
    staged,
    write_tables,
)


@pytest.fixture(params=["odd_site", "sample_site", "large_sample_site"])
def site(request):
    return request.getfixturevalue(request.param)


def cut(days_before_last: int) -> str:
    return f"(SELECT max(event_ts)::DATE - {days_before_last} FROM raw_user_content_events)"


def compute_roc_auc(labels: pandas.Series, scores: pandas.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_completion_prediction(spark, site):
    result = queries.completion_prediction(spark, site).toArrow()
    holdout_sql = f"""
        SELECT user_id, nullif(session_id, ''), content_id, max(completed_flag) > 0
        FROM raw_user_content_events GROUP BY ALL HAVING min(event_ts) >= {cut(13)}"""
    assert_same_rows(result.drop(["probability"]), run_sql(site, holdout_sql))
    predictions = result.to_pandas()
    assert predictions.probability.between(0, 1).all()
    if len(predictions) >= 1000:
        assert compute_roc_auc(predictions.completed, predictions.probability) >= 0.65


def test_churn_prediction(spark, site):
    result = queries.churn_prediction(spark, site).toArrow()
    active_users_sql = f"""
        SELECT
            user_id,
            count(DISTINCT day) FILTER (day BETWEEN cut - 28 AND cut - 1) AS days,
            max(day) < cut
        FROM (SELECT user_id, event_ts::DATE AS day, {cut(13)} AS cut FROM raw_user_content_events)
        GROUP BY user_id, cut HAVING days > 0"""
    assert_same_rows(result.drop(["probability"]), run_sql(site, active_users_sql))
    predictions = result.to_pandas()
    assert predictions.probability.between(0, 1).all()
    if len(predictions) >= 200:
        assert compute_roc_auc(predictions.churned, predictions.probability) >= 0.65


def test_holdout_events_do_not_leak_into_models(spark, odd_site, tmp_path):
    tables = generate_edge_case_tables()
    cutoff_ts = max(row[4] for row in tables[EVENTS]) - timedelta(days=5)
    holdout_events = [row for row in tables[EVENTS] if row[4] > cutoff_ts]
    completions = [
        (-1 - row[0], *row[1:5], "complete", 99, 9, 100, 1, 1, 1)
        for row in holdout_events
    ]
    augmented_dir = write_tables(
        tmp_path, tables | {EVENTS: tables[EVENTS] + completions}
    )
    prediction_dfs = [
        queries.completion_prediction(spark, input_dir)
        for input_dir in (odd_site, augmented_dir)
    ]
    assert_same_rows(*(df.drop("completed") for df in prediction_dfs))

    latest_event = max(holdout_events, key=lambda row: row[4])
    past_events = [row for row in tables[EVENTS] if row not in holdout_events]
    truncated_dir = write_tables(
        tmp_path / "quiet", tables | {EVENTS: [*past_events, latest_event]}
    )
    for model, label_col in (
        (queries.churn_prediction, "churned"),
        (queries.content_recommendations, "hit"),
        (queries.engagement_forecast, "actual_interactions"),
    ):
        assert_same_rows(
            *(
                model(spark, input_dir).drop(label_col)
                for input_dir in (odd_site, truncated_dir)
            )
        )


def test_recommendations(spark, site):
    views_sql = f"""
        SELECT DISTINCT event_ts < {cut(6)}, user_id, content_id
        FROM raw_user_content_events SEMI JOIN raw_content USING (content_id)"""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recs_by_user = defaultdict(list)
    for is_train, user, item in to_sorted_rows(run_sql(site, views_sql)):
        (train_items if is_train else holdout_items)[user].add(item)
    for user, *row in to_sorted_rows(queries.content_recommendations(spark, site)):
        recs_by_user[user].append(row)
    catalogue = set().union(*train_items.values())

    hits = possible_hits = random_baseline_hits = 0
    for user, items in train_items.items():
        unseen, rows = catalogue - items, recs_by_user.pop(user, [])
        assert [rank for rank, *_ in rows] == list(range(1, min(10, len(unseen)) + 1))
        assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
        assert len({item for _, item, *_ in rows} & unseen) == len(rows)
        assert all(hit == (item in holdout_items[user]) for _, item, _, hit in rows)
        hits += sum(hit for *_, hit in rows)
        possible_hits += len(holdout_items[user] & unseen)
        random_baseline_hits += (
            len(holdout_items[user] & unseen) * len(rows) / max(len(unseen), 1)
        )
    assert not recs_by_user
    if possible_hits >= 200:
        assert hits >= 3 * random_baseline_hits


def test_recommendations_match_brute_force_top_k(spark, sample_site, monkeypatch):
    monkeypatch.setattr(recommendations, "POSITIONS_PER_BLOCK", 7)
    history_sql = """
        SELECT user_id, content_id, lower(content_title) AS title,
            epoch(TIMESTAMPTZ '2025-02-01' - max(event_ts)) / 86400 AS age
        FROM raw_user_content_events JOIN raw_content USING (content_id) GROUP BY ALL"""
    views = run_sql(sample_site, history_sql).to_pandas()
    views["recency"] = 1 / (1 + (views.age / recommendations.HALF_LIFE_DAYS) ** 2)
    title_words = {
        row.content_id: set(re.findall(r"[^\W_]+", row.title))
        for row in views.itertuples()
    }
    popularity = (
        views.groupby("content_id").recency.sum() / views.recency.sum()
    ).to_dict()
    global_counts = Counter(
        word for item in views.content_id for word in title_words[item]
    )

    expected = []
    for user, user_views in views.groupby("user_id"):
        user_counts = Counter(
            word for item in user_views.content_id for word in title_words[item]
        )
        lifts = {
            w: (n + 1) / (len(user_views) * global_counts[w] / len(views) + 1)
            for w, n in user_counts.items()
        }
        scores = [
            popularity[item]
            * max(
                (lifts[w] for w in title_words[item] if lifts.get(w, 0) >= 2), default=1
            )
            for item in popularity.keys() - set(user_views.content_id)
        ]
        top_scores = enumerate(sorted(scores, reverse=True)[:10], start=1)
        expected += [
            (user, rank, float(user_views.recency.sum() * score))
            for rank, score in top_scores
        ]

    star = Star.from_folder(spark, sample_site)
    actual_df = recommendations.recommend(
        star.events, star.content, F.lit("2025-02-01")
    )
    assert_same_rows(actual_df.select("user_id", "item_rank", "score"), expected)


def test_audience_segments(spark, site):
    result = queries.audience_segments(spark, site).toArrow()
    features_sql = """
        SELECT user_id, count(*), avg((event_type = 'watch')::INT),
            avg((live_game_flag > 0)::INT), avg((completed_flag > 0)::INT)
        FROM raw_user_content_events GROUP BY ALL"""
    assert_same_rows(result.drop(["segment"]), run_sql(site, features_sql))
    users = result.to_pandas()
    if len(users) >= 100:
        features = users.filter(like="_share").assign(
            volume=numpy.log(users.event_count)
        )
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(users.segment).mean()
        distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
        assert distances[users.index, users.segment].sum() <= 0.55 * features.size


@pytest.mark.parametrize("kinds", [["watch"], ["watch"] * 9, ["watch", "open", "open"]])
def test_users_with_identical_features_yield_fewer_segments(spark, kinds):
    events_df = staged(
        spark,
        EVENTS,
        [make_event(n, user=n, kind=kind) for n, kind in enumerate(kinds)],
    )
    labels = [user.segment for user in segments.segment_audience(events_df).collect()]
    assert (len(labels), len(set(labels))) == (len(kinds), len(set(kinds)))


def test_sport_tagging(spark, site):
    result = queries.content_sport_tagging(spark, site).toArrow()
    assert_same_rows(
        result.select(range(3)), run_reference_query(site, "editorial_sports")
    )
    titles = run_sql(
        site, "SELECT content_id, content_title FROM raw_content"
    ).to_pandas()
    items = result.to_pandas().merge(titles)
    train_items = items[~items.held_out].dropna(subset="editorial_sport_id")
    holdout_items = items[items.held_out].dropna(subset="editorial_sport_id")
    assert items.predicted_sport_id.isin(train_items.editorial_sport_id).all()
    assert items.confidence.between(0, 1).all()
    assert (items.groupby("content_title").predicted_sport_id.nunique() == 1).all()
    if len(train_items) >= 1000:
        assert (
            holdout_items.predicted_sport_id == holdout_items.editorial_sport_id
        ).mean() >= 0.8


def test_forecast(spark, site):
    result = queries.engagement_forecast(spark, site).toArrow()
    expected = run_reference_query(site, "held_out_daily_interactions")
    assert_same_rows(result.select(range(3)), expected.select(range(3)))
    forecast = result.to_pandas()
    baseline = expected.to_pandas()
    assert forecast.forecast_interactions.between(0, 1e12).all()
    if forecast.actual_interactions.sum() >= 500:
        error = (
            (forecast.forecast_interactions - forecast.actual_interactions).abs().sum()
        )
        assert (
            error
            < (baseline.earlier_daily_mean - baseline.actual_interactions).abs().sum()
        )


def test_injected_bot_sessions_are_flagged_and_human_sessions_are_not(
    spark, sample_site
):
    crawler_events = [
        make_event(-n, at_minute(n / 60), session="crawler", item=n, seconds=0)
        for n in range(1, 60)
    ]
    refresh_events = [
        make_event(-n, at_minute(n / 600), session="refresher") for n in range(100, 700)
    ]
    reader_events = [
        make_event(-n, at_minute(n), session="reader", item=n // 8, seconds=40)
        for n in range(800, 840)
    ]
    star = Star.from_folder(spark, sample_site)
    events_df = star.events.union(
        staged(spark, EVENTS, crawler_events + refresh_events + reader_events)
    )

    scores_df = anomalies.score_sessions(events_df, star.sessions)
    sessions = scores_df.toArrow().to_pandas().set_index("session_id")
    assert "many_items" in sessions.reasons["crawler"]
    assert "fast_pace" in sessions.reasons["refresher"]
    assert sessions.is_abnormal.mean() < 0.02
    remaining_injected_df = anomalies.exclude_abnormal_sessions(
        events_df, scores_df
    ).where("event_id < 0")
    assert to_sorted_rows(remaining_injected_df.select("session_id").distinct()) == [
        ("reader",)
    ]


def test_impact_excludes_exactly_the_abnormal_sessions(spark, sample_site):
    flagged = to_sorted_rows(
        queries.abnormal_sessions(spark, sample_site).where("is_abnormal")
    )
    normal_predicate = (
        f"NOT list_contains({[row[0] for row in flagged]}, coalesce(session_id, ''))"
    )
    expected_sql = f"""
        SELECT date_id, count(*), sum(time_spent_seconds),
            count(*) FILTER ({normal_predicate}), sum(if({normal_predicate}, time_spent_seconds, 0))
        FROM ({load_definition("interactions")}) GROUP BY ALL"""
    assert flagged
    impact_df = queries.abnormal_traffic_impact(spark, sample_site)
    assert_same_rows(impact_df, run_sql(sample_site, expected_sql))


def test_automated_session_prediction_holdout_precision_and_recall(
    spark, large_sample_site
):
    predictions_df = queries.automated_session_prediction(spark, large_sample_site)
    labelled_df = predictions_df.where("held_out AND is_automated IS NOT NULL")
    confusion_matrix = Counter(
        to_sorted_rows(labelled_df.selectExpr("probability > 0.5", "is_automated"))
    )
    true_positives = confusion_matrix[True, True]
    assert (
        true_positives / (true_positives + confusion_matrix[True, False]) > 0.8
    ), confusion_matrix
    assert (
        true_positives / (true_positives + confusion_matrix[False, True]) > 0.7
    ), confusion_matrix
