"""Queries that train and evaluate models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.learning import (
    anomalies,
    automation,
    churn,
    completion,
    forecast,
    recommendations,
    segments,
    tagging,
)
from grandstand.models.star import Star
from grandstand.sources.schemas import SCREENED_EVENTS, SESSION_REVIEWS


def completion_prediction(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return predicted and actual completion for interactions from the last two weeks."""
    return completion.predict_completion(Star.of(spark, source))


def churn_prediction(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each recently active user's two-week churn probability and actual outcome."""
    return churn.predict_churn(Star.of(spark, source))


def content_recommendations(spark: SparkSession, source: str | Star) -> DataFrame:
    """Recommend ten unseen items per user and flag those the user later viewed."""
    return recommendations.evaluate_recommendations(Star.of(spark, source))


def audience_segments(spark: SparkSession, source: str | Star) -> DataFrame:
    """Assign each active user to one of five behavioural segments."""
    return segments.segment_audience(Star.of(spark, source).events)


def content_sport_tagging(spark: SparkSession, source: str | Star) -> DataFrame:
    """Predict each item's sport from its title."""
    return tagging.tag_sports(Star.of(spark, source))


def engagement_forecast(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return forecast and actual daily interactions per platform for the last week."""
    return forecast.forecast_interactions(Star.of(spark, source))


def abnormal_sessions(spark: SparkSession, source: str | Star) -> DataFrame:
    """Score and classify each active session for automated behaviour, including the reasons."""
    star = Star.of(spark, source)
    return anomalies.score_sessions(star.events, star.sessions)


def abnormal_traffic_impact(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return daily totals of interactions and seconds, with and without abnormal sessions."""
    star = Star.of(spark, source)
    scores = anomalies.score_sessions(star.events, star.sessions)
    return anomalies.compute_daily_impact(star.interactions, scores)


def automated_session_prediction(spark: SparkSession, source: str | Star) -> DataFrame:
    """Train on reviews and predict bot probability for all sessions, even screened-out ones."""
    star = Star.of(spark, source)
    events = star.events.union(star.staged(SCREENED_EVENTS))
    return automation.predict_automation(events, star.staged(SESSION_REVIEWS))
