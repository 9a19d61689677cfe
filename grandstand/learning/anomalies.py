"""Anomaly detection for automated and other abnormal sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.analytics.measures import measures
from grandstand.functions.dates import seconds_between
from grandstand.scratch import materialize

# A session is abnormal when the L2 norm of its positive z-scores reaches this threshold.
ANOMALY_SCORE_THRESHOLD = 5.0

# Minimum z-score for a signal to be listed in `reasons`.
REASON_Z_SCORE_THRESHOLD = 3.0

# Z-score of the 90th percentile of a normal distribution.
P90_Z_SCORE = 1.2816

# Signals are log-scaled, so this floor limits a factor of 1.5 to about one standard deviation.
MIN_STDDEV = 0.4


def build_session_features(events: DataFrame) -> DataFrame:
    """Compute volume, peak event rate and reported time spent for each session with events."""
    session_events = events.filter(F.isnotnull("session_id"))
    minute = F.date_trunc("minute", "event_ts").alias("minute")
    stats = (
        session_events.groupBy("session_id", minute)
        .agg(
            F.count("*").alias("events"),
            F.sum("time_spent_seconds").alias("seconds"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .groupBy("session_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.max("events").alias("peak_events_per_minute"),
            F.sum("seconds").alias("total_seconds"),
            seconds_between(F.min("first_ts"), F.max("last_ts")).alias(
                "duration_seconds"
            ),
        )
    )
    return (
        session_events.groupBy("session_id")
        .agg(*measures("item_count"))
        .join(stats, "session_id")
    )


def _anomaly_signals() -> dict[str, Column]:
    """Return log-scaled behaviour signals, where higher values are more anomalous."""
    seconds = F.greatest("total_seconds", F.lit(0))
    return {
        "many_items": F.log("item_count"),
        "many_events": F.log("event_count"),
        "fast_pace": F.log("peak_events_per_minute"),
        "no_dwell": F.log(F.col("item_count") / (seconds + 60)),
        "impossible_time": F.log((seconds + 60) / (F.col("duration_seconds") + 60)),
    }


def score_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute an anomaly score and its main contributing signals for each session with events.

    The baseline is estimated from medians and 90th percentiles, which are robust to outliers.
    Sessions missing from `sessions` are still scored, with a null user and platform.
    """
    features = materialize(build_session_features(events))
    signals = _anomaly_signals()
    baselines = features.agg(
        *(F.percentile_approx(s, [0.5, 0.9]) for s in signals.values())
    ).first()
    z_scores = {}
    for (name, signal), baseline in zip(signals.items(), baselines, strict=True):
        median, p90 = baseline or (0.0, 0.0)
        stddev = max((p90 - median) / P90_Z_SCORE, MIN_STDDEV)
        z_scores[name] = F.greatest((signal - median) / stddev, F.lit(0.0))
    score = F.sqrt(sum(F.col(name) ** 2 for name in signals))
    reasons = (
        F.when(F.col(name) >= REASON_Z_SCORE_THRESHOLD, name) for name in signals
    )
    return (
        features.withColumns(z_scores)
        .join(
            sessions.select("session_id", "user_id", "platform_type"),
            "session_id",
            "left",
        )
        .select(
            "session_id",
            "user_id",
            "platform_type",
            *features.columns[1:],
            score.alias("score"),
            (score >= ANOMALY_SCORE_THRESHOLD).alias("is_abnormal"),
            F.nullif(F.concat_ws(",", *reasons), F.lit("")).alias("reasons"),
        )
    )


def exclude_abnormal_sessions(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out events or interactions that belong to abnormal sessions."""
    abnormal_sessions = materialize(scores.filter("is_abnormal").select("session_id"))
    return df.join(abnormal_sessions, "session_id", "left_anti")


def compute_daily_impact(interactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute daily interaction counts and total seconds, with and without abnormal sessions."""
    metrics = ("interactions", "total_seconds")
    normal_by_day = exclude_abnormal_sessions(interactions, scores).groupBy("date_id")
    clean_df = normal_by_day.agg(*measures(*metrics)).toDF(
        "date_id", *(f"clean_{n}" for n in metrics)
    )
    unfiltered_df = interactions.groupBy("date_id").agg(*measures(*metrics))
    return unfiltered_df.join(clean_df, "date_id", "left").fillna(0)
