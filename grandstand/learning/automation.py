"""Detect automated sessions from event timing and patterns, using analyst reviews as labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.dates import seconds_between
from grandstand.learning.training import fit_logistic_regression
from grandstand.operators.ranking import first_per_key
from grandstand.operators.sequences import SlicedWindow
from grandstand.scratch import materialize

# One in this many reviewed sessions is held out for model evaluation.
HOLDOUT_MODULUS = 4


def get_session_labels(reviews: DataFrame) -> DataFrame:
    """Return each session's `is_automated` label from its latest conclusive review."""
    verdict = F.lower(F.trim("verdict"))
    conclusive = reviews.filter(
        verdict.isin("automated", "human") & F.isnotnull("session_id")
    )
    latest = first_per_key(
        conclusive, ["session_id"], [F.desc("reviewed_ts"), F.desc("review_id")]
    )
    return latest.select("session_id", (verdict == "automated").alias("is_automated"))


def build_session_timing_features(events: DataFrame) -> DataFrame:
    """Compute per-session features for event rate, timing regularity and repetitive behaviour."""
    step = F.struct("event_ts", "content_id", "time_spent_seconds").alias("step")
    session_events = events.filter(F.isnotnull("session_id")).select(
        "session_id", "event_ts", "event_id", "event_type", step
    )
    window = SlicedWindow.by_time(["session_id"], "event_ts", "event_id")
    gap_seconds = seconds_between("previous.event_ts", "event_ts")
    item_distance = F.abs(
        F.col("step.content_id").cast("double") - F.col("previous.content_id")
    )
    reported_seconds = F.greatest("step.time_spent_seconds", F.lit(0))
    indicators = {
        "instant": gap_seconds < 1,
        "same_item": item_distance == 0,
        "next_item": item_distance.between(1, 3),
        "overclaimed": reported_seconds > 2 * gap_seconds + 5,
        "opens": F.col("event_type") == "open",
        "completions": F.col("event_type") == "complete",
    }
    features = {
        "events": F.log(F.count("*")),
        "pause": F.avg(F.log1p(gap_seconds)),
        "pause_spread": F.log(F.stddev_pop(F.log1p(gap_seconds)) + 0.01),
        "claim_spread": F.stddev_pop(
            F.when(reported_seconds > 0, F.log(reported_seconds))
        ),
    } | {name: F.avg(condition.cast("int")) for name, condition in indicators.items()}
    return (
        window.lag(session_events, "step", "previous")
        .groupBy("session_id")
        .agg(
            *(
                F.coalesce(feature, F.lit(0.0)).alias(name)
                for name, feature in features.items()
            )
        )
    )


def predict_automation(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each session's predicted `probability` of automation and its analyst label, if any.

    Sessions marked `held_out` are excluded from training.
    """
    features_df = build_session_timing_features(events)
    held_out = F.pmod(F.xxhash64("session_id"), F.lit(HOLDOUT_MODULUS)) == 0
    sessions = materialize(
        features_df.join(get_session_labels(reviews), "session_id", "left")
    )
    train_df = sessions.filter(F.isnotnull("is_automated") & ~held_out)
    features = [F.col(name) for name in features_df.columns[1:]]
    probability = fit_logistic_regression(train_df, features, F.col("is_automated"))
    return sessions.select(
        "session_id",
        probability.alias("probability"),
        "is_automated",
        held_out.alias("held_out"),
    )
