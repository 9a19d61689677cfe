"""Predict whether an interaction will be completed, using features known when it starts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.learning.training import get_holdout_start_date, fit_logistic_regression
from grandstand.models.fact import GRAIN, is_completed
from grandstand.models.star import Star
from grandstand.operators.frames import join_null_safe
from grandstand.scratch import materialize

HOLDOUT_DAYS = 14

# Each column yields one feature, based on the historical completion rate of its values.
TARGET_ENCODED_COLUMNS = ("content_type", "platform_type", "user_id", "content_id")

# Smooth each completion rate with this many pseudo-interactions at the global rate.
PRIOR_INTERACTIONS = 10


def predict_completion(star: Star) -> DataFrame:
    """Train on data before the two-week holdout and score the interactions that start within it.

    Interactions that span the cutoff are labelled for training with their state at the cutoff.
    """
    is_before_cutoff = F.col("event_date") < get_holdout_start_date(
        star.events, HOLDOUT_DAYS
    )
    outcomes = star.events.groupBy(*GRAIN).agg(
        F.max(is_before_cutoff).cast("int").alias("past"),
        F.max(is_before_cutoff & is_completed()).cast("int").alias("past_completed"),
        F.max(is_completed()).alias("completed"),
    )
    interactions = materialize(star.look_up(outcomes, *TARGET_ENCODED_COLUMNS))
    global_rate = (
        interactions.agg((F.sum("past_completed") + 1) / (F.sum("past") + 2)).first()[0]
        or 0.5
    )

    examples = interactions
    for key in TARGET_ENCODED_COLUMNS:
        key_stats = interactions.groupBy(key).agg(
            F.sum("past").alias(f"{key}_seen"),
            F.sum("past_completed").alias(f"{key}_completed"),
        )
        examples = join_null_safe(examples, materialize(key_stats), [key], "inner")
    features = [_target_encode(key, global_rate) for key in TARGET_ENCODED_COLUMNS]
    probability = fit_logistic_regression(
        examples.filter("past = 1"), features, F.col("past_completed")
    )
    return examples.filter("past = 0").select(
        *GRAIN, "completed", probability.alias("probability")
    )


def _target_encode(key: str, global_rate: float) -> Column:
    """Return the smoothed completion log-odds for `key`, using leave-one-out on training rows."""
    total = F.col(f"{key}_seen") - F.col("past") + PRIOR_INTERACTIONS
    completed = (
        F.col(f"{key}_completed")
        - F.col("past_completed")
        + PRIOR_INTERACTIONS * global_rate
    )
    return F.log(completed / (total - completed))
