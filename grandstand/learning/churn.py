"""Churn prediction for recently active users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.learning.training import get_holdout_start_date, fit_logistic_regression
from grandstand.models.star import Star
from grandstand.scratch import materialize

LOOKBACK_DAYS = 28
CHURN_DAYS = 14

# Training snapshots are taken this many days before the cutoff. Each offset is at least
# CHURN_DAYS, so all training labels are known by the cutoff.
TRAINING_OFFSET_DAYS = (14, 21, 28)


def predict_churn(star: Star) -> DataFrame:
    """Predict churn probability for users active in the four weeks before the cutoff.

    A user has churned if they have no events in the two weeks starting at the cutoff.
    The last two weeks of events are held out and used only for the `churned` column.
    """
    cutoff = get_holdout_start_date(star.events, CHURN_DAYS)
    days_ago = F.col("days_ago")
    in_lookback = days_ago.between(1, LOOKBACK_DAYS)
    user_activity = (
        star.events.groupBy("user_id", "event_date")
        .count()
        .withColumn("offset", F.explode(F.lit([0, *TRAINING_OFFSET_DAYS])))
        .withColumn("days_ago", F.datediff(cutoff, "event_date") - F.col("offset"))
        .groupBy("user_id", "offset")
        .agg(
            F.count_if(in_lookback).cast("int").alias("active_days"),
            F.count_if(days_ago.between(1, 7)).alias("days_last_week"),
            F.min(F.when(in_lookback, days_ago)).alias("days_away"),
            F.sum(F.when(in_lookback, F.col("count"))).alias("events"),
            (F.count_if(days_ago.between(1 - CHURN_DAYS, 0)) == 0).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )
    snapshots = materialize(star.look_up(user_activity, "signup_ts"))
    tenure = F.greatest(F.datediff(cutoff, "signup_ts") - F.col("offset"), F.lit(0))
    features = [
        F.log("active_days"),
        F.log1p("days_last_week"),
        F.col("days_away"),
        F.log("events"),
        F.log1p(tenure),
        F.isnull("signup_ts"),
    ]
    probability = fit_logistic_regression(
        snapshots.filter("offset > 0"), features, F.col("churned")
    )
    return snapshots.filter("offset = 0").select(
        "user_id", "active_days", "churned", probability.alias("probability")
    )
