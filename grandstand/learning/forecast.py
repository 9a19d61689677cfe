"""Forecast daily interactions per platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.aggregates import sum_where
from grandstand.learning.training import get_holdout_start_date
from grandstand.models.star import Star
from grandstand.operators.frames import join_null_safe
from grandstand.scratch import materialize

HORIZON_DAYS = 7

# Lookback window for estimating the traffic level and each platform's share.
RECENT_DAYS = 28


def forecast_interactions(star: Star) -> DataFrame:
    """Forecast the last week from earlier data and return the forecasts alongside the actuals.

    Each forecast is the site's baseline volume for the weekday, times the ratio of recent volume
    to baseline, times the platform's recent share. The first two are medians, making them robust
    to spikes such as tournaments. Days with no site traffic are treated as outages and excluded.
    """
    cutoff = get_holdout_start_date(star.events, HORIZON_DAYS)
    daily_counts = materialize(
        star.interactions_with("platform_type")
        .groupBy("platform_type", F.to_date("first_event_ts").alias("day"))
        .agg(F.count("*").alias("interactions"))
        .withColumn("weekday", F.weekday("day"))
    )
    history = daily_counts.filter(F.col("day") < cutoff)
    site_totals = history.groupBy("day", "weekday").agg(
        F.sum("interactions").alias("volume")
    )
    weekday_baselines = site_totals.groupBy("weekday").agg(
        F.median("volume").alias("typical")
    )

    is_recent = F.datediff(cutoff, "day") <= RECENT_DAYS
    level, recent_volume = (
        site_totals.filter(is_recent)
        .join(weekday_baselines, "weekday")
        .agg(F.median(F.col("volume") / F.col("typical")), F.sum("volume"))
        .first()
    )
    horizon = F.sequence(cutoff, F.date_add(cutoff, HORIZON_DAYS - 1))
    forecasts = (
        history.groupBy("platform_type")
        .agg(
            (sum_where("interactions", is_recent) / (recent_volume or 1)).alias("share")
        )
        .withColumn("day", F.explode(horizon))
        .withColumn("weekday", F.weekday("day"))
        .join(weekday_baselines, "weekday", "left")
        .withColumn(
            "typical", F.coalesce("typical", site_totals.agg(F.avg("volume")).scalar())
        )
    )
    return join_null_safe(
        forecasts, daily_counts, ["platform_type", "day"], "left"
    ).select(
        "platform_type",
        F.col("day").alias("forecast_date"),
        F.coalesce("interactions", F.lit(0)).alias("actual_interactions"),
        (F.col("typical") * (level or 0.0) * F.col("share")).alias(
            "forecast_interactions"
        ),
    )
