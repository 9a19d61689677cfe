"""Audience reports: user activity, cohorts and retention.

Windows partitioned by user in this module run on distinct days or weeks, so even the most active
user's partition is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandstand.analytics.measures import STANDARD_MEASURES, measures
from grandstand.functions.dates import period_start, week_start
from grandstand.models.star import Star
from grandstand.operators.frames import build_date_spine
from grandstand.operators.ranking import first_per_key
from grandstand.operators.sequences import as_of_join
from grandstand.scratch import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def aggregate_daily_user_activity(interactions: DataFrame) -> DataFrame:
    """Aggregate sessions, items, time spent and completions per user and day."""
    return interactions.groupBy("user_id", "date_id").agg(
        *measures("session_count", "item_count", "total_seconds", "completions")
    )


def aggregate_signup_cohorts(users: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate signups, active users and time spent per signup month and marketing channel."""
    activity = events.groupBy("user_id").agg(
        F.sum("time_spent_seconds").alias("seconds")
    )
    return (
        users.join(activity, "user_id", "left")
        .groupBy(
            period_start("signup_ts", "month").alias("signup_month"),
            "marketing_channel",
        )
        .agg(
            F.count("*").alias("cohort_size"),
            F.count("seconds").alias("active_users"),
            F.coalesce(F.sum("seconds"), F.lit(0)).alias("total_seconds"),
        )
        .withColumn("active_rate", F.col("active_users") / F.col("cohort_size"))
    )


def compute_cohort_retention(interactions: DataFrame) -> DataFrame:
    """Compute weekly retention rates, with cohorts defined by each user's first active week."""
    cohort_activity = materialize(
        interactions.select("user_id", week_start("first_event_ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_users"))
    )
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    cohort_spine = (
        cohort_activity.filter(F.col("week") == F.col("cohort_week"))
        .withColumn("last_week", cohort_activity.agg(F.max("week")).scalar())
        .select("cohort_week", "active_users", F.explode(weeks).alias("week"))
        .withColumnRenamed("active_users", "cohort_size")
    )
    return (
        cohort_spine.join(cohort_activity, ["cohort_week", "week"], "left")
        .fillna(0)
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
            "cohort_size",
            "active_users",
            (F.col("active_users") / F.col("cohort_size")).alias("retention_rate"),
        )
    )


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts and stickiness for each day.

    On any date, a user is counted once, through their most recent active day. User counts by
    active day and gap to the next active day are therefore sufficient, and only these aggregates
    are exploded across the rolling windows, rather than individual users.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    gap_counts = materialize(
        events.select("user_id", "event_date")
        .distinct()
        .withColumn(
            "gap",
            F.least(F.datediff(next_active_date, "event_date"), F.lit(max_window_days)),
        )
        .groupBy("event_date", "gap")
        .agg(F.count("*").alias("users"))
    )
    active_counts = (
        gap_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy(F.date_add("event_date", "age").alias("activity_date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("users"))).alias(
                    f"active_{days}d"
                )
                for days in ACTIVE_WINDOW_DAYS
            )
        )
    )
    return (
        build_date_spine(gap_counts, "event_date")
        .toDF("activity_date")
        .join(active_counts, "activity_date", "left")
        .fillna(0)
        .withColumn(
            "stickiness", F.try_divide("active_1d", f"active_{max_window_days}d")
        )
    )


def compute_growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    days_away = F.col("days_away")
    weekly_counts = materialize(
        events.select("user_id", week_start("event_date").alias("week_start"))
        .distinct()
        .withColumn(
            "days_away", F.datediff("week_start", F.lag("week_start").over(user_window))
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(days_away.isNull()).alias("new_users"),
            F.count_if(days_away == 7).alias("retained_users"),
            F.count_if(days_away > 7).alias("returning_users"),
        )
    )
    previous_week_counts = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("active_users").alias("active_before"),
    )
    return (
        build_date_spine(weekly_counts, "week_start", step_days=7)
        .join(weekly_counts, "week_start", "left")
        .join(previous_week_counts, "week_start", "left")
        .fillna(0)
        .withColumn("lapsed_users", F.col("active_before") - F.col("retained_users"))
        .drop("active_before")
    )


def build_engagement_profiles(star: Star) -> DataFrame:
    """Return each user's active days, longest streak, time spent, recency and top platform."""
    activity = materialize(
        star.events.groupBy("user_id", "session_id", "event_date").agg(
            F.count("*").alias("events"), F.sum("time_spent_seconds").alias("seconds")
        )
    )
    day_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    user_stats = (
        activity.groupBy("user_id", "event_date")
        .agg(F.sum("seconds").alias("seconds"))
        .withColumn("streak", F.unix_date("event_date") - day_number)
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.sum("seconds").alias("seconds"),
            F.max("event_date").alias("last_day"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("days").cast("int").alias("active_days"),
            F.max("days").cast("int").alias("longest_streak"),
            F.sum("seconds").alias("total_seconds"),
            F.max("last_day").alias("last_day"),
        )
    )
    platform_counts = (
        star.look_up(activity, "platform_type")
        .filter(F.isnotnull("platform_type"))
        .groupBy("user_id", "platform_type")
        .agg(F.sum("events").alias("events"))
    )
    main_platforms = first_per_key(
        platform_counts, ["user_id"], [F.desc("events"), "platform_type"]
    )
    latest_date = activity.agg(F.max("event_date")).scalar()
    measure_names = ["active_days", "longest_streak", "total_seconds"]
    return (
        star.users.join(user_stats, "user_id", "left")
        .join(main_platforms, "user_id", "left")
        .fillna(0, subset=measure_names)
        .select(
            "user_id",
            *measure_names,
            F.datediff(latest_date, "last_day").alias("days_since_last"),
            F.col("platform_type").alias("main_platform"),
        )
    )


def compare_as_was_and_as_is(
    interactions: DataFrame, user_history: DataFrame
) -> DataFrame:
    """Aggregate the standard measures by users' point-in-time and current favourite sport."""
    history = materialize(
        user_history.select("user_id", "row_active_start_ts", "fav_sport", "is_current")
    )
    current = history.filter("is_current").select(
        "user_id", F.col("fav_sport").alias("fav_sport_now")
    )
    versions = history.withColumnRenamed("fav_sport", "fav_sport_then").join(
        current, "user_id"
    )
    facts = interactions.select(
        "user_id",
        "session_id",
        "first_event_ts",
        "time_spent_seconds",
        "scroll_count",
        "completed_flag",
    )
    return (
        as_of_join(facts, versions, "user_id", "first_event_ts", "row_active_start_ts")
        .filter(F.isnotnull("is_current"))
        .groupBy("fav_sport_then", "fav_sport_now")
        .agg(*measures(*STANDARD_MEASURES))
    )
