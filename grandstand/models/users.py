"""The SCD Type 2 user dimension, built with or without a profile change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.dates import format_timestamp
from grandstand.functions.keys import user_version_key
from grandstand.operators.ranking import first_per_key
from grandstand.operators.sequences import SlicedWindow, as_of_join
from grandstand.scratch import materialize

PROFILE_COLUMNS = ("country", "marketing_channel", "fav_sport")

# Sentinel end timestamp for current versions.
END_OF_TIME = "9999-12-31 00:00:00"


def user_dim(users: DataFrame) -> DataFrame:
    """Build the user dimension with one current version per user, valid from signup."""
    return _to_dimension_schema(
        get_signup_states(users).withColumn("valid_to", F.lit(None).cast("timestamp"))
    )


def build_user_dim_with_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one version per period of unchanged profile.

    Equivalent to `user_dim` when there are no changes.
    """
    states = get_signup_states(users).unionByName(get_change_states(changes, users))
    return _to_dimension_schema(build_profile_versions(states))


def _to_dimension_schema(versions: DataFrame) -> DataFrame:
    return versions.select(
        user_version_key(F.col("valid_from")).alias("user_sk"),
        "user_id",
        "signup_ts",
        *PROFILE_COLUMNS,
        F.col("valid_from").alias("row_active_start_ts"),
        F.coalesce("valid_to", F.lit(END_OF_TIME).cast("timestamp")).alias(
            "row_active_end_ts"
        ),
        F.isnull("valid_to").alias("is_current"),
    )


def cast_end_ts_to_string(user_dim: DataFrame) -> DataFrame:
    """Format the end timestamp as a string for clients like pandas that overflow on year 9999."""
    return user_dim.withColumn(
        "row_active_end_ts", format_timestamp(F.col("row_active_end_ts"))
    )


def get_signup_states(users: DataFrame) -> DataFrame:
    """Return each user's signup profile as a change record with a null `change_id`."""
    return users.select(
        "user_id",
        "signup_ts",
        F.col("signup_ts").alias("valid_from"),
        F.lit(None).cast("bigint").alias("change_id"),
        *PROFILE_COLUMNS,
    )


def get_change_states(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Return the profile changes of known users made at or after signup."""
    return (
        changes.join(users.select("user_id", "signup_ts"), "user_id")
        .where(F.col("changed_ts") >= F.col("signup_ts"))
        .withColumnRenamed("changed_ts", "valid_from")
        .select("user_id", "signup_ts", "valid_from", "change_id", *PROFILE_COLUMNS)
    )


def build_profile_versions(states: DataFrame) -> DataFrame:
    """Convert profile states into versions, each valid until the next one starts.

    States with the same user and timestamp are deduplicated, keeping the highest `change_id`. A
    state identical to the previous one does not create a version. `version_no` starts at 1, and
    the latest version has a null `valid_to`.
    """
    deduplicated = materialize(
        first_per_key(
            states, ["user_id", "valid_from"], [F.desc_nulls_last("change_id")]
        )
    )
    window = SlicedWindow.by_time(["user_id"], "valid_from")
    version_starts = (
        window.lag(
            deduplicated.withColumn("profile", F.struct(*PROFILE_COLUMNS)),
            "profile",
            "previous",
        )
        .where(~F.col("profile").eqNullSafe(F.col("previous")))
        .select(
            "user_id",
            "signup_ts",
            "valid_from",
            *PROFILE_COLUMNS,
            F.lit(1).alias("one"),
        )
    )
    numbered = window.running_sum(version_starts, "one", "version_no").drop("one")
    return window.lead(numbered, "valid_from", "valid_to")


def with_user_version(interactions: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Add the user's surrogate key and profile columns as of each interaction's start.

    The added columns are null for unknown users and for interactions that began before signup.
    """
    versions = user_dim.select(
        "user_id", "row_active_start_ts", "user_sk", *PROFILE_COLUMNS
    )
    return as_of_join(
        interactions, versions, "user_id", "first_event_ts", "row_active_start_ts"
    )
