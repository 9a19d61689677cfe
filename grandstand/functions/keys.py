"""Surrogate keys, hashed from natural keys so they are stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grandstand.functions.dates import format_timestamp


def composite_key(first: Column, *others: Column) -> Column:
    """Concatenate the columns as strings separated by `|`; null if any column is null."""
    parts = [first.cast("string")]
    for column in others:
        parts += [F.lit("|"), column.cast("string")]
    return F.concat(*parts)


def surrogate_key(*columns: Column) -> Column:
    return F.md5(composite_key(*columns))


def interaction_key() -> Column:
    """Return the surrogate key for a user, session and item; null if `session_id` is null."""
    return surrogate_key(F.col("user_id"), F.col("session_id"), F.col("content_id"))


def user_version_key(valid_from: Column) -> Column:
    """Return the surrogate key for the user profile version starting at `valid_from`."""
    return surrogate_key(F.col("user_id"), format_timestamp(valid_from))


def geo_key() -> Column:
    """Return the surrogate key for a location; null if `country` is null.

    A null state or city is hashed as an empty string.
    """
    state, city = (F.coalesce(name, F.lit("")) for name in ("state_province", "city"))
    return surrogate_key(F.col("country"), state, city)
