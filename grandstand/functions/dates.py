"""Date and timestamp expressions. All assume that the session time zone is UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def date_id(day: Column | str) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer."""
    return month_id(day) * 100 + F.dayofmonth(day)


def month_id(day: Column | str) -> Column:
    """Convert a date or timestamp to a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def period_start(day: Column | str, grain: str) -> Column:
    """Truncate `day` to the start date of its day, week (Monday), month, quarter or year."""
    return F.to_date(day) if grain == "day" else F.trunc(day, grain)


def week_start(day: Column | str) -> Column:
    return period_start(day, "week")


def explode_periods(day: Column | str) -> Column:
    """Explode `day` into one (`grain`, `period_start`) row each for its day, week and month."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    return F.inline(F.array(*periods))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return F.weekday(day) + 1


def time_bucket_index(ts: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `interval` that contains `ts`."""
    return F.floor(F.unix_seconds(ts) / interval.total_seconds())


def time_bucket_start(ts: Column | str, interval: timedelta) -> Column:
    """Return the start of the time bucket that contains `ts`."""
    return F.timestamp_seconds(
        time_bucket_index(ts, interval) * int(interval.total_seconds())
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / 1_000_000


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as `2024-03-05 06:00:00.12+00`, without trailing fractional zeros."""
    return F.concat(ts.cast("string"), F.lit("+00"))
