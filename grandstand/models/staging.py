"""Staging layer: convert empty strings to null and add date columns, without dropping rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.sources.schemas import TEXT, Table

# Maps timestamp columns to the UTC date column inserted immediately after each.
DATE_COLUMN_BY_TIMESTAMP = {
    "session_start_ts": "session_date",
    "event_ts": "event_date",
}

EVENT_TYPES = ("open", "scroll", "watch", "complete")
CONSUMPTION_EVENT_TYPES = ("scroll", "watch")

# The event types each measure applies to, and the completion threshold.
EVENT_TYPES_BY_MEASURE = {
    "time_spent_seconds": CONSUMPTION_EVENT_TYPES,
    "scroll_count": ("scroll",),
    "completion_pct": ("watch", "complete"),
}
COMPLETION_THRESHOLD_PCT = 95


def view_name(table: Table) -> str:
    return f"stg_{table.name}"


def staging_expressions(table: Table) -> list[str]:
    """Return a table's staging expressions as SQL strings, so catalog views can reuse them."""
    expressions = []
    for name, data_type in table.columns.items():
        expressions.append(
            f"nullif({name}, '') AS {name}" if data_type == TEXT else name
        )
        if name in DATE_COLUMN_BY_TIMESTAMP:
            expressions.append(f"to_date({name}) AS {DATE_COLUMN_BY_TIMESTAMP[name]}")
    return expressions


def stage(df: DataFrame, table: Table) -> DataFrame:
    """Stage the rows of `table`. Only `''` becomes null; strings are not trimmed or case-folded."""
    return df.selectExpr(*staging_expressions(table))


def derive_event_measures(events: DataFrame) -> DataFrame:
    """Zero out measures that do not apply to the event type, and recompute `completed_flag`.

    `changed` flags the corrected events. Staging does not apply this step automatically.
    """

    def mask_by_type(measure: str, types: tuple[str, ...]) -> Column:
        return F.when(F.col("event_type").isin(*types), F.col(measure)).otherwise(0)

    derived = {
        measure: mask_by_type(measure, types)
        for measure, types in EVENT_TYPES_BY_MEASURE.items()
    }
    is_complete = F.col("event_type").eqNullSafe("complete") | (
        derived["completion_pct"] >= COMPLETION_THRESHOLD_PCT
    )
    derived["completed_flag"] = is_complete.cast("smallint")
    is_changed = F.array(*derived.values()) != F.array(*derived)
    return events.withColumns(derived | {"changed": is_changed})
