"""Semantic layer that lets dashboards query measures and dimensions by name without joins."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.analytics.measures import MEASURES, STANDARD_MEASURES, measures
from grandstand.functions.dates import period_start
from grandstand.models.dimensions import GEO_COLUMNS
from grandstand.models.star import Star
from grandstand.operators.frames import union_all

TIME_GRAINS = ("day", "week", "month", "quarter", "year")

# Single-valued dimensions: attributes of the interaction or of its session, item or user.
FLAG_DIMENSIONS = {
    "is_completed": "completed_flag",
    "is_live": "live_game_flag",
    "is_major": "major_tournament_flag",
}
PLAIN_DIMENSIONS = (
    *FLAG_DIMENSIONS,
    "content_id",
    "content_type",
    "author_id",
    "platform_type",
    *GEO_COLUMNS,
    "marketing_channel",
    "fav_sport",
)

# Multi-valued dimensions, joined through the content tag bridge.
BRIDGED_DIMENSIONS = {
    level: (f"{level}_id", f"{level}_name") for level in ("sport", "league", "team")
}
DIMENSIONS = (
    *PLAIN_DIMENSIONS,
    *(name for pair in BRIDGED_DIMENSIONS.values() for name in pair),
)


@dataclass(frozen=True)
class MetricRequest:
    """A request for measures over filtered interactions, grouped by dimensions and time grain.

    Each filter lists the allowed values of a dimension. Include `None` to match nulls.
    """

    measures: Sequence[str]
    dimensions: Sequence[str] = ()
    filters: Mapping[str, Sequence] = field(default_factory=dict)
    grain: str | None = None
    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self) -> None:
        if not self.measures:
            raise ValueError("A request needs at least one measure")
        _validate_names("measure", self.measures, MEASURES)
        _validate_names("dimension", [*self.dimensions, *self.filters], DIMENSIONS)
        _validate_names("grain", [self.grain] if self.grain else [], TIME_GRAINS)
        if self.first_day and self.last_day and self.first_day > self.last_day:
            raise ValueError("The first day lies after the last")

    @classmethod
    def from_json(cls, text: str) -> "MetricRequest":
        """Parse a request from a JSON object, with dates in ISO format such as `2025-01-31`."""
        fields = json.loads(text)
        date_fields = {name for name in ("first_day", "last_day") if fields.get(name)}
        return cls(
            **fields | {name: date.fromisoformat(fields[name]) for name in date_fields}
        )


def _validate_names(kind: str, names: Sequence[str], allowed: Sequence[str]) -> None:
    if unknown := [repr(name) for name in names if name not in allowed]:
        raise ValueError(
            f"Unknown {kind} {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )


def run_metric_request(star: Star, request: MetricRequest) -> DataFrame:
    """Return one row per period and dimension combination, with one column per measure.

    An interaction is counted at most once per output row, even if several of its tags match.
    """
    df = star.interactions
    if request.first_day:
        df = df.filter(F.col("date_id") >= int(f"{request.first_day:%Y%m%d}"))
    if request.last_day:
        df = df.filter(F.col("date_id") <= int(f"{request.last_day:%Y%m%d}"))
    df = star.look_up(df, *request.dimensions, *request.filters)
    df = df.withColumns(
        {name: F.col(flag) > 0 for name, flag in FLAG_DIMENSIONS.items()}
    )
    df = _apply_filters(df, request, PLAIN_DIMENSIONS)
    for level, columns in BRIDGED_DIMENSIONS.items():
        if any(
            name in request.dimensions or name in request.filters for name in columns
        ):
            df = _join_category_bridge(star, df, request, level)
    group_columns = list(request.dimensions)
    if request.grain:
        group_columns.insert(
            0, period_start("first_event_ts", request.grain).alias("period_start")
        )
    return df.groupBy(*group_columns).agg(*measures(*request.measures))


def _apply_filters(
    df: DataFrame, request: MetricRequest, dimensions: Sequence[str]
) -> DataFrame:
    for name, values in request.filters.items():
        if name in dimensions:
            df = df.filter(_null_safe_isin(name, values))
    return df


def _null_safe_isin(column: str, values: Sequence) -> Column:
    is_allowed = F.col(column).isin([value for value in values if value is not None])
    return is_allowed | F.isnull(column) if None in values else is_allowed


def _join_category_bridge(
    star: Star, df: DataFrame, request: MetricRequest, level: str
) -> DataFrame:
    """Join one level's category bridge, deduplicated by item and requested dimensions."""
    columns = BRIDGED_DIMENSIONS[level]
    bridge = (
        star.membership(level)
        .join(star.categories, "category_id")
        .select("content_id", "category_id", "category_name")
        .toDF("content_id", *columns)
    )
    filters = [request.filters[name] for name in columns if name in request.filters]
    if any(None in values for values in filters):
        viewed_items = star.interactions.select("content_id").distinct()
        bridge = viewed_items.join(bridge, "content_id", "left")
    group_columns = [name for name in columns if name in request.dimensions]
    bridge = (
        _apply_filters(bridge, request, columns)
        .select("content_id", *group_columns)
        .distinct()
    )
    return df.join(bridge, "content_id", "inner" if filters else "left")


def run_metric_requests(star: Star, requests: Mapping[str, MetricRequest]) -> DataFrame:
    """Run multiple requests and union the results in long format.

    There is one row per request, period, dimension combination and measure.
    `dimensions` holds the row's dimension values as a JSON object.
    """

    def run_and_unpivot(name: str, request: MetricRequest) -> DataFrame:
        dimensions_json = F.to_json(
            F.struct(*request.dimensions), {"ignoreNullFields": "false"}
        )
        id_columns = {
            "request": F.lit(name),
            "grain": F.lit(request.grain).cast("string"),
            "period_start": (
                F.col("period_start") if request.grain else F.lit(None).cast("date")
            ),
            "dimensions": dimensions_json,
        }
        value_columns = {
            measure: F.col(measure).cast("double") for measure in request.measures
        }
        wide_df = run_metric_request(star, request).withColumns(
            id_columns | value_columns
        )
        return wide_df.unpivot(
            list(id_columns), list(value_columns), "measure", "value"
        )

    return union_all(
        run_and_unpivot(name, request) for name, request in requests.items()
    )


# One request per tile of the built-in engagement dashboard.
DASHBOARD_REQUESTS = {
    "site_totals": MetricRequest(STANDARD_MEASURES),
    "weekly_by_platform": MetricRequest(
        ["interactions", "user_count"], ["platform_type"], grain="week"
    ),
    "monthly_by_sport": MetricRequest(
        ["interactions", "total_seconds"], ["sport_id", "sport_name"], grain="month"
    ),
    "live_leagues_on_mobile": MetricRequest(
        ["user_count", "mean_seconds"],
        ["league_id", "league_name"],
        filters={"is_live": [True], "platform_type": ["Android", "iOS"]},
    ),
    "daily_video_by_channel": MetricRequest(
        ["interactions", "completion_rate"],
        ["marketing_channel"],
        filters={"content_type": ["video"]},
        grain="day",
    ),
}
