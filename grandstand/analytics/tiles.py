"""Run stored dashboard tile requests, isolating validation errors per tile."""

from pyspark.sql import DataFrame, Row

from grandstand.analytics.semantic import (
    PLAIN_DIMENSIONS,
    MetricRequest,
    run_metric_requests,
)
from grandstand.models.star import Star
from grandstand.operators.frames import create_literal_df
from grandstand.scratch import materialize

TILE_SCHEMA = "request string, request_id long, title string, problem string"
RESULT_SCHEMA = """
    request string, grain string, period_start date, dimensions string, measure string, value double
"""


def parse_stored_request(row: Row) -> MetricRequest:
    """Parse a `metric_requests` row, raising `ValueError` if the request is invalid.

    Null lists are treated as empty and names are deduplicated. A filter with a null value list
    is ignored, and multiple filters on the same dimension are intersected.
    """
    filters: dict[str, list] = {}
    for dimension, allowed in filter(None, row.filters or []):
        if allowed is not None:
            current_values = filters.get(dimension, allowed)
            filters[dimension] = [value for value in current_values if value in allowed]
    return MetricRequest(
        measures=list(dict.fromkeys(row.measures or [])),
        dimensions=list(dict.fromkeys(row.dimensions or [])),
        filters=filters,
        grain=row.grain,
        first_day=row.date_from,
        last_day=row.date_to,
    )


def run_stored_requests(star: Star, requests_df: DataFrame) -> DataFrame:
    """Run all stored requests and return the results in long format.

    A request with no results still gets one row, with the error in `problem` if it is invalid.
    Requests are configuration (one row per tile), so they are collected to the driver.
    """
    spark = requests_df.sparkSession
    requests = {}
    tiles = []
    for index, row in enumerate(requests_df.collect()):
        error_message = None
        try:
            requests[str(index)] = parse_stored_request(row)
        except ValueError as error:
            error_message = str(error)
        tiles.append((str(index), row.request_id, row.title, error_message))
    results_df = create_literal_df(spark, [], RESULT_SCHEMA)
    if requests:
        # Join the session, item and user attributes once and reuse the result for every tile.
        star.interactions = materialize(star.interactions_with(*PLAIN_DIMENSIONS))
        results_df = run_metric_requests(star, requests)
    tiles_df = create_literal_df(spark, tiles, TILE_SCHEMA)
    return tiles_df.join(results_df, "request", "left").drop("request")
