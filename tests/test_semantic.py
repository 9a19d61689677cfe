"""Tests that compare dashboard metric requests with reference SQL queries."""

from datetime import date

import pytest
from grandstand.analytics.semantic import (
    DASHBOARD_REQUESTS,
    MetricRequest,
    run_metric_request,
    run_metric_requests,
)
from grandstand.analytics.tiles import run_stored_requests
from grandstand.definitions import expand_definitions
from grandstand.models.star import Star
from grandstand.sources.schemas import METRIC_REQUESTS
from tests.support import assert_same_rows, raw, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def tiny(spark, tiny_site):
    return Star.from_folder(spark, tiny_site)


@pytest.fixture(scope="module")
def odd(spark, odd_site):
    return Star.from_folder(spark, odd_site)


def test_request_combines_filters_grain_and_date_range(odd, odd_site):
    request = MetricRequest(
        ["interactions", "user_count", "mean_seconds"],
        ["team_name"],
        filters={"marketing_channel": ["email", None], "sport_id": [1, 6, None]},
        grain="week",
        first_day=date(2024, 12, 22),
        last_day=date(2025, 1, 1),
    )
    reference_sql = """
        WITH teams AS (
            SELECT DISTINCT content_id, category_name
            FROM ${content_category_rollup}
            JOIN ${stg_categories} USING (category_id, category_level)
            WHERE category_level = 'team'
        ),
        sports AS (SELECT * FROM ${content_category_rollup} WHERE category_level = 'sport')
        SELECT date_trunc('week', first_event_ts)::DATE, category_name,
            count(*), count(DISTINCT user_id), avg(time_spent_seconds)
        FROM ${described_interactions} LEFT JOIN teams USING (content_id)
        WHERE coalesce(marketing_channel, 'email') = 'email'
            AND date_id BETWEEN 20241222 AND 20250101
            AND (content_id IN (SELECT content_id FROM sports WHERE category_id IN (1, 6))
                OR content_id NOT IN (SELECT content_id FROM sports))
        GROUP BY ALL"""
    assert_same_rows(
        run_metric_request(odd, request),
        run_sql(odd_site, expand_definitions(reference_sql)),
    )


CATEGORISED_INTERACTIONS_SQL = """
    ${described_interactions} LEFT JOIN (
        SELECT content_id, category_id, category_name
        FROM ${content_category_rollup} JOIN ${stg_categories} USING (category_id, category_level)
        WHERE category_level = '%s'
    ) USING (content_id)"""

DASHBOARD_REFERENCE_QUERIES = {
    "site_totals": """
        SELECT count(*), count(DISTINCT user_id), count(DISTINCT session_id),
            sum(time_spent_seconds), sum(scroll_count),
            count(*) FILTER (completed_flag > 0), avg((completed_flag > 0)::INTEGER)
        FROM ${described_interactions}""",
    "weekly_by_platform": """
        SELECT date_trunc('week', first_event_ts)::DATE, platform_type,
            count(*), count(DISTINCT user_id)
        FROM ${described_interactions} GROUP BY ALL""",
    "monthly_by_sport": f"""
        SELECT date_trunc('month', first_event_ts)::DATE, category_id, category_name,
            count(*), sum(time_spent_seconds)
        FROM {CATEGORISED_INTERACTIONS_SQL % "sport"} GROUP BY ALL""",
    "live_leagues_on_mobile": f"""
        SELECT category_id, category_name, count(DISTINCT user_id), avg(time_spent_seconds)
        FROM {CATEGORISED_INTERACTIONS_SQL % "league"}
        WHERE live_game_flag > 0 AND platform_type IN ('Android', 'iOS') GROUP BY ALL""",
    "daily_video_by_channel": """
        SELECT first_event_ts::DATE, marketing_channel, count(*), avg((completed_flag > 0)::INTEGER)
        FROM ${described_interactions} WHERE content_type = 'video' GROUP BY ALL""",
}


@pytest.mark.parametrize("tile", DASHBOARD_REQUESTS)
def test_dashboard_tiles_match_reference_sql(odd, odd_site, tile):
    expected = run_sql(odd_site, expand_definitions(DASHBOARD_REFERENCE_QUERIES[tile]))
    assert expected.num_rows
    assert_same_rows(run_metric_request(odd, DASHBOARD_REQUESTS[tile]), expected)


def test_item_tagged_with_two_filtered_teams_counts_once(tiny):
    request = MetricRequest(
        ["total_seconds"], filters={"team_name": ["Gulls", "Otters"]}
    )
    assert to_sorted_rows(run_metric_request(tiny, request)) == [(50,)]


def test_multiple_requests_are_combined_in_long_format(tiny):
    requests = {
        "all": MetricRequest(["interactions", "total_seconds"]),
        "sports": MetricRequest(["interactions"], ["sport_name"], grain="year"),
    }
    assert to_sorted_rows(run_metric_requests(tiny, requests)) == [
        ("all", None, None, "{}", "interactions", 4),
        ("all", None, None, "{}", "total_seconds", 65),
        (
            "sports",
            "year",
            date(2025, 1, 1),
            '{"sport_name":"Basketball"}',
            "interactions",
            3,
        ),
        ("sports", "year", date(2025, 1, 1), '{"sport_name":null}', "interactions", 1),
    ]


@pytest.mark.parametrize(
    "fields",
    [
        {"measures": []},
        {"measures": ["revenue"]},
        {"measures": ["interactions"], "dimensions": ["weather"]},
        {"measures": ["interactions"], "filters": {"weather": ["rain"]}},
        {"measures": ["interactions"], "grain": "fortnight"},
    ],
)
def test_invalid_request_fields_are_rejected(fields):
    with pytest.raises(ValueError):
        MetricRequest(**fields)


def test_invalid_stored_requests_do_not_affect_valid_ones(spark, tiny_site):
    team_filters = [
        ("team_name", ["Gulls", "Otters", None]),
        None,
        ("team_name", ["Otters", "Gulls"]),
    ]
    stored_requests = [
        (
            1,
            "twice",
            ["total_seconds"] * 2,
            None,
            [*team_filters, ("city", None)],
            None,
            None,
            None,
        ),
        (2, "nowhere", ["interactions"], ["city"], [("city", [])], "day", None, None),
        (3, "unnamed", [None], [], [], None, None, None),
        (
            4,
            "reversed",
            ["interactions"],
            [],
            [],
            None,
            date(2025, 1, 2),
            date(2025, 1, 1),
        ),
    ]
    tiles = run_stored_requests(
        Star.from_folder(spark, tiny_site), raw(spark, METRIC_REQUESTS, stored_requests)
    )
    assert to_sorted_rows(
        tiles.selectExpr("request_id", "value", "problem IS NOT NULL")
    ) == [
        (1, 50, False),
        (2, None, False),
        (3, None, True),
        (4, None, True),
    ]
