"""Tests that compare sketch estimates with exact results, on data large enough to force approximation."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grandstand.analytics import queries, sketches
from grandstand.operators.frames import create_literal_df
from tests.support import run_reference_query, to_sorted_rows


@pytest.fixture(params=["odd_site", "large_sample_site"])
def site(request):
    return request.getfixturevalue(request.param)


def test_category_reach(spark, site):
    approx = to_sorted_rows(queries.approx_category_reach(spark, site))
    exact = to_sorted_rows(run_reference_query(site, "exact_category_reach"))
    assert [row[:4] for row in approx] == [row[:4] for row in exact]
    errors = [
        (abs(row[4] - exact_row[4]), exact_row[4])
        for row, exact_row in zip(approx, exact, strict=True)
    ]
    assert all(error <= max(0.05 * user_count, 2) for error, user_count in errors)


def test_league_audience_overlap(spark, site):
    audiences = {
        key: set(users)
        for key, users in to_sorted_rows(
            run_reference_query(site, "exact_league_audiences")
        )
    }
    approx = to_sorted_rows(queries.approx_league_audience_overlap(spark, site))
    assert [row[:2] for row in approx] == list(combinations(audiences, 2))
    for a, b, approx_union, approx_intersection in approx:
        union = len(audiences[a] | audiences[b])
        intersection = len(audiences[a] & audiences[b])
        assert (
            max(abs(approx_union - union), abs(approx_intersection - intersection))
            <= 0.05 * union + 2
        )
        assert 0 <= approx_intersection <= approx_union


def test_time_spent_quantiles(spark, site):
    approx = to_sorted_rows(queries.approx_time_spent_quantiles(spark, site))
    exact = to_sorted_rows(run_reference_query(site, "sorted_time_spent"))
    for row, (*group, seconds) in zip(approx, exact, strict=True):
        assert row[:3] == (*group, len(seconds))
        tolerance = 0.005 * len(seconds) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(seconds, value) + 1
            max_rank = bisect_right(seconds, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(seconds)
                <= max_rank + tolerance
            )


def test_content_heavy_hitters(spark, site):
    approx = {
        row[:2]: row[2:]
        for row in to_sorted_rows(queries.approx_heavy_content(spark, site))
    }
    for week, content_id, event_count, total in to_sorted_rows(
        run_reference_query(site, "exact_weekly_item_events")
    ):
        if reported := approx.pop((week, content_id), None):
            assert reported == (total, pytest.approx(event_count, abs=0.001 * total))
            assert event_count >= 0.004 * total
        else:
            assert event_count < 0.005 * total
    assert not approx


def test_sketches_stay_accurate_at_high_cardinality(spark):
    events = spark.range(300_000).select(
        F.col("id").alias("user_id"),
        F.when(F.col("id") % 2 == 0, F.col("id") % 6)
        .otherwise(F.col("id"))
        .alias("content_id"),
        F.lit("2025-03-05").cast("date").alias("event_date"),
    )
    tags = create_literal_df(
        spark, [(0, 1), (2, 1), (2, 2), (4, 2)], "content_id int, category_id int"
    )

    reach = sketches.estimate_reach_by_period(
        sketches.build_daily_reach_sketches(events, tags)
    )
    assert [row[-1] for row in to_sorted_rows(reach)] == pytest.approx(
        [100_000] * 6, rel=0.05
    )
    (overlap,) = to_sorted_rows(sketches.estimate_audience_overlap(events, tags))
    assert overlap[2:] == pytest.approx((150_000, 50_000), abs=7_500)
    heavy_hitters = {
        item: count
        for _, item, _, count in to_sorted_rows(sketches.find_heavy_hitters(events))
    }
    assert heavy_hitters == pytest.approx(dict.fromkeys((0, 2, 4), 50_000), abs=300)
