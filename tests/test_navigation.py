"""Tests that item-to-item reports stay exact when sessions are too long to enumerate all pairs."""

import random

import pytest

from grandstand.analytics import navigation, queries
from grandstand.models.star import Star
from grandstand.operators.cooccurrence import Baskets
from grandstand.operators.frames import create_literal_df
from grandstand.sources.schemas import EVENTS
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_event,
    compute_exact_page_rank,
    to_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crawled_site(tmp_path_factory):
    """Write three crawler sessions covering much of the catalogue, plus some long and many short ones."""
    rng = random.Random(6)
    items = range(120)
    sessions = [items[:100], items[20:100], items[95:], items[100:]]
    sessions += [
        rng.sample(items[:60], rng.choice([2, 2, 3, 4, 7, 12])) for _ in range(90)
    ]
    sessions += [[70]] * 25 + [[101]] * 16 + [[102]] * 16
    views = [
        (f"s{i}", item)
        for i, session_items in enumerate(sessions)
        for item in session_items
    ]
    events = [
        make_event(n, session=session, item=item)
        for n, (session, item) in enumerate(views)
    ]
    return write_tables(tmp_path_factory.mktemp("crawled"), {EVENTS: events})


def test_co_engagement_is_exact_with_long_sessions(spark, crawled_site):
    actual_df = navigation.compute_co_engagement(
        Star.from_folder(spark, crawled_site).events, small_session=6
    )
    assert_same_rows(
        actual_df, run_reference_query(crawled_site, "content_co_engagement")
    )


def test_clusters_are_exact_with_long_sessions(spark, crawled_site):
    actual_df = navigation.cluster_stories(
        Star.from_folder(spark, crawled_site).events, small_session=6
    )
    assert_same_rows(actual_df, run_reference_query(crawled_site, "content_clusters"))


def test_pair_count_grows_linearly_for_large_baskets(spark):
    basket_items = [(basket, item) for basket in range(3) for item in range(5000)]
    baskets = Baskets(create_literal_df(spark, basket_items, "basket int, item int"))
    pairs_df = baskets.shared_baskets(prefer=["item"], keep=2)
    assert to_sorted_rows(pairs_df.groupBy("shared").count()) == [(3, 4999 + 4998)]


def test_navigation_rank_matches_exact_page_rank_within_tolerance(spark, sample_site):
    ranks = to_sorted_rows(queries.content_navigation_rank(spark, sample_site))
    items = sorted(
        set(run_reference_query(sample_site, "interactions")["content_id"].to_pylist())
    )
    item_index = {item: i for i, item in enumerate(items)}
    transitions = to_sorted_rows(
        run_reference_query(sample_site, "content_transitions")
    )
    edges = [
        (item_index[source], item_index[target], count)
        for source, target, count, _ in transitions
    ]

    assert [row[:2] for row in ranks] == [
        (
            item,
            sum(transition[2] for transition in transitions if transition[1] == item),
        )
        for item in items
    ]
    assert [row[2] for row in ranks] == pytest.approx(
        compute_exact_page_rank(len(items), edges), rel=0.001
    )
