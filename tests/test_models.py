"""Tests for the warehouse models against hand-computed results."""

from datetime import date

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from grandstand.functions.text import readable_label
from grandstand.models import dimensions, fact, hierarchy, staging, users
from grandstand.models.star import Star
from grandstand.operators.frames import create_literal_df
from grandstand.sources.schemas import CATEGORIES, EVENTS, USER_CHANGES, USERS
from tests.support import (
    assert_same_rows,
    make_event,
    at_minute,
    physical_plan,
    to_sorted_rows,
    staged,
)


@pytest.fixture(scope="module")
def star(spark, tiny_site):
    return Star.from_folder(spark, tiny_site)


def test_fact_assigns_interaction_to_first_event_date(star):
    fact_df = fact.build_interaction_fact(star.events).drop(
        *fact.GRAIN, "first_event_ts", "last_event_ts"
    )
    assert to_sorted_rows(fact_df.drop("max_event_ts")) == [
        ("16c86fcc5704299fc93736620c5cf471", 20251231, 5, 2, 0, 0, 0, 0),
        ("281b2cdc3e8cd7356e2e596a744e767c", 20251229, 10, 3, 0, 0, 0, 0),
        ("8fc0a4ae31e63ceab4202c38b4ce4560", 20251231, 0, 0, 50, 1, 0, 1),
        ("d84025f8a3321628369d8bf3d2c20805", 20251228, 50, 0, 96, 1, 1, 0),
    ]


def test_fact_uses_one_shuffle_and_prunes_unused_columns(star):
    plan = physical_plan(fact.build_interaction_fact(star.events))
    assert plan.count("Exchange") == 1
    assert "event_type" not in plan


def test_blank_sessions_form_one_interaction_with_null_key(spark):
    events_df = staged(
        spark, EVENTS, [make_event(1, session=""), make_event(2, session="")]
    )
    fact_df = fact.build_interaction_fact(events_df).select(
        "content_session_id", "time_spent_seconds"
    )
    assert to_sorted_rows(fact_df) == [(None, 20)]


def test_int32_overflow_fails_fact_but_not_reports(spark):
    events_df = staged(
        spark, EVENTS, [make_event(1, seconds=2**31 - 1), make_event(2, seconds=1)]
    )
    assert to_sorted_rows(
        fact.interactions(events_df).select("time_spent_seconds")
    ) == [(2**31,)]
    with pytest.raises(ArithmeticException):
        fact.build_interaction_fact(events_df).collect()


def test_high_water_filter_is_pushed_down(star):
    stored_df = fact.build_interaction_fact(star.events.filter("event_id <= 2"))
    new_events_df = fact.filter_after_high_water_mark(
        star.events, fact.get_high_water_micros(stored_df)
    )
    assert "GreaterThan(event_ts" in physical_plan(new_events_df)
    assert to_sorted_rows(new_events_df.select("event_id")) == [(3,), (4,), (5,)]


def test_user_surrogate_key_hashes_start_timestamp_without_trailing_zeros(star):
    assert to_sorted_rows(users.user_dim(star.users).select("user_id", "user_sk")) == [
        (1, "95a29209aa04b9c127e80aea4d5b1104"),
        (2, "ef89e11ddf179110c8a3edb26fef5b8f"),
    ]


def test_missing_state_is_hashed_as_empty_but_stays_null(star):
    assert to_sorted_rows(dimensions.geo_dim(star.sessions)) == [
        ("2e4804402182c8fe1cc7784e55a392a3", "US", None, "New York"),
        ("491b884c81972cf6062325f91d6693dc", "CA", "ON", "Toronto"),
    ]


def test_date_dim_uses_iso_weeks_with_calendar_years(star):
    assert to_sorted_rows(dimensions.build_date_dim(star.events, star.sessions)) == [
        (20251228, date(2025, 12, 28), 7, 52, 12, 4, 2025, "2025-12", 1),
        (20251229, date(2025, 12, 29), 1, 1, 12, 4, 2025, "2025-12", 0),
        (20251230, date(2025, 12, 30), 2, 1, 12, 4, 2025, "2025-12", 0),
        (20251231, date(2025, 12, 31), 3, 1, 12, 4, 2025, "2025-12", 0),
    ]


def test_date_dim_covers_sessions_when_there_are_no_events(spark, star):
    assert (
        dimensions.build_date_dim(staged(spark, EVENTS, []), star.sessions).count() == 4
    )


def test_labels_capitalise_after_any_separator(spark):
    labels = {
        "game_event": "Game Event",
        "live-blog": "Live-Blog",
        "VIDEO": "Video",
        "top5clips_4k": "Top5clips 4k",
        " édito_SPÉCIAL\nx ": " Édito Spécial\nX ",
    }
    codes_df = create_literal_df(spark, [(code,) for code in labels], "code string")
    assert_same_rows(
        codes_df.withColumn("label", readable_label(F.col("code"))), labels.items()
    )


def test_derive_event_measures_is_idempotent(spark, odd_site):
    derived_df = staging.derive_event_measures(Star.from_folder(spark, odd_site).events)
    assert not derived_df.filter("changed").isEmpty()
    assert staging.derive_event_measures(derived_df).filter("changed").isEmpty()


def closure_of(spark, parents: dict):
    rows = [(node, "name", "team", parent, None) for node, parent in parents.items()]
    return hierarchy.build_category_closure(
        hierarchy.build_ancestor_chains(staged(spark, CATEGORIES, rows))
    )


def test_closure_has_no_depth_limit(spark):
    closure_df = closure_of(spark, {node: node - 1 for node in range(150)})
    expected = [
        (ancestor, node, node - ancestor)
        for node in range(150)
        for ancestor in range(node + 1)
    ]
    assert_same_rows(closure_df, expected)


def test_closure_of_long_cycle_contains_each_pair_once(spark):
    closure_df = closure_of(spark, {node: (node + 1) % 21 for node in range(21)})
    expected = [
        (ancestor, node, (ancestor - node) % 21)
        for node in range(21)
        for ancestor in range(21)
    ]
    assert_same_rows(closure_df, expected)


def test_history_without_changes_matches_user_dim(spark, star):
    history_df = users.build_user_dim_with_history(
        star.users, staged(spark, USER_CHANGES, [])
    )
    assert_same_rows(history_df, users.user_dim(star.users))


def test_interaction_joins_user_version_effective_at_its_start(spark):
    users_df = staged(spark, USERS, [(1, at_minute(0), "CA", "email", "Polo")])
    changes_df = staged(
        spark, USER_CHANGES, [(1, 1, 1, at_minute(10), "CA", "email", "Judo")]
    )
    events = [
        make_event(n, at_minute(offset), item=n)
        for n, offset in enumerate([-1, 0, 9.99, 10])
    ]
    versioned_df = users.with_user_version(
        fact.interactions(staged(spark, EVENTS, events)),
        users.build_user_dim_with_history(users_df, changes_df),
    )
    assert to_sorted_rows(versioned_df.select("content_id", "fav_sport")) == [
        (0, None),
        (1, "Polo"),
        (2, "Polo"),
        (3, "Judo"),
    ]
