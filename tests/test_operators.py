"""Tests for the skew-safe operators against brute-force implementations."""

import random
import statistics

import pytest

from grandstand.operators import graphs, sequences
from grandstand.operators.frames import create_literal_df
from grandstand.operators.ranking import top_k
from grandstand.operators.sequences import UnslicedWindow, SlicedWindow
from tests.support import (
    assert_same_rows,
    compute_exact_page_rank,
    at_minute,
    physical_plan,
    to_sorted_rows,
)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 0, 1, n]),
            n,
            at_minute(rng.randrange(90)),
            rng.choice([None, None, n]),
        )
        for n in range(120)
    ]
    return create_literal_df(spark, rows, "key int, id int, ts timestamp, value int")


@pytest.mark.parametrize(
    "function, arguments",
    [
        ("lag", ("value", "result")),
        ("lead", ("value", "result")),
        ("running_sum", ("id", "result")),
        ("fill_forward", ("value",)),
    ],
)
def test_sliced_window_matches_unsliced_window(series, function, arguments):
    sliced = SlicedWindow.by_time(["key"], "ts", "id")
    unsliced = UnslicedWindow(["key"], ["ts", "id"])
    assert_same_rows(
        *(
            getattr(window, function)(series, *arguments)
            for window in (sliced, unsliced)
        )
    )


def test_as_of_join_finds_latest_effective_version(spark, series):
    versions = [
        (key, at_minute(start), start) for key in (0, 1) for start in (5, 6, 10, 55)
    ]
    joined_df = sequences.as_of_join(
        series,
        create_literal_df(spark, versions, "key int, since timestamp, start int"),
        "key",
        "ts",
        "since",
    )
    expected = [
        (
            row_id,
            max(
                (n for k, valid_from, n in versions if k == key and valid_from <= ts),
                default=None,
            ),
        )
        for key, row_id, ts, _ in to_sorted_rows(series)
    ]
    assert_same_rows(joined_df.select("id", "start"), expected)


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        key: rng.choices([-9000, 0, 0, 1, 5000, 70_000], k=key) for key in range(1, 25)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_literal_df(spark, rows, "key int, value bigint")
    medians_df = sequences.exact_median(df, "key", "value", "median")
    assert_same_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_top_k_limits_each_group_before_the_shuffle(series):
    plan = physical_plan(top_k(series, ["key"], ["id"], 2, "rank"))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_page_rank_with_salted_hub_dangling_nodes_and_rank_sink(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SALT", 4)
    edges = [(0, node, node) for node in range(1, 30)] + [
        (node, 0, 2) for node in range(1, 20)
    ]
    edges += [(28, 29, 1), (29, 28, 5), (3, 4, 9)]
    scores_df = graphs.page_rank(
        spark.range(35).toDF("node"),
        create_literal_df(spark, edges, "source bigint, target bigint, weight bigint"),
    )
    actual = [score for _, score in to_sorted_rows(scores_df)]
    assert actual == pytest.approx(compute_exact_page_rank(35, edges), rel=0.001)
    assert sum(actual) == pytest.approx(1)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(-200, 400), 600)
    chain = nodes[:400]
    star = nodes[400:590]
    cycle = nodes[590:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star[1:])]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1]),
        (cycle[1], cycle[0]),
        (cycle[0], cycle[0]),
    ]
    actual_df = graphs.connected_components(
        create_literal_df(spark, edges, "source bigint, target bigint")
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )
