import random
from collections import Counter, defaultdict

import pytest

from grandstand.llm import cube, mixing, queries
from grandstand.llm.mixing import mix_sources, plan_mix, weights_by_name
from tests.llm.corpora import create_documents_df, make_edge_case_rows, write_corpus
from tests.support import assert_same_rows, physical_plan, to_sorted_rows


def compute_redistributed_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: rank % 3 + 1 for rank, name in enumerate(names)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if scale * weight > 3 * sizes[name]
        ]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = 3 * sizes[name]
            del weights[name]


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Zed", "é", "small", "😀"], [60, 20, 10, 1, 9], k=1500
    )
    return [
        (i, "w " * int(rng.lognormvariate(4, 1)), name)
        for i, name in enumerate(sources)
    ]


def test_flight_phase_preserves_totals_and_leaves_at_most_two_undecided_units():
    rng = random.Random(1)
    sizes = sorted((rng.randrange(200) for _ in range(3000)), reverse=True)
    units = [cube.SamplingUnit(size, 0.37) for size in sizes]
    assert cube.run_flight_phase(units, rng) == [unit for unit in units if unit.is_open]
    assert sum(unit.is_open for unit in units) <= 2
    assert sum(unit.chance for unit in units) == pytest.approx(0.37 * 3000)
    assert sum(unit.chance * unit.size for unit in units) == pytest.approx(
        0.37 * sum(sizes)
    )


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    sizes, probability_sums = [900, 80, 70, 50, 50, 50, 30, 9, 4, 0, 0], [0.0] * 11
    for seed in range(4000):
        units = [cube.SamplingUnit(size, 0.3) for size in sizes]
        cube.run_flight_phase(units, random.Random(seed))
        probability_sums = [
            acc + unit.chance for acc, unit in zip(probability_sums, units)
        ]
    assert [total / 4000 for total in probability_sums] == pytest.approx(
        [0.3] * 11, abs=0.03
    )


@pytest.mark.parametrize(
    "units_per_group", [4096, 32], ids=["one flight", "merged flights"]
)
def test_source_totals_are_within_tolerance_of_targets(
    spark, tmp_path, monkeypatch, units_per_group
):
    monkeypatch.setattr(mixing, "UNITS_PER_GROUP", units_per_group)
    rows = (
        make_skewed_rows()
        + make_edge_case_rows()
        + [(7, "w " * 50, "repeated")] * 400
        + [(8, "", "wordless")]
    )
    report = queries.mixed_words(spark, write_corpus(tmp_path, rows)).collect()
    expected = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in report], expected)

    rows_by_source = defaultdict(list)
    for row in report:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in compute_redistributed_targets(sizes).items():
        source_rows = rows_by_source[name]
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert source_rows[0].target == pytest.approx(target)
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6
        assert len(source_rows) < 100 or abs_error < 0.01 * target


def test_mix_replicates_documents_as_planned_regardless_of_input_order(spark):
    rows = make_skewed_rows()[:300] + make_edge_case_rows()[:-1]
    weights = weights_by_name({"Zed": 2, "é": 5, None: 1})
    input_df = create_documents_df(spark, rows)
    mixed_df = mix_sources(input_df, weights)
    assert mixed_df.columns == input_df.columns
    assert physical_plan(mixed_df).count("Exchange") == 2
    assert set(to_sorted_rows(mixed_df)) <= set(to_sorted_rows(input_df))
    planned_copies = Counter()
    for row in plan_mix(
        create_documents_df(spark, rows[::-1]).repartition(3), weights
    ).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    assert (
        Counter(to_sorted_rows(mixed_df.select("doc_id", "source"))) == planned_copies
    )
    assert {source for _, source in +planned_copies} == {"Zed", "é", None}
