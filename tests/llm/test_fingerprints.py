from statistics import mean

from pyspark.sql import functions as F

from grandstand.llm import fingerprints
from grandstand.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    piecewise_hash,
)
from grandstand.operators.frames import create_literal_df
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_prose


def compute_similarities(spark, pairs) -> list[float]:
    df = create_literal_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


def compute_text_similarities(spark, pairs) -> list[float]:
    return compute_similarities(
        spark, [[piecewise_hash(text.encode()) for text in pair] for pair in pairs]
    )


def test_fingerprint_matches_piecewise_hash_for_edge_case_rows(spark):
    rows = (
        create_documents_df(spark, make_edge_case_rows())
        .select("text", fingerprint(F.col("text")))
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows())
    assert all(actual == piecewise_hash((text or "").encode()) for text, actual in rows)
    assert piecewise_hash(b"") == "3::"


def test_long_text_hash_is_independent_of_chunk_size(monkeypatch):
    data = generate_prose(1, 20_000).encode()
    expected = piecewise_hash(data)
    monkeypatch.setattr(fingerprints, "BYTES_PER_STEP", 1000)
    assert piecewise_hash(data) == expected != piecewise_hash(data + b"!")
    assert len(piecewise_hash(b"ab" * 100_000)) < 140


def test_similarity_reflects_text_overlap(spark):
    texts = [generate_prose(seed, 100 + 37 * seed) for seed in range(40)]
    unrelated = [generate_prose(100 + seed, 100 + 37 * seed) for seed in range(40)]
    half_overlap_pairs = [
        (a, a[: len(a) // 2] + b[: len(a) // 2]) for a, b in zip(texts, unrelated)
    ]
    assert (
        min(
            compute_text_similarities(
                spark, [(text, "New start. " + text) for text in texts]
            )
        )
        > 0.75
    )
    assert 0.35 < mean(compute_text_similarities(spark, half_overlap_pairs)) < 0.6
    assert max(compute_text_similarities(spark, zip(texts, unrelated))) == 0


def test_signatures_are_compared_only_at_a_common_block_size(spark):
    # Synthetic fingerprints.
    base = "6:abcdefghij:KLMNOPQR"
    expected = {
        base: 1.0,
        "6:abcdefghiX:zzzzzzzz": 0.9,
        "12:KLMNOP:abcdefghij": 0.75,
        "3:KLMNOPQR:abcde": 0.5,
        "24:abcdefghij:KLMNOPQR": 0.0,
        "6:abcXefgXij:": 0.0,
        "3::": 0.0,
        None: None,
    }
    assert compute_similarities(spark, [(base, other) for other in expected]) == list(
        expected.values()
    )
    assert compute_similarities(spark, [(other, base) for other in expected]) == list(
        expected.values()
    )
