import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grandstand.llm import anchors, bwt, queries, repeats
from grandstand.llm.batches import to_bytes_and_offsets
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_rows

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x00\x00\x00a\xff"), min_size=1, max_size=90
).map(bytes)


def compute_removal_masks(texts: list[bytes], length: int) -> list[bytearray]:
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\x01" * length
    return masks


def mask_to_spans(mask: bytearray) -> list[tuple]:
    return [match.span() for match in re.finditer(b"\x01+", mask)]


def make_rows_with_repeats() -> list[tuple]:
    passage = generate_prose(1, 70)
    base = generate_prose(2, 3000)
    hex_text = random.Random(3).randbytes(400).hex()
    texts = [
        f"{generate_prose(seed, 50)} {passage} {generate_prose(-seed, seed)}"
        for seed in range(10, 70)
    ]
    texts += [
        texts[0],
        texts[1][:450],
        base,
        base[:5000] + "edit" + base[5000:],
        base[700:1500],
    ]
    texts += [
        hex_text[:200],
        f"<{hex_text[:200]}>",
        hex_text[300:499],
        f"<{hex_text[300:499]}>",
    ]
    texts += [
        hex_text[500:650],
        hex_text[650:],
        hex_text[500:],
        "z" * 200,
        "y" * 201,
        "ab" * 6000,
    ]
    texts += [
        generate_prose(4, 20) * 3,
        generate_prose(5, 60) + generate_prose(6, 60) + generate_prose(5, 60),
    ]
    return make_document_rows(texts) + make_edge_case_rows()


@settings(max_examples=300, deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 24))
def test_bounded_lcp_matches_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = bwt.build_suffix_array(data, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0] + [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert bwt.compute_bounded_lcp(data[suffix_array - 1], limit).tolist() == expected


def test_identical_windows_have_the_same_anchor(monkeypatch):
    monkeypatch.setattr(anchors, "WINDOWS_PER_STEP", 37)
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"aaaaab", k=rng.randrange(120))) for _ in range(200)]
    runs = anchors.find_anchor_runs(*to_bytes_and_offsets(pa.array(texts)), 20, 9)
    anchor_by_window, covered = {}, []
    for text_index, start, end, anchor, may_repeat in zip(*runs):
        windows = [texts[text_index][pos : pos + 20] for pos in range(start, end - 19)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        covered += [(text_index, pos) for pos in range(start, end - 19)]
    assert covered == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 19)
    ]


def test_report_matches_brute_force(spark, tmp_path):
    rows, expected = make_rows_with_repeats(), []
    texts = [(text or "").encode() for _, text, _ in rows]
    for (doc_id, *_), text, mask in zip(rows, texts, compute_removal_masks(texts, 200)):
        retained_hash = hashlib.sha256(
            bytes(byte for byte, removed in zip(text, mask) if not removed)
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                len(mask_to_spans(mask)),
                retained_hash.hexdigest(),
            )
        )
    assert_same_rows(
        queries.repeated_bytes(spark, write_corpus(tmp_path, rows)), expected
    )


def test_splitting_oversized_routes_preserves_all_repeats(shuffling_spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_ROUTE_BYTES", 500)
    rows = make_rows_with_repeats()
    actual = repeats.find_repeats(
        create_documents_df(shuffling_spark, rows), min_bytes=24
    ).collect()
    masks = compute_removal_masks([(text or "").encode() for _, text, _ in rows], 24)
    assert_same_rows(
        [(row.doc_id, row.text, list(map(tuple, row.repeats))) for row in actual],
        [
            (doc_id, text, mask_to_spans(mask))
            for (doc_id, text, _), mask in zip(rows, masks)
        ],
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = "0123456789abcdef"
    texts = [
        f"xé{shared}😀y",
        f"vĩ{shared}😁w",
        f" {shared}\n",
        "a text of its own",
        None,
        "",
    ]
    input_df = create_documents_df(spark, make_document_rows(texts))
    result_df = repeats.remove_repeats(input_df, min_bytes=16)
    assert result_df.columns == input_df.columns
    assert to_sorted_rows(result_df.select("doc_id", "text")) == [
        (0, "xy"),
        (1, "vw"),
        *enumerate(texts[3:], 3),
    ]


def test_rejects_too_small_min_bytes(spark):
    with pytest.raises(ValueError):
        repeats.find_repeats(create_documents_df(spark, []), min_bytes=3)
