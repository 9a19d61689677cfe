import random
import re

from grandstand.llm import queries
from grandstand.llm.license_templates import BASE_PHRASES, NOTICES
from grandstand.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows


def reference_mentions(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    matches = [
        (pos, phrase.label)
        for phrase in BASE_PHRASES
        for pos in range(len(words))
        if words[pos : pos + len(phrase.text.split())] == phrase.text.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_license_mentions_match_brute_force_search(spark, tmp_path):
    rng = random.Random(1)
    words = [
        "MIT",
        "mit",
        "License",
        "license.",
        "APACHE",
        "general",
        "public",
        "lİcense",
        "x\n",
    ]
    texts = [rng.choice(" -_é").join(rng.choices(words, k=size)) for size in range(90)]
    rows = (
        make_document_rows(
            [*texts, generate_prose(1, 9000) + " General Public License"]
        )
        + make_edge_case_rows()
    )
    rows += [
        (5, "mit license", None),
        (5, "mit license", None),
        (None, "a mit license", None),
    ]
    report = queries.license_mentions(spark, write_corpus(tmp_path, rows)).collect()
    expected = [(doc_id, *reference_mentions(text)) for doc_id, text, _ in rows]
    assert_same_rows([row[:6] for row in report], expected)
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in report
    )


def test_detects_edited_notices_but_ignores_fragments(spark):
    notice = NOTICES[0].text
    words = re.findall(WORD_PATTERN, notice.lower())
    edited = [
        *words[:12],
        "two",
        "more",
        *words[12:30],
        *words[33:40],
        "changed",
        *words[41:],
    ]
    reordered = [
        word for pos in range(len(words), -1, -4) for word in words[pos : pos + 4]
    ]
    texts = [
        f"one two three {notice} {notice}",
        " ".join(edited),
        " ".join(words[:20]),
        " ".join(reordered),
        "Licensed under CC BY-NC 4.0.",
    ]
    rows = sorted(
        scan_licenses(create_documents_df(spark, make_document_rows(texts))).collect()
    )
    actual = [
        [(m.first_word, m.last_word, m.label, m.score) for m in row.matches]
        for row in rows
    ]
    n_words = len(words)
    assert actual == [
        [(3, n_words + 2, "mit", 1.0), (n_words + 3, 2 * n_words + 2, "mit", 1.0)],
        [(0, len(edited) - 1, "mit", (n_words - 4) / n_words)],
        [],
        [],
        [(2, 4, "cc-by-nc", 1.0)],
    ]


def test_each_notice_matches_only_its_own_template(spark):
    rows = scan_licenses(
        create_documents_df(spark, make_document_rows(n.text for n in NOTICES)), NOTICES
    ).collect()
    actual = [[match.template for match in row.matches] for row in sorted(rows)]
    assert actual == [[notice.name] for notice in NOTICES]
