import random
from fractions import Fraction
from itertools import combinations

from grandstand.llm import jaccard, plain_sql, queries
from grandstand.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    build_similarity_graph,
)
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    physical_plan,
    to_sorted_rows,
)


def shingle_set(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(texts: list, width: int, threshold: str) -> dict[tuple, float]:
    shingle_sets = [shingle_set(text, width) for text in texts]
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    }


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts through successive small edits, so many pairs score near any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(6):
        variants = [generate_prose(cluster_id, 20 + 25 * cluster_id).split()]
        for _ in range(45):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                ["the", "of"], k=rng.randrange(3)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_report_matches_reference_sql(spark, tmp_path):
    words = [f"w{i}" for i in range(12)]
    edge_cases = [" ".join(words[:n]) for n in (12, 11, 10)] + [
        "ONE",
        "two\twords ",
        "É",
        "é",
    ]
    rows = (
        make_document_rows(generate_near_duplicates(1) + edge_cases)
        + make_edge_case_rows()
        + [(None, "one", None)]
    )
    corpus_dir = write_corpus(tmp_path, rows)
    report = queries.near_duplicate_components(spark, corpus_dir).toArrow()
    assert_same_table(
        report, run_sql(corpus_dir, plain_sql.NEAR_DUPLICATE_COMPONENTS_SQL)
    )


def test_salting_shingles_preserves_all_similar_pairs(shuffling_spark, monkeypatch):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_SALT", 5)
    texts = generate_near_duplicates(2) + [None, ""]
    members, pairs = build_similarity_graph(
        create_documents_df(shuffling_spark, make_document_rows(texts))
    )
    set_id_by_doc = dict(members.select("doc_id", "set_id").dropna().collect())
    similarities = {frozenset(pair[:2]): pair.jaccard for pair in pairs.collect()}
    similarities |= {frozenset([set_id]): 1.0 for set_id in set_id_by_doc.values()}
    actual = {
        pair: similarities[set_ids]
        for pair in combinations(sorted(set_id_by_doc), 2)
        if (set_ids := frozenset(map(set_id_by_doc.get, pair))) in similarities
    }
    assert actual == find_similar_pairs(texts, 5, "0.8")


def test_components_are_exact_with_few_leader_edges(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(4, 9))) for _ in range(250)
    ]
    labels = list(range(len(texts)))
    for pair in find_similar_pairs(texts, 1, "0.7"):
        min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
        labels = [min_label if label == max_label else label for label in labels]
    actual = find_jaccard_components(
        create_documents_df(spark, make_document_rows(texts)),
        shingle_words=1,
        threshold=0.7,
    )
    assert to_sorted_rows(actual.select("doc_id", "component_id")) == list(
        enumerate(labels)
    )
    assert 20 < len(set(labels)) < 220


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    expected = [
        (3, text + " end", "a"),
        (4, other_text, "b"),
        (4, generate_prose(3, 50), "b"),
        (6, None, None),
    ]
    duplicates = [
        (5, text, "c"),
        (None, text, None),
        expected[1],
        (9, other_text + " more", "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, duplicates + expected)
    )
    assert physical_plan(deduplicated_df).count("Exchange") == 2
    assert_same_rows(deduplicated_df, create_documents_df(spark, expected))
