import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from grandstand.llm import queries
from grandstand.llm.tokens import vocabulary_path
from grandstand.scratch import materialize
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, vocabularies, tmp_path):
    passage = generate_prose(100, 60)
    clean_texts = [generate_prose(seed, 150) for seed in range(30)]
    # Synthetic spam, a near-duplicate, and two documents that share a passage.
    dirty_texts = ["### buy now " * 30, clean_texts[0] + " extra"]
    dirty_texts += [f"{generate_prose(seed, 150)}\n{passage}" for seed in (101, 102)]
    corpus_dir = write_corpus(
        tmp_path, make_document_rows(clean_texts + dirty_texts) + make_edge_case_rows()
    )
    input_df = docs = queries.read_documents(spark, corpus_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema == input_df.schema
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
    filtered, deduplicated, without_repeats, mixed, packed = results

    def get_regular_doc_ids(rows) -> list[int]:
        return sorted(row.doc_id for row in rows if row.doc_id in range(100))

    assert get_regular_doc_ids(filtered) == [*range(30), 31, 32, 33]
    assert (
        get_regular_doc_ids(deduplicated)
        == get_regular_doc_ids(without_repeats)
        == [*range(30), 32, 33]
    )
    assert {row.text for row in without_repeats} >= set(clean_texts)
    assert all(
        passage[:50] not in row.text and row.n_chars == len(row.text)
        for row in without_repeats
    )
    assert set(mixed) <= set(without_repeats) and len(mixed) > len(set(mixed))
    tokenizer = Tokenizer.from_file(
        vocabulary_path(queries.PACKING_VOCABULARY, vocabularies)
    )
    expected = [
        token for row in mixed for token in [*tokenizer.encode(row.text).ids, 1]
    ]
    packed_ids = np.frombuffer(b"".join(sequence.ids for sequence in packed), "<u4")
    assert sorted(packed_ids.tolist()) == sorted(expected)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.license_mentions,
        queries.quality_verdicts,
        queries.shard_assignments,
        queries.token_record_digests,
    ],
)
def test_empty_corpus_returns_empty_result(spark, vocabularies, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []
