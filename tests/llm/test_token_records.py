from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from grandstand.errors import MalformedInput
from grandstand.llm import token_records
from grandstand.llm.tokens import vocabulary_path
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows

ROWS = (
    make_edge_case_rows()
    + make_document_rows(generate_prose(seed, seed) for seed in range(120))[::-1]
)


@pytest.fixture(scope="module")
def vocabulary(vocabularies):
    return vocabulary_path("byte_bpe_50k.json", vocabularies)


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("token records"))
    token_records.write_records(
        create_documents_df(spark, ROWS), output_dir, vocabulary, end_id=0
    )
    # Simulate a partial file left by a task whose executor was lost.
    Path(output_dir, "records", "00000000-lost.rec").write_bytes(b"half a reco")
    return output_dir


def test_records_round_trip_in_order(spark, folder, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    records = sorted(
        token_records.scan_records(spark, folder).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in records]
    assert_same_rows(
        actual, [(row[0], tokenizer.encode(row[1] or "").ids + [0]) for row in ROWS]
    )
    doc_ids = [row.doc_id for row in records]
    assert doc_ids == sorted(doc_ids[:-2]) + [None, None]
    assert [row.start for row in records] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]


def test_index_supports_deterministic_shuffled_reads(spark, folder):
    index = token_records.read_index(spark, folder)

    def read_start_offsets(seed: int) -> list[int]:
        records = token_records.read_records(
            token_records.shuffle_index(index, seed), folder
        )
        return [row.start for row in records.collect()]

    first_order = read_start_offsets(1)
    second_order = read_start_offsets(2)
    assert first_order == read_start_offsets(1) != second_order
    assert sorted(first_order) == sorted(second_order) != first_order and len(
        first_order
    ) == len(ROWS)


def test_write_fails_if_completed_output_exists(spark, folder, vocabulary):
    with pytest.raises(AnalysisException, match="already exists"):
        token_records.write_records(
            create_documents_df(spark, []), folder, vocabulary, end_id=0
        )


@pytest.mark.parametrize("ids, width", [([0, 65535], 2), ([70000, 1], 4)])
def test_detects_corrupted_and_truncated_records(ids, width):
    ids = np.array(ids, "<u4").tobytes()
    record = token_records.serialize_record(-5, ids, width)
    assert token_records.parse_record(record) == (-5, ids)
    # Deliberately corrupt the record: flip a bit in each byte and truncate at each offset.
    for i in range(len(record)):
        for corrupted in (
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
            record[:i],
        ):
            with pytest.raises(MalformedInput):
                token_records.parse_record(corrupted)
