import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from grandstand.llm import queries
from grandstand.llm.packing import (
    BestFitPacker,
    PackingRules,
    Piece,
    merge_leftovers,
    pack_sequences,
)
from grandstand.llm.tokens import vocabulary_path
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    write_corpus,
)


@pytest.fixture(scope="module")
def vocabulary(vocabularies):
    return vocabulary_path(queries.PACKING_VOCABULARY, vocabularies)


def pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


def test_packer_selects_best_fit_window_and_emits_fullest():
    packer = BestFitPacker(PackingRules(capacity=10, open_windows=2, max_padding=10))
    assert get_piece_lengths(packer.pack(pieces(5, 7, 2, 6))) == [[7, 2]]
    assert get_piece_lengths(packer.open) == [[6], [5]]


def test_open_windows_and_padding_are_bounded_when_no_pieces_fit_together():
    rules = PackingRules(capacity=100, open_windows=4, max_padding=3)
    packer, emitted = BestFitPacker(rules), []
    for window in packer.pack(pieces(*[51] * 200, 1000)):
        assert len(packer.open) <= 4
        emitted.append(window)
    emitted += merge_leftovers(
        (piece for window in packer.open for piece in window.pieces), rules
    )
    assert all(window.room <= 3 for window in emitted[:-1])
    assert sum(map(sum, get_piece_lengths(emitted))) == 51 * 200 + 1000


def test_every_token_is_packed_exactly_once(spark, vocabulary):
    rng = random.Random(1)
    rows = (
        make_document_rows(
            generate_prose(seed, rng.randrange(150)) for seed in range(300)
        )
        + make_edge_case_rows()
    )
    rules = PackingRules(capacity=256, open_windows=8, max_padding=4)
    sequences = pack_sequences(
        create_documents_df(spark, rows), vocabulary, 1, rules
    ).collect()

    tokenizer = Tokenizer.from_file(vocabulary)
    expected = Counter()
    actual = Counter()
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update(
            (doc_id, len(ids), *indexed_id) for indexed_id in enumerate(ids)
        )
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            indexed_ids = enumerate(ids[offset : offset + piece.length], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, *indexed_id)
                for indexed_id in indexed_ids
            )
            offset += piece.length
        assert offset == len(ids) <= 256
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(len(sequence.ids) < 4 * (256 - 4) for sequence in sequences) <= 1


def test_report_checksums_each_piece(spark, vocabulary, tmp_path):
    texts = [generate_prose(seed, 300 * seed) for seed in range(8)]
    tokenizer = Tokenizer.from_file(vocabulary)
    report = queries.packed_pieces(
        spark, write_corpus(tmp_path, make_document_rows(texts))
    ).collect()
    assert {piece.doc_id for piece in report} == set(range(8))
    for piece in report:
        ids = tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids + [1]
        piece_token_ids = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(piece_token_ids),
        )
