import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from grandstand.llm import tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

FRAGMENTS = [*"aZé×÷яΣ1'.,! \n\t\r\x1c\x85\xa0 ́\x00😀", "'s", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


def assert_encoding_matches_library(
    encoder: tokens.Encoder, tokenizer: Tokenizer, texts: list[str]
):
    encoded = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, vocabularies):
    path = tokens.vocabulary_path(request.param, vocabularies)
    return tokens.Encoder(path), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
def test_word_cache_preserves_token_ids(encoders, texts):
    assert_encoding_matches_library(*encoders, texts)


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    for seed in range(3):
        assert_encoding_matches_library(
            *encoders, [generate_prose(seed, 3000), *EDGE_CASE_TEXTS[1:], "x" * 500]
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    vocabularies, tmp_path
):
    tokenizer = Tokenizer.from_file(
        tokens.vocabulary_path("byte_bpe_50k.json", vocabularies)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = tokens.Encoder(str(tmp_path / "prefixed.json"))
    assert_encoding_matches_library(encoder, tokenizer, [generate_prose(1, 200), ""])
