"""Check that CachingEncoder matches the underlying tokenizer. All texts are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm.subwords import (
    LOWERCASE_LETTERS,
    BYTE_TOKENIZER,
    WORD_DELIMITER,
    WORD_TOKENIZER,
    CachingEncoder,
    resolve_tokenizer_path,
)
from tests.llm.support import run_duckdb_query

TEXT_FRAGMENTS = [
    *LOWERCASE_LETTERS,
    *"AZÀÞµİΣ😀7'.,-\t\n ́",
    *" " * 12,
    WORD_DELIMITER,
    "'s",
    "</w>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def assert_same_ids(request):
    path = resolve_tokenizer_path(None, request.param)
    encoder = CachingEncoder(path)
    tokenizer = Tokenizer.from_file(path)

    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    return assert_matches_tokenizer


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_encoder_matches_tokenizer_on_mixed_unicode_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_encoder_matches_tokenizer_with_cold_and_warm_cache(assert_same_ids, small):
    texts = run_duckdb_query(small, "SELECT text FROM documents")["text"].to_pylist()
    for _ in range(2):
        assert_same_ids(texts)


def test_encoder_matches_tokenizer_after_cache_eviction(small, monkeypatch):
    monkeypatch.setattr("modelyard.llm.subwords.REMEMBERED_WORDS", 64)
    path = resolve_tokenizer_path(None, WORD_TOKENIZER)
    encoder = CachingEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for text in run_duckdb_query(small, "SELECT text FROM documents")[
        "text"
    ].to_pylist():
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected
