"""Test token counts against the SentencePiece and Hugging Face tokenizers libraries."""

from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnspark.llm import jobs
from churnspark.llm.columns import resolve_tokenizer_path
from churnspark.llm.token_counts import (
    SentencePieceVocabulary,
    count_tokens,
    find_single_token_strings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def pieces():
    vocabulary = SentencePieceVocabulary(
        Path(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)).read_bytes()
    )
    return vocabulary, load_reference_encoder(jobs.COUNTING_TOKENIZER)


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_reference_on_edge_case_long_and_duplicate_rows(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (5, EDGE_CASE_TEXTS[5]),
        (99, generate_text(60_000, 0)),
    ]
    results = count_tokens(
        with_conflicting_columns(documents(spark, rows)), resolve_tokenizer_path(name)
    ).collect()
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(row[:3] for row in results) == Counter(expected)


def test_token_counts_job_matches_reference(spark, medium_dir):
    encode = load_reference_encoder(jobs.COUNTING_TOKENIZER)
    expected = {
        row["doc_id"]: len(encode(row["text"]))
        for row in read_rows(medium_dir, "documents")
    }
    results = jobs.token_counts(spark, medium_dir).collect()
    assert {row.doc_id: row.n_tokens for row in results} == expected
    assert all(row.over_limit == (row.n_tokens > 4096) for row in results)


def test_single_token_words_skip_bpe_merging(spark):
    docs_df = documents(spark, [(1, "the house of zugokuvi")])
    row = count_tokens(docs_df, resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)).first()
    assert (row.n_pre_tokens, row.n_merged) == (4, 1)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    ).isEmpty()


def test_single_token_strings_exclude_special_and_byte_pieces(pieces):
    single_token_strings = set(find_single_token_strings(pieces[0]))
    assert "▁the" in single_token_strings and not single_token_strings & {
        "<s>",
        "<0x41>",
    }


@settings(max_examples=300, deadline=None)
@given(st.text(" ▁\n\rab.é🙂", max_size=40))
def test_pre_token_lengths_sum_to_token_count_for_any_whitespace(pieces, text):
    vocabulary, encode = pieces
    assert sum(
        vocabulary.merged_lengths(vocabulary.pre_tokens([text]).flatten().to_pylist())
    ) == len(encode(text))
