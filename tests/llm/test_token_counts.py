"""Test chunked token counts against full-text counts from the tokenizer libraries."""

import os
import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexikin.llm import queries
from lexikin.llm.token_counts import count_tokens, load_tokenizer, count_tokens_chunked
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_rows_equal, physical_plan

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"ab1.' \n\té𓀀中▁",
    "  ",
    "é",
    "'s",
    "the",
    "ing",
    "aaaaaaa",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=20).map("".join)

load_cached_tokenizer = cache(load_tokenizer)


@cache
def reference_token_counter(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, st.integers(4, 30), st.integers(1, 4))
def test_token_count_is_independent_of_chunking(name, text, chunk_size, overlap):
    assert count_tokens_chunked(load_cached_tokenizer(name), text, chunk_size, overlap)[
        0
    ] == reference_token_counter(name)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_overlap_widens_only_without_stable_boundary(name):
    plain_text = "some plain words here " * 200
    n_tokens, n_splices, n_widenings = count_tokens_chunked(
        load_cached_tokenizer(name), plain_text, 400, 32
    )
    assert (n_tokens, n_splices, n_widenings) == (
        reference_token_counter(name)(plain_text),
        10,
        0,
    )

    long_word_text = plain_text + "a" * 3001 + plain_text
    n_tokens, n_splices, n_widenings = count_tokens_chunked(
        load_cached_tokenizer(name), long_word_text, 400, 32
    )
    assert (
        n_tokens == reference_token_counter(name)(long_word_text)
        and n_splices > 10
        and n_widenings > 3
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, name):
    long_text = generate_text(random.Random(1), 300_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one"), (99, long_text)]
    counts_df = count_tokens(documents(spark, rows), name)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), reference_token_counter(name)(text))
        for doc_id, text in texts
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_handles_empty_input_and_invalid_utf8(spark):
    assert count_tokens(documents(spark, []), TOKENIZER_FILES[0]).isEmpty()
    # Synthetic data: text containing an invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(invalid_df, TOKENIZER_FILES[0]).first()[1:3] == (
        3,
        reference_token_counter(TOKENIZER_FILES[0])("a�b"),
    )


def test_query_flags_documents_exceeding_context_length(spark, medium_dir):
    texts = read_table_rows(medium_dir, "documents", "doc_id", "text")
    counts = [
        (n, len(text.encode()), reference_token_counter(TOKENIZER_FILES[0])(text))
        for n, text in texts
    ]
    rows = queries.token_counts(spark, medium_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows], [(*row, row[2] > 4096) for row in counts]
    )
    assert any(row.over_limit and row.n_splices for row in rows)
