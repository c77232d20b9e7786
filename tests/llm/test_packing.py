"""Test tokenization against ``tokenizers`` and packing against sequential best-fit decreasing."""

import bisect
import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexikin.llm import queries
from lexikin.llm.encoding import TextEncoder, tokenize_into_pieces
from lexikin.llm.packing import pack_pieces, pack_sequences
from lexikin.llm.token_counts import load_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_rows_equal, temporary_conf, table

WORD_MODEL = "word_bpe_49k.json"
TEXT_FRAGMENTS = st.one_of(
    st.characters(max_codepoint=0x17F),
    st.characters(codec="utf-8"),
    st.sampled_from(
        [" ", " ", "\n", "'S", "'ll", "'", "the", "́", "Σ", "<|endoftext|>"]
    ),
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def load_encoder(name: str) -> TextEncoder:
    return TextEncoder(load_tokenizer(name))


def reference_pieces(rows, capacity: int) -> list[tuple]:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and the token ID bytes for each piece."""
    pieces = []
    for doc_id, text in rows:
        ids = [*library(WORD_MODEL).encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.01 * count_best_fit_bins([row.length for row in rows], capacity) + 1
    )


@pytest.mark.parametrize("name", [WORD_MODEL, "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, token_counts = load_encoder(name).encode(pa.array(texts))
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        tokens.tolist() for tokens in np.split(ids, np.cumsum(token_counts)[:-1])
    ] == expected


def test_encoder_matches_reference_on_all_latin_character_pairs():
    text = " ".join(chr(a) + chr(b) for a in range(0x190) for b in range(0x190))
    expected = library(WORD_MODEL).encode(text, add_special_tokens=False).ids
    assert load_encoder(WORD_MODEL).encode(pa.array([text]))[0].tolist() == expected


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 500),
        lambda rng: rng.choice([1, 1, 7, 251, rng.randint(1, 120)]),
    ],
    ids=["even", "mostly equal"],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, draw):
    rng = random.Random(6)
    pieces = [(n, draw(rng)) for n in range(3000)]
    rows = pack_pieces(table(spark, "id bigint, length int", pieces), 500).collect()
    assert sorted(row[:2] for row in rows) == pieces
    assert_well_packed(rows, 500)


def test_packing_uses_best_fit_regardless_of_partitioning(spark):
    lengths = [6, 8, 7, 3, 2, 2, None, 0, 11]
    schema = "length int, size string, offset string, rank string, piece string"
    pieces_df = table(spark, schema, [(length, *"abcd") for length in lengths])
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        placements = pack_pieces(pieces_df.repartition(3), 10).collect()
    assert_rows_equal(pack_pieces(pieces_df, 10), placements)
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append(row.length or 0)
        assert (row["size"], row.rank, row.piece) == ("a", "c", "d")
    assert sorted(sequences.pop(None)) == [0, 0, 11]
    assert sorted(map(sorted, sequences.values())) == [[2, 6], [2, 8], [3, 7]]


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (20, "a " * 63),
        (21, "a " * 64),
    ]
    rows.append((22, generate_text(random.Random(7), 20_000)))
    actual = []
    for row in pack_sequences(
        tokenize_into_pieces(documents(spark, rows), WORD_MODEL, 64), 64
    ).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual += [(doc_id, part.tobytes()) for doc_id, part in zip(row.doc_ids, parts)]
        assert len(row.ids) <= 4 * 64
    assert_rows_equal(
        actual, [(piece[0], piece[4]) for piece in reference_pieces(rows, 64)]
    )


def test_handles_empty_input(spark):
    assert queries.pack_with_defaults(documents(spark, [])).isEmpty()


def test_query_packs_every_piece(spark, small_dir):
    rows = queries.packed_pieces(spark, small_dir).collect()
    pieces = reference_pieces(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 2048
    )
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert_well_packed(rows, 2048)
