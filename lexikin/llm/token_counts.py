"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs many times a text's size in memory, so long texts are encoded in overlapping
chunks. Tokens near a chunk's edges may be wrong. Adjacent chunks are spliced at a token boundary
that both contain and that the tokenizer provably never merges across, regardless of context: the
left chunk is then correct up to that boundary, and the right chunk from it onwards. If the overlap
has no such boundary, it is doubled until it does or the left chunk reaches the end of the text.
"""

import os
from bisect import bisect_left
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexikin.llm.sharing import share
from lexikin.llm.texts import select_id_and_text, map_slices

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128


class TokenChunk(NamedTuple):
    """Token ids of a chunk beginning at ``start``, with character offsets relative to it."""

    start: int
    ids: list[int]
    offsets: list[tuple[int, int]]

    def boundaries(self, low: int, high: int) -> dict[tuple[int, int, int], int]:
        """Map each (position, left id, right id) in a range to the number of preceding tokens."""
        first, last = (
            bisect_left(self.offsets, (bound - self.start,)) for bound in (low, high)
        )
        return {
            (self.start + self.offsets[i][0], self.ids[i - 1], self.ids[i]): i
            for i in range(max(first, 1), last)
            if self.offsets[i - 1][0] < self.offsets[i][0]
        }


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _spellings(self) -> list[str]:
        """The piece for each token id; empty for byte and unknown tokens, which never merge."""
        processor = self._processor
        return [
            (
                ""
                if processor.is_byte(i) or processor.is_unknown(i)
                else processor.id_to_piece(i)
            )
            for i in range(processor.get_piece_size())
        ]

    @cached_property
    def _joinable(self) -> set[str]:
        return {
            piece[i : i + 2] for piece in self._spellings for i in range(len(piece) - 1)
        }

    def count(self, text: str) -> int:
        """Count the tokens in a text without chunking."""
        return len(self._processor.encode(text))

    def chunk(self, text: str, start: int, end: int) -> TokenChunk:
        """Encode ``text[start:end]``."""
        encoded = self._processor.encode_as_offset_mapping(text[start:end])
        return TokenChunk(start, encoded["ids"], encoded["offsets"])

    def never_crosses(
        self, text: str, position: int, left_id: int, right_id: int
    ) -> bool:
        """Return whether no vocabulary piece contains the character bigram spanning a boundary."""
        return (
            self._spellings[left_id][-1:] + self._spellings[right_id][:1]
            not in self._joinable
        )


class HuggingFaceTokenizer:
    """Wrapper for a ``tokenizers`` model, which pre-tokenizes text into words before merging."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_spaces(self) -> bool:
        return (
            len(set(self.library.encode("a b", add_special_tokens=False).word_ids)) > 1
        )

    def count(self, text: str) -> int:
        """Count the tokens in a text without chunking."""
        return len(self.library.encode(text, add_special_tokens=False))

    def chunk(self, text: str, start: int, end: int) -> TokenChunk:
        """Encode ``text[start:end]``."""
        encoded = self.library.encode(text[start:end], add_special_tokens=False)
        return TokenChunk(start, encoded.ids, encoded.offsets)

    def never_crosses(
        self, text: str, position: int, left_id: int, right_id: int
    ) -> bool:
        """Return whether a boundary is next to a single word-ending space between letters."""
        space_index = position if text[position] == " " else position - 1
        context = text[max(space_index - 1, 0) : space_index + 2]
        is_single_space = (
            len(context) == 3 and context[1] == " " and context[::2].isalpha()
        )
        return self._splits_at_spaces and is_single_space


def load_tokenizer(path: str) -> SentencePieceTokenizer | HuggingFaceTokenizer:
    """Load a ``.model`` or ``.json`` file. Relative paths resolve against ``$TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    class_by_suffix = {".model": SentencePieceTokenizer, ".json": HuggingFaceTokenizer}
    if file.suffix not in class_by_suffix:
        raise ValueError(f"A tokenizer is a .model or a .json file, not {path}")
    return class_by_suffix[file.suffix](file.read_bytes())


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Count the tokens in each full text, excluding special tokens, in one pass with no shuffle.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_splices`` and ``n_widenings`` for every input
    row, including duplicates and rows with a null id. Null or empty texts have no tokens. Invalid
    UTF-8 bytes count as replacement characters. The token count is independent of the chunking.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    tokenizer = share(documents.sparkSession, load_tokenizer(tokenizer_path))

    def count_batch(batch: pa.RecordBatch) -> dict:
        counts = [
            count_tokens_chunked(tokenizer.value, text, chunk_chars, overlap_chars)
            for text in batch["text"].to_pylist()
        ]
        columns = zip(
            ["n_tokens", "n_splices", "n_widenings"], np.array(counts, np.int64).T
        )
        return {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], **dict(columns)}

    texts = select_id_and_text(documents).withColumns(
        {
            "n_bytes": F.octet_length("text").cast("long"),
            "text": F.make_valid_utf8("text"),
        }
    )
    schema = (
        "doc_id long, n_bytes long, n_tokens long, n_splices long, n_widenings long"
    )
    return map_slices(texts, count_batch, schema)


def count_tokens_chunked(
    tokenizer: SentencePieceTokenizer | HuggingFaceTokenizer,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> tuple[int, int, int]:
    """Return a text's token count and the number of chunk splices and overlap widenings used."""
    if len(text) <= chunk_chars + overlap_chars:
        return tokenizer.count(text), 0, 0
    n_tokens = n_splices = n_widenings = 0
    split_pos, overlap = chunk_chars, overlap_chars
    left = tokenizer.chunk(text, 0, split_pos + overlap)
    while split_pos + overlap < len(text):
        next_split_pos = split_pos + max(chunk_chars, overlap)
        right = tokenizer.chunk(text, split_pos, next_split_pos + overlap_chars)
        left_bounds, right_bounds = (
            chunk.boundaries(split_pos + 1, split_pos + overlap)
            for chunk in (left, right)
        )
        safe_bounds = (
            b
            for b in left_bounds
            if b in right_bounds and tokenizer.never_crosses(text, *b)
        )
        if boundary := next(safe_bounds, None):
            n_tokens += left_bounds[boundary] - right_bounds[boundary]
            n_splices += 1
            left, split_pos, overlap = right, next_split_pos, overlap_chars
        else:
            overlap *= 2
            n_widenings += 1
            left = tokenizer.chunk(text, left.start, split_pos + overlap)
    return n_tokens + len(left.ids), n_splices, n_widenings
