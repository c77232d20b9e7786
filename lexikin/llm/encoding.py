"""Tokenize documents into pieces of token ids using a Hugging Face ``tokenizers`` model."""

import json
from array import array
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexikin.llm.sharing import share
from lexikin.llm.texts import (
    Words,
    select_id_and_text,
    map_slices,
    segment_ids,
    segment_positions,
    segment_sums,
)
from lexikin.llm.token_counts import HuggingFaceTokenizer, load_tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000

# Printable Latin characters that are already NFC-normalized and have a single lowercase form.
_LATIN = regex.compile(r"[!-~¡-įı-ſ]+")

# Byte-level models map printable bytes to themselves and the rest to code points from U+0100 up.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}

# Normalization and pre-tokenization steps of a tokenizer that ignores case and whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNCASED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``max_length`` tokens.

    Each output row has ``doc_id``, the ``piece`` index, the ``start`` token offset in the document,
    the ``length`` in tokens, and the ``ids`` as little-endian 32-bit integers. A null or empty text
    yields only the EOS token. Duplicate rows and rows with a null id each produce their own pieces.
    A task needs memory for roughly 30 times the size of the longest text.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    if not isinstance(tokenizer, HuggingFaceTokenizer) or max_length < 1:
        raise ValueError("Pieces need a .json tokenizer and a positive length")
    encoder = share(documents.sparkSession, TextEncoder(tokenizer))

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, token_counts = encoder.value.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        n_pieces = token_counts // max_length + 1
        doc_indices = segment_ids(n_pieces)
        piece_indices = segment_positions(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(
            token_counts[doc_indices] + 1 - piece_indices * max_length, max_length
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": [
                piece_ids.tobytes()
                for piece_ids in np.split(ids, np.cumsum(lengths)[:-1])
            ],
        }

    texts = select_id_and_text(documents).withColumn("text", F.make_valid_utf8("text"))
    return map_slices(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class TextEncoder:
    """Encoder that matches the ``tokenizers`` output, caching ids per word when that is safe."""

    def __init__(self, tokenizer: HuggingFaceTokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._word_ids is None:
            return _encode_and_flatten(
                lambda text: _encode_with_tokenizer(self._tokenizer.library, text),
                texts,
            )
        words = Words.of(texts)
        ids, lengths = _encode_and_flatten(self._word_ids.__getitem__, words.vocabulary)
        starts = (np.cumsum(lengths) - lengths)[words.indices]
        lengths = lengths[words.indices]
        return ids[segment_positions(starts, lengths)], segment_sums(
            lengths, words.per_text
        )

    @cached_property
    def _word_ids(self) -> "_WordIds | None":
        hf_tokenizer = self._tokenizer.library
        config = json.loads(hf_tokenizer.to_str())
        steps = (config["normalizer"] or {}).get("normalizers", [])
        steps += (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        added_tokens = config["added_tokens"]
        added_are_words = all(
            _LATIN.fullmatch(token["content"]) and not token["normalized"]
            for token in added_tokens
        )
        if steps != _UNCASED_NORMALIZERS or not added_are_words:
            return None
        return _WordIds(hf_tokenizer, [token["content"] for token in added_tokens])


class _WordIds(dict):
    """Cache of token ids (as bytes) by word, for a tokenizer that uses ``_UNCASED_NORMALIZERS``.

    Such a tokenizer never emits a token that spans whitespace. For Latin words, its steps reduce to
    lowercasing and one regex split, which is several times faster without the library's offset
    tracking. Other words, and words containing an added token, fall back to the full tokenizer.
    """

    def __init__(self, hf_tokenizer: Tokenizer, added_tokens: list[str]):
        self._library = hf_tokenizer
        self._merge = hf_tokenizer.model.tokenize
        self._split = regex.compile(_WORD_PATTERN).findall
        no_added_tokens_pattern = "".join(
            f"(?!.*{regex.escape(token)})" for token in added_tokens
        )
        self._is_plain = regex.compile(
            no_added_tokens_pattern + _LATIN.pattern
        ).fullmatch

    def __missing__(self, word: str) -> bytes:
        if not self._is_plain(word):
            ids = _encode_with_tokenizer(self._library, word)
        elif (parts := self._split(word.lower())) != [word]:
            return b"".join(map(self.__getitem__, parts))
        else:
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            ids = array(
                "I", [token.id for token in self._merge(byte_level_word)]
            ).tobytes()
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(ids) <= 64:
            self[word] = ids
        return ids


def _encode_with_tokenizer(hf_tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", hf_tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _encode_and_flatten(
    encode_func: Callable[[str], bytes], strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = list(map(encode_func, strings.to_numpy(zero_copy_only=False)))
    lengths = (
        np.fromiter(map(len, encoded), np.int64, len(encoded))
        // TOKEN_ID_DTYPE.itemsize
    )
    return np.frombuffer(b"".join(encoded), np.uint32), lengths
