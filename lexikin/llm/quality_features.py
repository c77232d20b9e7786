"""Feature extraction for the quality ranker: surface text statistics and a hashed bag of words."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexikin.llm.texts import Words, segment_ids, segment_sums, text_bytes

WORD_HASH_BUCKETS = 1 << 16

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]


@dataclass(frozen=True)
class Features:
    """Dense ``statistics`` (one row per text) and a sparse bag of words for a batch of texts.

    ``slots`` and ``amounts`` hold the hash bucket indices and values of the non-zero entries, and
    ``n_slots`` holds the number of entries per text.
    """

    statistics: np.ndarray
    slots: np.ndarray
    amounts: np.ndarray
    n_slots: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract features from whole texts.

        Bag-of-words values are the square roots of the relative frequencies of the hashed words.
        """
        words = Words.of(pc.ascii_lower(texts))
        n_words = np.maximum(words.per_text, 1)
        text_ids = segment_ids(words.per_text)
        buckets = (words.hashes() % WORD_HASH_BUCKETS).astype(np.int64)
        text_bucket_keys = text_ids * WORD_HASH_BUCKETS + buckets
        unique_keys, counts = np.unique(text_bucket_keys, return_counts=True)
        slot_text_ids, slots = np.divmod(unique_keys, WORD_HASH_BUCKETS)
        n_slots = np.bincount(slot_text_ids, minlength=len(texts))

        is_bigram = text_ids[1:] == text_ids[:-1]
        bigram_keys = np.sort(
            (text_bucket_keys[1:] * WORD_HASH_BUCKETS + buckets[:-1])[is_bigram]
        )
        repeated_bigram_text_ids = (
            bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] // WORD_HASH_BUCKETS**2
        )
        doubled_word_text_ids = text_ids[1:][
            is_bigram & (words.indices[1:] == words.indices[:-1])
        ]
        word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.indices]
        word_counts = [
            words.per_text - n_slots,
            np.bincount(repeated_bigram_text_ids, minlength=len(texts)),
            np.bincount(doubled_word_text_ids, minlength=len(texts)),
            segment_sums(counts * (counts - 1), n_slots) / n_words,
            segment_sums(word_lengths <= 3, words.per_text),
            segment_sums(word_lengths >= 20, words.per_text),
        ]
        fractions = np.column_stack(
            [*_byte_class_fractions(texts), *(n / n_words for n in word_counts)]
        )
        statistics = np.column_stack([fractions, np.log(n_words), n_words**-0.5])
        return cls(statistics, slots, np.sqrt(counts / n_words[slot_text_ids]), n_slots)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's features with ``weights`` (word weights first)."""
        word_scores = segment_sums(weights[self.slots] * self.amounts, self.n_slots)
        return word_scores + (self.statistics * weights[WORD_HASH_BUCKETS:]).sum(axis=1)

    def summed(self, text_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the texts' feature vectors."""
        weighted_amounts = np.repeat(text_weights, self.n_slots) * self.amounts
        return np.r_[
            np.bincount(self.slots, weighted_amounts, WORD_HASH_BUCKETS),
            text_weights @ self.statistics,
        ]


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(text_data, minlength=256)
            for text_data in np.split(data, offsets[1:-1])
        ]
    )
    class_counts = np.array(
        [byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in BYTE_CLASSES]
    )
    return class_counts / np.maximum(np.diff(offsets), 1)
