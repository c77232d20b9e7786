"""Texts and their words, as columns of a plan and as Arrow arrays within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks work through this much text at a time, which bounds their memory and suits the CPU's caches.
SLICE_BYTES = 1 << 21


def text_column() -> Column:
    """The column ``text``, with the empty text for null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    """The number of words of ``text``."""
    return F.regexp_count(text_column(), F.lit(WORD_PATTERN)).cast("long")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """The two columns that text operators read."""
    return documents.select(F.col("doc_id").cast("long"), text_column().alias("text"))


def map_slices(
    table: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Turn each of the ``slices`` of a table into the named columns that ``compute`` returns."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch):
                yield pa.record_batch(compute(rows))

    return table.mapInArrow(computed, schema)


def iter_slices(
    rows: pa.RecordBatch, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``n_bytes`` of ``text`` each. No text is cut."""
    sizes = pc.binary_length(rows["text"]).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // n_bytes)
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, without a copy, and the offsets that delimit the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts in a row, each as its index in a vocabulary."""

    vocabulary: pa.Array
    indices: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words as they are written."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        coded = words.dictionary_encode()
        per_text = segment_sums(is_word, pc.list_value_length(split).to_numpy())
        return cls(coded.dictionary, coded.indices.to_numpy()[is_word], per_text)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word in the row."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        return hashed[self.indices]


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive segments of the given lengths, which may be 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[filled], dtype=sums.dtype
    )
    return sums


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions covered by segments of the given starts and lengths, in a row."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive segments as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )
