"""Exact counting of the frequent phrases in a corpus, using Rabin-Karp fingerprints.

Most n-grams occur only once, so shuffling them as strings would move many times the corpus size.

1. Texts are materialized in blocks of bounded size, with their words dictionary-encoded.
2. Each block computes the fingerprints of all its n-grams from one polynomial prefix hash. Each
   fingerprint is shuffled to a bucket with its local count and a pointer to one occurrence.
3. Each bucket sums the counts and returns the pointers of the frequent fingerprints.
4. The blocks decode those pointers into phrases, and the counts are aggregated by phrase.

Occurrences share a pointer only if their words compare equal, and the final aggregation groups by
text. A hash collision can therefore cause a rare phrase to be decoded needlessly, but never changes
a count. However common a phrase is, each block sends it to its bucket once, which limits skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.llm.routing import (
    FAN_OUT,
    PACKET_SCHEMA,
    ShuffleRoute,
    partition_by_index,
    shuffle_to_receivers,
)
from lexikin.llm.sharing import materialize_and_cleanup
from lexikin.llm.texts import (
    Words,
    to_list_array,
    run_starts,
    iter_slices,
    text_bytes,
    text_column,
)
from lexikin.session import get_shuffle_partitions
from lexikin.sources.scratch import materialize, release

UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 1 << 22
_PACKETS_PER_BATCH = 16

# Characters that split a text into pieces. A phrase never spans a delimiter.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Base of the polynomial hash. It is odd, so it has an inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)

# A pointer holds an n-gram's start position in its block and its width, followed by its local count.
_POINTER_DTYPES = ["i4", "i2", "i4"]

_BLOCK_SCHEMA = (
    "vocabulary array<string>, words binary, piece_lengths binary,"
    " langs array<string>, lang_lengths array<long>"
)


@dataclass(frozen=True)
class PhraseCounts:
    """Materialized ``phrases`` (lang, phrase, n_words, count) and word ``totals`` (lang, total)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    block_bytes: int = BLOCK_BYTES,
    fingerprint_bits: int = 64,
    fan_out: int = FAN_OUT,
) -> PhraseCounts:
    """Count phrases of 1 to ``max_words`` words per ``lang``, keeping those that reach ``min_count``.

    ASCII letters are lowercased. A phrase is a run of consecutive words with no delimiter between
    them, joined by single spaces. Overlapping occurrences and duplicate rows are all counted. A null
    ``lang`` becomes ``UNKNOWN_LANGUAGE``. Null or empty texts and other columns are ignored, and
    empty input produces no phrases. Texts are never split across blocks, so a task needs memory for
    about 20 times the size of the longest text.

    The last three parameters affect performance only, never the result.
    """
    if max_words < 1 or not 1 <= fingerprint_bits <= 64 or fan_out < 2:
        raise ValueError(
            "Phrases need a word, fingerprints 1 to 64 bits, and a fan-out of 2"
        )
    encoded_blocks = _materialize_blocks(documents, block_bytes)
    blocks, n_blocks = _assign_block_ids(encoded_blocks)
    n_buckets = max(n_blocks, get_shuffle_partitions(documents.sparkSession))
    bucket_route = ShuffleRoute(n_buckets, ["u4", *_POINTER_DTYPES], fan_out)
    block_route = ShuffleRoute(n_blocks, _POINTER_DTYPES, fan_out)

    def build_packets(block: _Block, block_id: int) -> pa.Table:
        fingerprints, *pointers = block.ngrams(max_words, fingerprint_bits)
        buckets = ((fingerprints & 0xFFFFFFFF) * n_buckets >> 32).astype(np.int32)
        return bucket_route.pack(
            block_id, buckets, (fingerprints >> 32).astype("u4"), *pointers
        )

    def fingerprint_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                yield from build_packets(_Block(batch, row), block_id).to_batches(
                    _PACKETS_PER_BATCH
                )

    def filter_frequent(bucket_key: tuple, packets: pa.Table) -> pa.Table:
        unpacked = bucket_route.unpack(packets)
        fingerprints, *pointers = unpacked.columns
        frequent_indices = np.flatnonzero(
            _group_sum_per_element(fingerprints, pointers[-1]) >= min_count
        )
        columns = [
            column[frequent_indices] for column in (unpacked.senders(), *pointers)
        ]
        return block_route.pack(bucket_key[0].as_py(), *columns)

    def decode_phrases(block: pa.Table, packets: pa.Table) -> pa.Table:
        return _Block(block, 0).spell(max_words, *block_route.unpack(packets).columns)

    bucketed = shuffle_to_receivers(
        blocks.mapInArrow(fingerprint_blocks, PACKET_SCHEMA), bucket_route
    )
    frequent_pointers = materialize_and_cleanup(
        bucketed.applyInArrow(filter_frequent, PACKET_SCHEMA)
    )
    phrases = materialize_and_cleanup(
        partition_by_index(blocks, "block", n_blocks)
        .groupBy("block")
        .cogroup(shuffle_to_receivers(frequent_pointers, block_route))
        .applyInArrow(decode_phrases, "lang string, phrase string, count long")
        .groupBy("lang", "phrase")
        .agg(
            F.expr("regexp_count(phrase, ' ') + 1 AS n_words"),
            F.sum("count").alias("count"),
        )
        .filter(F.col("count") >= min_count)
    )
    word_counts = encoded_blocks.select(
        F.inline(F.arrays_zip("langs", "lang_lengths")).alias("lang", "total")
    )
    totals = materialize(word_counts.groupBy("lang").agg(F.sum("total").alias("total")))
    release(encoded_blocks, frequent_pointers)
    return PhraseCounts(phrases, totals)


class _Block:
    """The dictionary-encoded words of a batch of texts, segmented by piece and by language."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, row: int):
        word_ids, piece_lengths = (
            np.frombuffer(batch[name][row].as_buffer(), np.int32)
            for name in ("words", "piece_lengths")
        )
        lang_lengths = batch["lang_lengths"][row].values.to_numpy()
        lang_ids = np.repeat(np.arange(len(lang_lengths), dtype=np.int32), lang_lengths)
        self.words = Words(batch["vocabulary"][row].values, word_ids, piece_lengths)
        self.langs = Words(batch["langs"][row].values, lang_ids, lang_lengths)

    def ngrams(self, max_words: int, fingerprint_bits: int) -> list[np.ndarray]:
        """Return the fingerprint, one start position, width and count of each run of equal n-grams."""
        lengths = self.words.per_text
        n_words = len(self.words.indices)
        remaining_words = np.repeat(np.cumsum(lengths), lengths) - np.arange(n_words)
        prefix_hashes = np.r_[
            np.uint64(0), np.cumsum(self.words.hashes() * _powers(_HASH_BASE, n_words))
        ]
        inverse_powers = _powers(_INVERSE_HASH_BASE, n_words)
        salts = self.langs.hashes()
        runs = []
        for width in range(1, max_words + 1):
            starts = np.flatnonzero(remaining_words >= width)
            ngram_hashes = (
                prefix_hashes[starts + width] - prefix_hashes[starts]
            ) * inverse_powers[starts]
            fingerprints = (
                (ngram_hashes + salts[starts])
                >> (64 - fingerprint_bits)
                << (64 - fingerprint_bits)
            )
            runs.append(self._runs(fingerprints, starts.astype(np.int32), width))
        return [np.concatenate(column) for column in zip(*runs)]

    def spell(
        self, max_words: int, starts: np.ndarray, widths: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Decode each pointer into its ``lang``, ``phrase`` and ``count``."""
        tables = []
        for width in range(1, max_words + 1):
            ngram_starts = starts[widths == width]
            words = [
                self.words.vocabulary.take(self.words.indices[ngram_starts + n])
                for n in range(width)
            ]
            columns = {
                "lang": self.langs.vocabulary.take(self.langs.indices[ngram_starts]),
                "phrase": pc.binary_join_element_wise(
                    *words, pa.scalar(" ", words[0].type)
                ),
                "count": counts[widths == width].astype(np.int64),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def _runs(self, fingerprints: np.ndarray, starts: np.ndarray, width: int) -> tuple:
        """Sort n-grams by fingerprint and merge adjacent ones with the same language and words."""
        order = np.argsort(fingerprints)
        starts = starts[order]
        is_run_start = np.diff(self.langs.indices[starts], prepend=-1) != 0
        for n in range(width):
            is_run_start |= np.diff(self.words.indices[n:][starts], prepend=-1) != 0
        run_offsets = np.flatnonzero(is_run_start)
        counts = np.diff(run_offsets, append=len(starts)).astype(np.int32)
        widths = np.full(len(counts), width, np.int16)
        return fingerprints[order[run_offsets]], starts[run_offsets], widths, counts


def _materialize_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Encode texts into blocks without a shuffle, and materialize them so pointers stay valid."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for batch_slice in iter_slices(batch, max(block_bytes // 8, 1)):
                buffer.append(batch_slice)
                if sum(part.nbytes for part in buffer) >= block_bytes:
                    yield _encode_block(pa.concat_batches(buffer))
                    buffer = []
        if buffer:
            yield _encode_block(pa.concat_batches(buffer))

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), text_column().alias("text"))
    blocks = texts.mapInArrow(encode_batches, _BLOCK_SCHEMA).withColumn(
        "origin", F.monotonically_increasing_id()
    )
    return materialize(blocks, group_rows=1)


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch of texts as a single block row."""
    batch = batch.sort_by("lang")
    data, offsets = text_bytes(pc.ascii_lower(batch["text"]))
    is_delimiter = np.isin(np.arange(256), list(PHRASE_DELIMITERS))[data]
    piece_offsets = np.sort(np.r_[offsets, np.flatnonzero(is_delimiter)])
    cleaned_data = np.where(is_delimiter, np.uint8(ord(" ")), data)
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, *map(pa.py_buffer, (piece_offsets, cleaned_data))
    )
    words = Words.of(pieces)
    langs = batch["lang"].dictionary_encode()
    lang_piece_starts = np.searchsorted(
        piece_offsets, offsets[run_starts(langs.indices.to_numpy())]
    )
    lang_word_starts = np.r_[0, np.cumsum(words.per_text)][lang_piece_starts]
    lang_lengths = np.diff(lang_word_starts, append=len(words.indices))
    return pa.record_batch(
        {
            "vocabulary": to_list_array(
                words.vocabulary.cast(pa.string()), [len(words.vocabulary)]
            ),
            "words": [words.indices.tobytes()],
            "piece_lengths": [words.per_text.astype(np.int32).tobytes()],
            "langs": to_list_array(
                langs.dictionary.cast(pa.string()), [len(lang_lengths)]
            ),
            "lang_lengths": to_list_array(lang_lengths, [len(lang_lengths)]),
        }
    )


def _assign_block_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Add a compact ``block`` id derived from the partition id and the row index within it.

    Returns the blocks and an exclusive upper bound on their ids.
    """
    partition_id = F.shiftright("origin", 33)
    row_index = F.col("origin") % (1 << 33)
    n_partitions, max_rows = (
        (max_value or 0) + 1
        for max_value in blocks.agg(F.max(partition_id), F.max(row_index)).first()
    )
    block_id = (row_index * n_partitions + partition_id).cast("int")
    return blocks.withColumn("block", block_id).drop("origin"), n_partitions * max_rows


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def _group_sum_per_element(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of ``counts`` over all elements with the same key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    group_totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    sums = np.empty(len(keys), np.int64)
    sums[order] = np.repeat(group_totals, np.diff(starts, append=len(keys)))
    return sums
