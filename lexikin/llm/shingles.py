"""Build word shingle sets for a corpus, ordered by ascending document frequency."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lexikin.llm.blocks import (
    HASH_MULTIPLIER,
    KeyLookupTable,
    TextBlocks,
    assign_buckets,
)
from lexikin.llm.routing import PACKET_SCHEMA, MessageBatch, relayed
from lexikin.llm.texts import (
    Words,
    to_list_array,
    run_starts,
    segment_ids,
    segment_positions,
    segment_sums,
    iter_slices,
)

BITMAP_WORDS = 16

_LOW_32_BITS_MASK = (1 << 32) - 1


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the set sizes.

    Texts are ASCII-lowercased. A text shorter than ``width`` words yields one shingle, and a text
    with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded_lengths = np.where(words.per_text > 0, np.maximum(words.per_text, width), 0)
    starts = np.cumsum(padded_lengths) - padded_lengths
    n_positions = padded_lengths.sum()
    word_hashes = np.zeros(n_positions + width, np.uint64)
    word_hashes[segment_positions(starts, words.per_text)] = words.hashes()
    hashes = word_hashes[:n_positions]
    for offset in range(1, width):
        hashes = (hashes ^ hashes >> 29) * HASH_MULTIPLIER + word_hashes[
            offset : offset + n_positions
        ]
    n_shingles = np.maximum(padded_lengths - width + 1, 0)
    hashes = hashes[segment_positions(starts, n_shingles)].view(np.int64)
    for text_hashes in np.split(hashes, np.cumsum(n_shingles)[:-1]):
        text_hashes.sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[run_starts(hashes)] = is_first[np.cumsum(n_shingles)] = True
    return hashes[is_first[:-1]], segment_sums(is_first[:-1], n_shingles)


def build_ranked_shingle_sets(
    blocks: TextBlocks, width: int, min_shared_fraction: float
) -> DataFrame:
    """Return each distinct text's ``digest``, ``text_id``, set ``size`` and ``shared`` shingles.

    ``shared`` lists the shingles that may also occur in other texts, sorted by document frequency
    and then by hash. It is empty if they make up less than ``min_shared_fraction`` of the set.
    ``centrality``, the mean log document frequency, is highest at the centre of a near-duplicate
    cluster. Each shared shingle flips one bit of ``bitmap``, so the Hamming distance between two
    bitmaps is at most the size of the lists' symmetric difference (Sandes, Teodoro and Melo,
    "Bitmap filter", 2020).

    Shingles are counted by their bucket plus 32 more hash bits. Rare collisions inflate document
    frequencies, which changes the ordering but never hides an overlap.
    """
    n_buckets = blocks.n
    route = blocks.route("i4", "i4")

    def to_count_keys(shingles: np.ndarray) -> np.ndarray:
        return assign_buckets(shingles, n_buckets) << 32 | shingles & _LOW_32_BITS_MASK

    def count_shingles(block_id: int, texts: pa.RecordBatch) -> pa.Table:
        chunks = (
            to_count_keys(compute_shingle_sets(batch["text"], width)[0])
            for batch in iter_slices(texts)
        )
        count_keys, counts = np.unique(np.concatenate([*chunks]), return_counts=True)
        return route.pack(block_id, count_keys >> 32, count_keys, counts)

    def merge_counts(bucket: tuple, packets: pa.Table) -> pa.Table:
        return route.pack(bucket[0].as_py(), *_find_shared_keys(route.unpack(packets)))

    def rank_shingles(
        block_id: int, texts: pa.RecordBatch, packets: pa.Table
    ) -> Iterator[dict]:
        messages = route.unpack(packets)
        keys, totals = messages.columns
        count_keys = messages.senders().astype(np.int64) << 32 | keys.view(np.uint32)
        doc_freqs = KeyLookupTable(count_keys, totals, default=1)
        next_id = block_id << 32
        for batch in iter_slices(texts):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            counts = doc_freqs[to_count_keys(shingles)]
            text_idx = segment_ids(sizes)
            n_shared = segment_sums(counts > 1, sizes)
            n_shared[n_shared + 1e-6 < sizes * min_shared_fraction] = 0
            shared_idx = np.flatnonzero((counts > 1) & (n_shared > 0)[text_idx])
            order = np.argsort(
                text_idx[shared_idx] << 32 | counts[shared_idx], stable=True
            )
            yield {
                "digest": batch["digest"],
                "text_id": next_id + np.arange(len(batch)),
                "size": sizes,
                "shared": to_list_array(shingles[shared_idx[order]], n_shared),
                "bitmap": _build_bitmaps(shingles[shared_idx], n_shared),
                "centrality": segment_sums(np.log(counts[shared_idx]), n_shared)
                / np.maximum(sizes, 1),
            }
            next_id += len(batch)

    responses = relayed(
        blocks.send(count_shingles, route).applyInArrow(merge_counts, PACKET_SCHEMA),
        route,
    )
    set_fields = "size long, shared array<long>, bitmap array<long>, centrality double"
    return blocks.receive(
        responses, rank_shingles, f"digest binary, text_id long, {set_fields}"
    )


def _build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build a bitmap of ``BITMAP_WORDS`` 64-bit words for each text with at least one shingle."""
    word_idx, bit_idx = np.divmod(assign_buckets(shingles, 64 * BITMAP_WORDS), 64)
    bitmaps = np.zeros((np.count_nonzero(sizes), BITMAP_WORDS), np.int64)
    np.bitwise_xor.at(bitmaps, (segment_ids(sizes[sizes > 0]), word_idx), 1 << bit_idx)
    return to_list_array(bitmaps.ravel(), np.where(sizes > 0, BITMAP_WORDS, 0))


def _find_shared_keys(
    messages: MessageBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the requesting block, key and total count for keys that occur in multiple texts."""
    keys, counts = messages.columns
    keys_and_indices = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    keys = (keys_and_indices >> 32).astype(np.int32)
    indices = keys_and_indices & _LOW_32_BITS_MASK
    run_lengths = np.diff(run_starts(keys), append=len(keys))
    sums = segment_sums(counts[indices], run_lengths)
    totals = np.repeat(
        sums.clip(max=np.iinfo(np.int32).max).astype(np.int32), run_lengths
    )
    shared_idx = np.flatnonzero(totals > 1)
    return messages.senders()[indices[shared_idx]], keys[shared_idx], totals[shared_idx]
