"""Corpus-wide counting and lookup of text keys, such as words or shingles.

The full key table is too large to broadcast, and one row per occurrence is too expensive to
shuffle. Instead, distinct texts are hash-partitioned into blocks of bounded size, and keys into the
same number of buckets. Each block sends its distinct keys to their buckets via a ``ShuffleRoute``
and receives replies. This limits skew: even a key that occurs in every text costs its bucket only
one entry per block.

Block and bucket assignment depends only on hashes, so a retried task produces the same packets.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lexikin.llm.routing import (
    FAN_OUT,
    PACKET_SCHEMA,
    ShuffleRoute,
    partition_by_index,
    shuffle_to_receivers,
)
from lexikin.llm.texts import select_id_and_text, run_starts, text_column
from lexikin.session import get_shuffle_partitions
from lexikin.sources.scratch import materialize

BLOCK_BYTES = 1 << 24

# Fibonacci hashing: an odd number near 2^64 / golden ratio mixes keys into the product's high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, for use as a join or deduplication key."""
    return F.unhex(F.sha2(text_column(), 256))


def estimate_block_count(df: DataFrame, n_bytes: Column, block_bytes: int) -> int:
    """Return the number of blocks needed, at least the session's shuffle partition count."""
    total_bytes = df.agg(F.sum(n_bytes)).first()[0] or 0
    return max(get_shuffle_partitions(df.sparkSession), -(-total_bytes // block_bytes))


@dataclass(frozen=True)
class TextBlocks:
    """Each row's ``doc_id`` and ``digest``, plus the distinct texts partitioned into ``n`` blocks."""

    rows: DataFrame
    texts: DataFrame
    n: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> "TextBlocks":
        """Partition the texts into blocks, deduplicating within each task before the shuffle."""
        with_digest = select_id_and_text(documents).withColumn("digest", text_digest())
        rows = materialize(
            with_digest.selectExpr("doc_id", "digest", "octet_length(text) AS n_bytes")
        )
        n_blocks = estimate_block_count(rows, F.col("n_bytes"), block_bytes)
        texts = (
            with_digest.select("digest", "text")
            .mapInArrow(_deduplicate_batches, "digest binary, text string")
            .withColumn("block", F.pmod(F.hash("digest"), F.lit(n_blocks)))
        )
        distinct_texts = partition_by_index(texts, "block", n_blocks).dropDuplicates(
            ["block", "digest"]
        )
        return cls(rows.drop("n_bytes"), distinct_texts, n_blocks)

    def route(self, *kinds: str) -> ShuffleRoute:
        """Return a route for shuffling columns from blocks to buckets, or back."""
        return ShuffleRoute(self.n, kinds, FAN_OUT)

    def send(
        self,
        build_packets: Callable[[int, pa.RecordBatch], pa.Table],
        route: ShuffleRoute,
    ) -> GroupedData:
        """Build packets from each block's texts and group them by destination bucket."""
        packets = self.texts.groupBy("block").applyInArrow(
            lambda key, texts: build_packets(key[0].as_py(), _sort_by_digest(texts)),
            PACKET_SCHEMA,
        )
        return shuffle_to_receivers(packets, route)

    def receive(
        self,
        replies: DataFrame,
        process_block: Callable[[int, pa.RecordBatch, pa.Table], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's texts with its relayed replies and apply ``process_block``."""

        def process_group(key: tuple, texts: pa.Table, packets: pa.Table) -> pa.Table:
            parts = process_block(key[0].as_py(), _sort_by_digest(texts), packets)
            return pa.concat_tables(map(pa.table, parts))

        replies_by_block = partition_by_index(replies, "address", self.n).groupBy(
            "address"
        )
        return (
            self.texts.groupBy("block")
            .cogroup(replies_by_block)
            .applyInArrow(process_group, schema)
        )


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash 64-bit keys uniformly into ``n_buckets`` buckets."""
    return ((keys.view(np.uint64) * HASH_MULTIPLIER >> 32) * n_buckets >> 32).view(
        np.int64
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. Fastest on presorted runs."""
    order = np.argsort(keys, stable=True)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


def count_by_key(parts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across all arrays and their occurrence counts.

    To bound memory, pending partial counts are merged whenever they outgrow the merged result.
    """
    partial_counts = [(np.zeros(0, np.int64),) * 2]
    for part in parts:
        partial_counts.append(np.unique(part, return_counts=True))
        if sum(len(keys) for keys, _ in partial_counts[1:]) > len(partial_counts[0][0]):
            partial_counts = [sum_by_key(*map(np.concatenate, zip(*partial_counts)))]
    return sum_by_key(*map(np.concatenate, zip(*partial_counts)))


class KeyLookupTable:
    """Hash table over distinct 64-bit keys. Probes once, then uses binary search on a collision."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys, stable=True)
        self._absent = len(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._values = np.append(values[order], np.array(default, values.dtype))
        self._slots = np.full(4 * len(keys) + 1, self._absent, np.int32)
        self._slots[assign_buckets(self._keys[:-1], len(self._slots))] = np.arange(
            len(keys)
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = self._slots[assign_buckets(keys, len(self._slots))].astype(np.int64)
        collisions = np.flatnonzero(
            (indices != self._absent) & (self._keys[indices] != keys)
        )
        nearest = np.searchsorted(self._keys, keys[collisions])
        indices[collisions] = np.where(
            self._keys[nearest] == keys[collisions], nearest, self._absent
        )
        return self._values[indices]


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        index_by_digest = {
            digest: i for i, digest in enumerate(batch["digest"].to_pylist())
        }
        unseen_indices = [
            i for digest, i in index_by_digest.items() if digest not in seen
        ]
        yield batch.take(pa.array(unseen_indices, pa.int32()))
        seen.update(index_by_digest)


def _sort_by_digest(texts: pa.Table) -> pa.RecordBatch:
    return texts.sort_by("digest").combine_chunks().to_batches()[0]
