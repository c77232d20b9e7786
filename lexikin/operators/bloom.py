"""A Bloom filter in native expressions, to drop rows or array elements before they are shuffled."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.functions.columns import array_literal

BITS_PER_VALUE = 24
N_PROBES = 6

# The filter travels with the plan, so it never has more words of 64 bits than this: one MiB.
MAX_WORDS = 1 << 17
_EXTRA_WORDS = 16


@dataclass(frozen=True)
class BloomFilter:
    """Holds all of its values, and about one in ten thousand others; more once it is full."""

    words: Sequence[int]

    @classmethod
    def of(cls, values: DataFrame) -> "BloomFilter":
        """The filter of a stored table's only column. Only its words are collected."""
        n_words = min(_EXTRA_WORDS + values.count() * BITS_PER_VALUE // 64, MAX_WORDS)
        probes = values.select(
            F.explode(F.array(*_probes(values[0], n_words))).alias("probe")
        )
        by_word = probes.groupBy(F.shiftright("probe", 6))
        filled = dict(
            by_word.agg(F.expr("bit_or(shiftleft(1L, probe % 64))")).collect()
        )
        return cls([filled.get(n, 0) for n in range(n_words)])

    def might_hold(self, value: Column) -> Column:
        """Whether a value may be one of the filter's. It can stand in an array lambda."""
        words = array_literal(self.words, "bigint")
        probes = F.array(*_probes(value, len(self.words)))
        return F.forall(
            probes, lambda n: F.bit_get(F.get(words, F.shiftright(n, 6)), n % 64) == 1
        )


def _probes(value: Column, n_words: int) -> list[Column]:
    hashes = [F.xxhash64(F.lit(seed), value) for seed in range(N_PROBES)]
    return [F.pmod(hashed, F.lit(64 * n_words)).cast("int") for hashed in hashes]
