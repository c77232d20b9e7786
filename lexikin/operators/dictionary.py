"""Word-to-lexeme lookup tables, so that each distinct word is stemmed only once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.functions.columns import array_literal, lower_case
from lexikin.functions.porter import stem
from lexikin.operators import arcs

# Frequent words and their lexemes are embedded in the query plan; these limits cap them at 4 MiB.
FREQUENT_WORD_SLOTS = 1 << 16
FREQUENT_WORD_BYTES = 32


def extract_words(lines: DataFrame) -> DataFrame:
    """Return every head word and token ``word`` in the valid lines, including duplicates."""
    tokens = arcs.explode_tokens(arcs.get_valid_lines(lines))
    return tokens.selectExpr("stack(2, word, head_field) AS word")


def build_dictionary(words: DataFrame, fold_case: bool = False) -> DataFrame:
    """Map each distinct ``word`` to its ``lexeme``."""
    lexeme = stem(lower_case("word") if fold_case else "word")
    return words.select("word").distinct().withColumn("lexeme", lexeme)


@dataclass(frozen=True)
class FrequentWords:
    """A fixed-size stem cache that is available to every task without a join.

    Words are hashed into slots, and the most frequent word is kept on a collision.
    """

    words: Sequence[str]
    lexemes: Sequence[str]

    @classmethod
    def of(
        cls, lines: DataFrame, n_slots: int = FREQUENT_WORD_SLOTS
    ) -> "FrequentWords":
        """Build the cache from corpus lines. The choice of lines affects only performance."""
        entries = (
            extract_words(lines)
            .filter(
                f"octet_length(word) <= {FREQUENT_WORD_BYTES} AND is_valid_utf8(word)"
            )
            .groupBy("word")
            .count()
            .groupBy(_hash_slot(F.col("word"), n_slots).alias("slot"))
            .agg(F.max_by("word", F.struct("count", "word")).alias("word"))
            .withColumn("lexeme", stem("word"))
        )
        entries_by_slot = {
            slot: (word, lexeme) for slot, word, lexeme in entries.collect()
        }
        return cls(
            *zip(*(entries_by_slot.get(slot, ("", "")) for slot in range(n_slots)))
        )

    def stem(self, word: Column) -> Column:
        """Return the same result as ``porter.stem``, running the stemmer only on a cache miss."""
        slot = _hash_slot(word, len(self.words))
        words = array_literal(self.words, "string")
        lexemes = array_literal(self.lexemes, "string")
        return F.when(F.get(words, slot) == word, F.get(lexemes, slot)).otherwise(
            stem(word)
        )


def _hash_slot(word: Column, n_slots: int) -> Column:
    return F.pmod(F.hash(word), F.lit(n_slots))
