"""Stores for counts, lexemes and similarities, updated without reprocessing the corpus."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions.columns import checked_sum
from lexikin.operators import arcs, counts, dictionary, requests
from lexikin.operators.associations import apply_measures, join_counts
from lexikin.operators.counts import Counts
from lexikin.operators.gold import PAIR_KEY, explode_pair_sides
from lexikin.operators.similarity import (
    SIMILARITY_COLUMNS,
    compare_associations,
    compare_pairs,
)
from lexikin.sources.files import generate_folder_name
from lexikin.sources.scratch import materialize, scratch_scope
from lexikin.sources.vector_index import VectorIndex
from lexikin.sources.versioned import VersionedTable


class CountStore:
    """The three count tables and both totals, updated incrementally as lines are added or removed.

    Each change is idempotent by name and atomic across all tables. Every row also tracks its token
    count, which distinguishes a fully retracted row from one whose weights sum to 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._tally = VersionedTable(
            spark, folder, _merge_combined_counts, partition_by=("grain",)
        )

    def counts(self) -> Counts:
        """Return the current counts. ``last_batch`` is the latest batch that added to a pair."""
        return counts.split_combined_counts(self._tally.read())

    def add(self, name: str, lines: DataFrame, batch_no: int | None = None) -> bool:
        """Add new lines to the counts. Return False if the named change was already applied."""
        return self._apply(f"add {name}", lines, 1, batch_no)

    def withdraw(self, name: str, lines: DataFrame) -> bool:
        """Retract previously added lines. Return False if this retraction was already applied.

        Raise ``ValueError`` if the stored counts cannot have included these lines.
        """
        return self._apply(f"withdraw {name}", lines, -1, None)

    def merge_feed(self, feed: DataFrame) -> list[int]:
        """Deduplicate and add each feed batch in order. Return the newly applied batch numbers."""
        return [
            batch_no
            for batch_no, lines in split_feed_batches(feed).items()
            if self.add(f"batch {batch_no}", lines, batch_no)
        ]

    def _apply(
        self, change_name: str, lines: DataFrame, sign: int, batch_no: int | None
    ) -> bool:
        if self._tally.has_applied(change_name):
            return False
        with scratch_scope(lines.sparkSession):
            signed_columns = {
                column: F.col(column) * sign for column in ("weight", "n_tokens")
            }
            count_deltas = counts.aggregate_counts(
                counts.extract_observations(lines)
            ).withColumns(signed_columns | {"last_batch": F.lit(batch_no).cast("int")})
            if sign < 0:
                count_deltas = materialize(count_deltas)
                remaining_counts = _merge_combined_counts(
                    self._tally.read().unionByName(count_deltas)
                )
                if invalid_row := remaining_counts.filter("n_tokens <= 0").first():
                    raise ValueError(
                        f"Cannot {change_name}: it would leave {invalid_row.asDict()}"
                    )
            return self._tally.upsert(count_deltas, change_name)


class DictionaryStore:
    """A lookup table from each ``word`` to its ``lexeme`` and the batch that added it, if any.

    Entries are immutable, so each word is stemmed only once over the lifetime of the store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._entries = VersionedTable(spark, folder)

    def read(self) -> DataFrame:
        """Return the current entries."""
        return self._entries.read()

    def add(self, name: str, lines: DataFrame, batch_no: int | None = None) -> bool:
        """Insert new words from ``lines``. Return False if the named change was already applied."""
        if self._entries.has_applied(name):
            return False
        words = dictionary.extract_words(lines).distinct()
        if self._entries.exists():
            words = words.join(self.read(), "word", "left_anti")
        entries = dictionary.build_dictionary(words).withColumn(
            "added_batch", F.lit(batch_no).cast("int")
        )
        return self._entries.upsert(entries, name)

    def look_up(self, lines: DataFrame) -> DataFrame:
        """Apply ``arcs.explode_tokens`` to the valid lines and left join the dictionary entries."""
        return arcs.explode_tokens(arcs.get_valid_lines(lines)).join(
            self.read(), "word", "left"
        )


def split_feed_batches(feed: DataFrame) -> dict[int, DataFrame]:
    """Split a feed into deduplicated batches, keyed by ``batch_no`` in ascending order."""
    messages = feed.select("batch_no", "feed_id", "line").distinct()
    batch_numbers = sorted(
        row.batch_no for row in feed.select("batch_no").distinct().collect()
    )
    return {
        batch_no: messages.filter(f"batch_no = {batch_no}")
        for batch_no in batch_numbers
    }


def _merge_combined_counts(tallies: DataFrame) -> DataFrame:
    merged_counts = tallies.groupBy(*counts.COMBINED_COUNTS_KEY).agg(
        checked_sum("weight").alias("weight"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("last_batch").alias("last_batch"),
    )
    return merged_counts.filter("n_tokens != 0 OR weight != 0")


class SimilarityStore:
    """The 24 similarities for the gold pairs and user-requested pairs.

    The underlying associations are also stored, for scoring new pairs. The journal entry that
    commits the similarities records the associations folder, so the two are always consistent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._similarities = VersionedTable(spark, f"{folder}/similarities")
        self._requests = VersionedTable(spark, f"{folder}/requests")

    def exists(self) -> bool:
        """Return whether at least one ``refresh`` has completed."""
        return self._similarities.exists()

    def read(self) -> DataFrame:
        """Return an immutable snapshot of the table: pair key, ``in_gold`` and 24 similarities."""
        return self._similarities.read()

    def read_with_demand(self) -> DataFrame:
        """Return the table with ``n_requests``, the number of distinct requests for each pair."""
        if not self._requests.exists():
            return self.read().withColumn("n_requests", F.lit(0).cast("bigint"))
        request_counts = (
            self._requests.read()
            .groupBy(*PAIR_KEY)
            .agg(F.count("*").alias("n_requests"))
        )
        return (
            self.read().join(request_counts, PAIR_KEY, "left").fillna(0, ["n_requests"])
        )

    def refresh(self, gold_pairs: DataFrame, corpus_counts: Counts) -> None:
        """Rescore the gold and requested pairs from new counts and replace the table atomically.

        Every PMI and t-test depends on the corpus totals, so no existing row can be reused. Pairs
        are scored from the counts to avoid rereading and reshuffling the stored associations.
        """
        associations_folder = generate_folder_name("associations")
        compute_measures = partial(apply_measures, totals=corpus_counts.totals)
        VectorIndex.write(
            join_counts(corpus_counts),
            f"{self._folder}/{associations_folder}",
            derive=compute_measures,
        )
        pairs = gold_pairs.select(*PAIR_KEY, F.lit(True).alias("in_gold"))
        in_gold = True
        if self._requests.exists():
            requested_pairs = requests.get_requested_pairs(self._requests.read()).join(
                pairs, PAIR_KEY, "left_anti"
            )
            pairs = materialize(
                pairs.union(requested_pairs.withColumn("in_gold", F.lit(False)))
            )
            in_gold = None
        self._similarities.replace(
            self._compare(pairs, corpus_counts, in_gold), note=associations_folder
        )

    def extend(self, pair_requests: DataFrame) -> None:
        """Record the requests and add any requested pairs missing from the table.

        Both steps insert only missing rows, so the call is idempotent, even after partial failure.
        """
        if self._requests.exists():
            pair_requests = pair_requests.join(
                self._requests.read(), "request_id", "left_anti"
            )
        new_requests = requests.stem_requests(pair_requests).dropna()
        if new_requests.isEmpty():
            return
        missing_pairs = requests.get_requested_pairs(new_requests).join(
            self.read(), PAIR_KEY, "left_anti"
        )
        index = VectorIndex(self._spark, f"{self._folder}/{self._similarities.note()}")
        self._similarities.upsert(
            self._compare(materialize(missing_pairs), index, False)
        )
        self._requests.upsert(new_requests)

    def _compare(
        self, pairs: DataFrame, source: Counts | VectorIndex, in_gold: bool | None
    ) -> DataFrame:
        """Build similarity rows. ``in_gold`` applies to all pairs; if None, each keeps its own."""
        if isinstance(source, Counts):
            similarities = compare_pairs(pairs, source)
        else:
            similarities = compare_associations(
                pairs, source.look_up(explode_pair_sides(pairs))
            )
        if in_gold is None:
            with_gold_flag = similarities.join(pairs, PAIR_KEY)
        else:
            with_gold_flag = similarities.dropna(subset=PAIR_KEY).withColumn(
                "in_gold", F.lit(in_gold)
            )
        return with_gold_flag.selectExpr(*PAIR_KEY, "in_gold", *SIMILARITY_COLUMNS)
