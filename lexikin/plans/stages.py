"""The eight pipeline stages from corpus lines to pair similarities. Each persists its output."""

from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions.porter import stem
from lexikin.operators import arcs, associations, counts, gold, similarity, vectors
from lexikin.operators.counts import Totals
from lexikin.operators.dictionary import FrequentWords
from lexikin.session import run_in_parallel
from lexikin.sources import corpus, vector_files
from lexikin.sources.files import HadoopFiles, escape_glob
from lexikin.sources.scratch import materialize
from lexikin.sources.tables import COMPACT_CODEC, write_and_reload, write_partitions

# Result paths, relative to the output folder.
LINES = "1_lines"
PARSED_LINES = f"{LINES}/status=parsed"
REJECTED_LINES = f"{LINES}/status=quarantined"
QUARANTINE = "quarantine"
MERGED_TOKENS = "merged_tokens"
PAIR_COUNTS = "2_lexeme_feature_counts"
FEATURE_COUNTS = "3_feature_counts"
LEXEME_COUNTS = "4_lexeme_counts"
JOINED_COUNTS = "5_joined_counts"
ASSOCIATIONS = "6_associations"
GOLD_VECTORS = "7_gold_vectors"
SIMILARITIES = "8_pair_similarities"
GOLD_PAIRS = "gold_pairs"
UNWRITABLE_PAIRS = "unwritable_pairs"
TOTAL_PATH_TEMPLATE = "totals/{}.txt"

WORD_SAMPLE_BYTES = 1 << 26

Written = TypeVar("Written")


class Stages:
    """Pipeline stages that exchange results through storage, so each can run independently.

    New results are written to ``output``. ``locations`` maps the name of each completed result to
    its path; pass the locations from a previous run to resume from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.output = output
        self.locations = dict(locations or {})
        self._files = HadoopFiles(spark)
        self._scans: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read a persisted table by name."""
        if name not in self._scans:
            self._scans[name] = self.spark.read.parquet(
                escape_glob(self.locations[name])
            )
        return self._scans[name]

    def read_total(self, name: str) -> int:
        """Read a total, such as ``count_all_l`` or ``count_all_f``, from its sidecar file."""
        return int(
            self._files.read_text(self.locations[TOTAL_PATH_TEMPLATE.format(name)])
        )

    def write_total(self, name: str, total: int) -> None:
        """Write a total to a sidecar file containing a single number."""
        self._write(
            TOTAL_PATH_TEMPLATE.format(name),
            lambda path: self._files.write_text(path, f"{total}\n"),
        )

    def reformat(self, lines: DataFrame, stemmer: arcs.Stemmer = stem) -> DataFrame:
        """Stage 1: parse the lines, cluster them by root, and quarantine the invalid ones.

        A skewed root is split across several files.
        """
        parsed = arcs.parse_or_reject(lines, stemmer)
        lines_by_root = arcs.deserialize_tokens(
            arcs.serialize_tokens(parsed)
            .hint("rebalance", "root")
            .withColumn("status", F.expr("if(reason IS NULL, 'parsed', 'quarantined')"))
            .sortWithinPartitions("status", "root")
        ).select(*parsed.columns, "status")
        statuses = ["parsed", "quarantined"]
        partitions = write_partitions(
            lines_by_root, f"{self.output}/{LINES}", "status", statuses, COMPACT_CODEC
        )
        for name, (path, scan) in zip(
            [PARSED_LINES, REJECTED_LINES], partitions.items()
        ):
            self.locations[name], self._scans[name] = path, scan
        return self.read(PARSED_LINES).drop("line", "reason")

    def reformat_files(self, files: corpus.CorpusFiles, strict: bool = False) -> None:
        """Run stage 1 on corpus files, recording the file and line number of each rejected line.

        With ``strict``, the stage fails on the first structurally malformed line. If the corpus is
        large enough to justify the cost, stems are precomputed for the frequent words in a sample.
        """
        lines = corpus.read_files(self.spark, files)
        stemmer = stem
        if sum(file.n_bytes for file in files.values()) > 4 * WORD_SAMPLE_BYTES:
            sample = corpus.sample_lines(self.spark, files, WORD_SAMPLE_BYTES)
            stemmer = FrequentWords.of(sample).stem
        self.reformat(lines, stemmer)
        rejected = self.read(REJECTED_LINES)
        rejected_with_line_numbers = corpus.with_line_numbers(
            rejected.select(*lines.columns, "reason"),
            self.read(PARSED_LINES).union(rejected),
        )
        quarantine = self._store(rejected_with_line_numbers, QUARANTINE)
        if strict:
            arcs.raise_on_fatal_line(quarantine)

    def merge_tokens(self) -> DataFrame:
        """Extract the observations for stages 2 and 4 in a single pass over the parsed lines."""
        return self._store(
            counts.extract_parsed_observations(self.read(PARSED_LINES)), MERGED_TOKENS
        )

    def count_pairs(self, observations: DataFrame) -> DataFrame:
        """Stage 2: count lexeme-feature co-occurrences."""
        pair_counts = counts.count_pairs(observations).sortWithinPartitions(
            "lexeme", "feature"
        )
        return self._store(pair_counts, PAIR_COUNTS)

    def count_features(self) -> DataFrame:
        """Stage 3: compute the feature counts and their total."""
        feature_counts = counts.count_features(
            self.read(PAIR_COUNTS)
        ).sortWithinPartitions("feature")
        persisted = self._store(feature_counts, FEATURE_COUNTS)
        self.write_total("count_all_f", counts.sum_counts(persisted, "count_f"))
        return persisted

    def count_lexemes(self, weighted_lexemes: DataFrame) -> DataFrame:
        """Stage 4: compute the lexeme counts and their total."""
        lexeme_counts = counts.count_lexemes(weighted_lexemes).sortWithinPartitions(
            "lexeme"
        )
        persisted = self._store(lexeme_counts, LEXEME_COUNTS)
        self.write_total("count_all_l", counts.sum_counts(persisted, "count_l"))
        return persisted

    def count_all(self, observations: DataFrame) -> None:
        """Run stages 2 to 4, in parallel where possible, evaluating the observations only once."""
        materialized = materialize(observations)

        def count_pairs_and_features() -> None:
            self.count_pairs(materialized)
            self.count_features()

        run_in_parallel(
            self.spark,
            count_pairs_and_features,
            lambda: self.count_lexemes(materialized),
        )

    def join_lexeme_counts(self) -> DataFrame:
        """Stage 5: join the co-occurrence counts with the lexeme counts."""
        joined = associations.with_lexeme_counts(
            self.read(PAIR_COUNTS), self.read(LEXEME_COUNTS)
        )
        return self._store(joined, JOINED_COUNTS)

    def measure_associations(self) -> DataFrame:
        """Stage 6: compute the four association measures for each lexeme-feature pair."""
        joined = associations.with_feature_counts(
            self.read(JOINED_COUNTS), self.read(FEATURE_COUNTS)
        )
        totals = Totals(self.read_total("count_all_l"), self.read_total("count_all_f"))
        return self._store(associations.apply_measures(joined, totals), ASSOCIATIONS)

    def store_gold_pairs(self, gold_lines: DataFrame) -> DataFrame:
        """Write the distinct stem pairs from the valid gold lines for use in stages 7 and 8."""
        self.write_total("illegal_gold_lines", gold.report_malformed_lines(gold_lines))
        return self._store(
            gold.get_distinct_pairs(gold.parse_gold(gold_lines)), GOLD_PAIRS
        )

    def build_vectors(self, association_scores: DataFrame) -> DataFrame:
        """Stage 7: build the packed association vectors for the gold lexemes."""
        packed = vectors.pack_vectors(
            vectors.filter_vectors_by_pairs(self.read(GOLD_PAIRS), association_scores)
        )
        return self._store(
            packed.sortWithinPartitions("lexeme", "first_feature_no"), GOLD_VECTORS
        )

    def compare_pairs(self) -> DataFrame:
        """Stage 8: compute the 24 similarities for each gold pair."""
        vector_entries = vectors.unpack_vectors(self.read(GOLD_VECTORS)).drop(
            "feature_no", "n_features"
        )
        similarities = similarity.compare_vectors(self.read(GOLD_PAIRS), vector_entries)
        return self._store(similarities, SIMILARITIES)

    def export_vectors(self, folder: str) -> None:
        """Export the similarities as text, quarantining pairs that the format cannot represent."""
        similarities = self.read(SIMILARITIES)
        self._store(
            similarities.filter(~vector_files.is_writable_pair()), UNWRITABLE_PAIRS
        )
        vector_files.write_vector_folder(similarities, folder)

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        self._scans[name] = self._write(
            name, lambda path: write_and_reload(df, path, compression=COMPACT_CODEC)
        )
        return self._scans[name]

    def _write(self, name: str, write_fn: Callable[[str], Written]) -> Written:
        path = f"{self.output}/{name}"
        result = write_fn(path)
        self.locations[name] = path
        return result
