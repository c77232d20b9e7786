"""Exact Jaccard self-join of documents over word shingles, using grouped prefix filtering.

With every set sorted by ascending shingle frequency, two similar sets must share a shingle in their
short prefixes. Texts with the same size and prefix behave identically under these filters, so they
are collapsed into one group (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).
Group pairs go through prefix, size and positional filters, then are expanded to member pairs, which
are verified on their full sets. Shingles unique to one text cannot match, so prefixes that differ
only in those count as equal, and a text whose prefix has only unique shingles is pruned up front.

Pages generated from the same template share prefixes without being similar. A bitmap filter prunes
most of these pairs inside the group and member joins, before any pair is shuffled.

Clustering does not need every edge. The first pass compares texts with the most central text of
each prefix shingle, which connects most of a near-duplicate cluster in a linear number of
comparisons. While many texts remain unconnected, each is compared with a few random candidates. The
exhaustive join runs last and only considers pairs that are not yet connected.
"""

import itertools
import math
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.llm.blocks import BLOCK_BYTES, TextBlocks, text_digest
from lexikin.llm.sharing import materialize_and_cleanup
from lexikin.llm.shingles import BITMAP_WORDS, build_ranked_shingle_sets
from lexikin.operators.graph import build_component_stars
from lexikin.operators.joins import lookup_join, tiled_join
from lexikin.operators.ordering import top_k_per_group
from lexikin.sources.scratch import release

SHINGLE_WORDS = 5
MIN_JACCARD = 0.8

# In a random pass, each text is paired per shingle with about this many texts from outside that
# shingle's largest cluster.
NUM_RANDOM_CANDIDATES = 16

# Random passes continue while each leaves at most this fraction of the unconnected texts.
PASS_REDUCTION_THRESHOLD = 0.75

# A bitmap summary (the ``outline`` column) holds the bitwise AND and OR of a group's bitmaps.
_SINGLETON_SUMMARY_SQL = "struct(n_shared, bitmap AS in_all, bitmap AS in_any)"


class JaccardJoin:
    """Similarity self-join over the materialized shingle sets of a corpus.

    ASCII letters are lowercased, and shingles are identified by 64-bit hashes. A text with fewer
    than ``width`` words forms a single shingle. A null text or one without words has an empty set
    and matches nothing, not even its exact duplicates. The threshold is inclusive and interpreted
    as a decimal fraction. Rows are matched on text alone, regardless of id. Each task needs memory
    for about 20 times the longest text.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = MIN_JACCARD,
        block_bytes: int = BLOCK_BYTES,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold is above 0 and at most 1"
            )
        self._above, self._below = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        text_blocks = TextBlocks.of(documents, block_bytes)
        self._rows = text_blocks.rows
        min_overlap = f"(size * {self._above} + {self._below - 1}) div {self._below}"
        self._sets = materialize_and_cleanup(
            build_ranked_shingle_sets(text_blocks, width, self._above / self._below)
            .selectExpr(
                "*",
                "size(shared) AS n_shared",
                f"slice(shared, 1, greatest(int(size(shared) - {min_overlap}) + 1, 0)) AS prefix",
            )
            .withColumn("group", F.xxhash64("size", "n_shared", "prefix"))
        )
        self._linkable = self._sets.filter("n_shared > 0").drop("digest")

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each input row.

        ``component_id`` is the smallest id in the connected component, and ``copy_of`` the smallest
        id with identical text; null ids are ignored. A text without words gets its own id in both.
        """
        return lookup_join(self._rows, self._classified, ["digest"]).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size = 0, doc_id, component_id) AS component_id",
            "if(size = 0, doc_id, copy_of) AS copy_of",
        )

    def links(self) -> DataFrame:
        """Return each pair of distinct, similar texts once: ``doc_a``, ``doc_b`` and ``jaccard``.

        Texts are identified by their ``copy_of`` id from ``classes``, with the smaller id first.
        """
        members = self._linkable.drop("shared")
        postings = _build_prefix_postings(
            _aggregate_groups(members, _build_group_summary())
        )
        group_pairs = self._group_pairs(
            postings, postings, F.expr("group_a <= group_b")
        )
        is_canonical_pair = "group_a != group_b OR text_id_a < text_id_b"
        pairs = self._expanded(group_pairs, members).filter(is_canonical_pair)
        canonical_ids = materialize_and_cleanup(
            self._texts().select("text_id", "copy_of")
        )
        return (
            self._verified(pairs)
            .join(_add_column_suffix(canonical_ids, "a"), "text_id_a")
            .join(_add_column_suffix(canonical_ids, "b"), "text_id_b")
            .selectExpr("sort_array(array(copy_of_a, copy_of_b)) AS ids", "jaccard")
            .selectExpr("ids[0] AS doc_a", "ids[1] AS doc_b", "jaccard")
        )

    def keep_one(self, documents: DataFrame) -> DataFrame:
        """Deduplicate the joined documents, keeping the full row with the smallest id per cluster.

        Rows are selected using only ids and digests. The set of duplicates grows with the corpus,
        so it is never broadcast. A shuffle hash join avoids sorting the texts, and the join key
        includes both id and digest to keep exact duplicates distinct.
        """
        row_counts = materialize_and_cleanup(
            self._rows.groupBy("doc_id", "digest").agg(F.count("*").alias("n_rows"))
        )
        duplicates = materialize_and_cleanup(
            lookup_join(row_counts, self._classified.filter("size > 0"), ["digest"])
            .withColumn(
                "is_first", F.expr("text_id = first_text AND doc_id <=> copy_of")
            )
            .filter("NOT is_first OR n_rows > 1")
            .select(F.struct("doc_id", "digest").alias("key"), "is_first")
        )
        join_key = F.struct(
            F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
        )
        keyed_docs = documents.select(
            join_key.alias("key"), F.struct("*").alias("document")
        )
        deduplicated = keyed_docs.join(
            duplicates.hint("shuffle_hash"), "key", "left_anti"
        ).select("document")
        if not duplicates.filter("is_first").isEmpty():
            tied_docs = keyed_docs.join(
                duplicates.filter("is_first"), "key", "left_semi"
            )
            tiebreaker = [F.xxhash64(F.to_json("document"))]
            deduplicated = deduplicated.union(
                top_k_per_group(tied_docs, ["key"], tiebreaker, 1).select("document")
            )
        return deduplicated.select("document.*")

    @cached_property
    def _classified(self) -> DataFrame:
        """Distinct texts, each with its cluster's smallest document id and representative text."""
        joined = self._texts().join(
            self._stars().toDF("text_id", "class"), "text_id", "left"
        )
        texts = materialize_and_cleanup(
            joined.withColumn("class", F.coalesce("class", "text_id"))
        )
        representatives = materialize_and_cleanup(
            texts.groupBy("class").agg(
                F.expr("min(copy_of) AS component_id"),
                F.expr(
                    "min(struct(isnull(copy_of), copy_of, text_id)).text_id AS first_text"
                ),
            )
        )
        return materialize_and_cleanup(texts.join(representatives, "class"))

    def _texts(self) -> DataFrame:
        canonical_ids = self._rows.groupBy("digest").agg(
            F.min("doc_id").alias("copy_of")
        )
        return canonical_ids.join(
            self._sets.select("digest", "text_id", "size"), "digest"
        )

    def _stars(self) -> DataFrame:
        """Compute connected components, trying likely edges before all remaining candidates."""
        initial_label = F.struct("centrality", "text_id")
        members = self._linkable.drop("shared").withColumn("class", initial_label)
        edges = self._verified(self._central_pairs())
        prev_unconnected = math.inf
        for seed in itertools.count():
            members = _merge_clusters(members, edges)
            cross_cluster_shingles = self._contested(members)
            hot_shingles = cross_cluster_shingles.filter(
                F.col("n_outside") > NUM_RANDOM_CANDIDATES
            )
            n_unconnected = hot_shingles.agg(F.sum("n_outside")).first()[0]
            if (
                not n_unconnected
                or n_unconnected > PASS_REDUCTION_THRESHOLD * prev_unconnected
            ):
                break
            edges = self._verified(self._random_pairs(members, hot_shingles, seed))
            prev_unconnected = n_unconnected
            if edges.isEmpty():
                break
        members = members.withColumn("group", F.xxhash64("group", "class"))
        postings = _build_prefix_postings(
            _aggregate_groups(members, _build_group_summary())
        )
        group_pairs = self._pairs_across(
            postings.join(cross_cluster_shingles, "shingle")
        )
        edges = self._verified(self._expanded(group_pairs, members)).drop("jaccard")
        return build_component_stars(
            edges.union(members.select("text_id", "class.text_id"))
        )

    def _central_pairs(self) -> DataFrame:
        """Pair members with their leader, and leaders with each shingle's most central leader."""
        members = self._linkable.drop("shared")
        groups = _aggregate_groups(members)
        postings = _build_prefix_postings(groups).drop("group")
        centres = materialize_and_cleanup(
            postings.groupBy("shingle")
            .agg(F.expr("max(struct(centrality, text_id, size, rest))"), F.count("*"))
            .toDF("shingle", "centre", "n_groups")
            .filter("n_groups > 1")
            .select("shingle", "centre.*")
        )
        inter_group = _add_column_suffix(postings, "a", "shingle").join(
            _add_column_suffix(centres, "b", "shingle"), "shingle"
        )
        intra_group = _add_column_suffix(members, "a", "group").join(
            _add_column_suffix(groups, "b", "group"), "group"
        )
        pairs = materialize_and_cleanup(
            _canonicalize_pairs(inter_group.filter(self._may_link()))
            .union(_canonicalize_pairs(intra_group))
            .distinct()
        )
        release(groups, centres)
        return pairs

    def _contested(self, members: DataFrame) -> DataFrame:
        """Find the prefix shingles that occur in more than one cluster.

        Each row has the shingle's ``largest`` cluster and ``n_outside``, the number of texts in
        other clusters that pass ``_is_promising``.
        """
        return materialize_and_cleanup(
            _build_prefix_postings(members)
            .groupBy("shingle", "class")
            .agg(F.count_if(self._is_promising()), F.count("*"), F.min("size"))
            .toDF("shingle", "class", "n_promising", "n_texts", "size")
            .groupBy("shingle")
            .agg(
                F.expr("max_by(class, struct(n_promising, n_texts, class)) AS largest"),
                F.expr("sum(n_promising) - max(n_promising) AS n_outside"),
                F.expr("min(size) AS least_size"),
                F.expr("count(*) AS n_classes"),
            )
            .filter("n_classes > 1")
        )

    def _random_pairs(
        self, members: DataFrame, hot_shingles: DataFrame, seed: int
    ) -> DataFrame:
        """Sample candidate pairs by salting each hot shingle into small random buckets."""
        salt_hash = f"xxhash64({seed}, shingle, text_id)"
        salted_key = F.expr(
            f"xxhash64(shingle, pmod({salt_hash}, ceil(n_outside / {NUM_RANDOM_CANDIDATES})))"
        )
        postings = (
            _build_prefix_postings(members)
            .filter(self._is_promising())
            .join(hot_shingles, "shingle")
        )
        singleton_cols = {
            "group": F.col("text_id"),
            "outline": F.expr(_SINGLETON_SUMMARY_SQL),
        }
        salted_postings = postings.withColumns(singleton_cols | {"shingle": salted_key})
        return self._pairs_across(salted_postings).toDF("text_id_a", "text_id_b")

    def _pairs_across(self, cross_cluster_postings: DataFrame) -> DataFrame:
        """Find cross-cluster group pairs without self-joining any shingle's largest cluster."""
        postings = materialize_and_cleanup(
            cross_cluster_postings.filter(self._is_enough("rest", "size + least_size"))
            .withColumn("in_largest", F.expr("class = largest"))
            .select(
                "shingle", "group", "class", "size", "rest", "outline", "in_largest"
            )
        )
        is_cross_cluster = F.expr("in_largest_b OR class_a < class_b")
        pairs = self._group_pairs(
            postings.filter("NOT in_largest"), postings, is_cross_cluster
        )
        release(postings)
        return pairs

    def _group_pairs(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        """Join groups on shingle, then apply ``condition`` and the position and bitmap filters."""
        sides = _add_column_suffix(left, "a", "shingle"), _add_column_suffix(
            right, "b", "shingle"
        )
        joined = tiled_join(*sides, "shingle", ["group_a"], ["group_b"])
        candidates = joined.filter(
            condition & self._may_link() & self._outlines_agree()
        )
        return materialize_and_cleanup(
            candidates.select("group_a", "group_b").distinct()
        )

    def _expanded(self, group_pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Expand group pairs into the member pairs that pass the bitmap filter."""
        summaries = members.selectExpr(
            "group", "text_id", "size", f"{_SINGLETON_SUMMARY_SQL} AS outline"
        )
        left, right = (_add_column_suffix(summaries, suffix) for suffix in "ab")
        left_expanded = materialize_and_cleanup(
            tiled_join(group_pairs, left, "group_a", ["group_b"], ["text_id_a"])
        )
        pairs = tiled_join(
            left_expanded, right, "group_b", ["text_id_a"], ["text_id_b"]
        )
        return pairs.filter(self._outlines_agree())

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Compute the exact ``jaccard`` of candidate pairs and keep those meeting the threshold."""
        shingle_sets = self._linkable.select("text_id", "size", "shared")
        return materialize_and_cleanup(
            pairs.select("text_id_a", "text_id_b")
            .join(_add_column_suffix(shingle_sets, "a"), "text_id_a")
            .join(_add_column_suffix(shingle_sets, "b"), "text_id_b")
            .withColumn("common", F.size(F.array_intersect("shared_a", "shared_b")))
            .filter(self._is_enough("common", "size_a + size_b"))
            .selectExpr(
                "text_id_a",
                "text_id_b",
                "common / (size_a + size_b - common) AS jaccard",
            )
        )

    def _may_link(self) -> Column:
        """Positional filter: check that enough of both sets remains from their first match on."""
        return self._is_enough("least(rest_a, rest_b)", "size_a + size_b")

    def _outlines_agree(self) -> Column:
        """Bitmap filter: check the overlap bound, discounting one shingle per differing bit."""
        differing_bits = " + ".join(
            f"bit_count(outline_{side}.in_all[{i}] & ~outline_{other_side}.in_any[{i}])"
            for side, other_side in ("ab", "ba")
            for i in range(BITMAP_WORDS)
        )
        twice_max_overlap = (
            f"(outline_a.n_shared + outline_b.n_shared - ({differing_bits}))"
        )
        return self._is_enough(twice_max_overlap, "2 * (size_a + size_b)")

    def _is_promising(self) -> Column:
        """Check whether a posting passes the positional filter against a set of equal size."""
        return self._is_enough("rest", "2 * size")

    def _is_enough(self, overlap: str, total_size: str) -> Column:
        return F.expr(
            f"{self._above + self._below}L * {overlap} >= {self._above}L * ({total_size})"
        )


def _aggregate_groups(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per group, with the ``text_id`` of its leader (the most central member)."""
    group_keys = members.drop("centrality", "text_id", "bitmap").columns
    leader = F.expr("max(struct(centrality, text_id)) AS leader")
    groups = members.groupBy(*group_keys).agg(leader, *aggregates)
    return materialize_and_cleanup(groups.select("*", "leader.*").drop("leader"))


def _build_group_summary() -> Column:
    bitmap_and, bitmap_or = (
        F.array(*[agg_func(F.col("bitmap")[i]) for i in range(BITMAP_WORDS)])
        for agg_func in (F.bit_and, F.bit_or)
    )
    return F.struct(
        "n_shared", bitmap_and.alias("in_all"), bitmap_or.alias("in_any")
    ).alias("outline")


def _build_prefix_postings(groups: DataFrame) -> DataFrame:
    """Explode prefixes to one row per ``shingle``; ``rest`` counts the shingles from it onward."""
    return (
        groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
        .withColumn("rest", F.col("n_shared") - F.col("position"))
        .drop("prefix", "position")
    )


def _merge_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Run two label propagation steps, moving each ``class`` to its most central neighbour.

    Texts that share a label are guaranteed to be connected, which is all the next pass relies on.
    """
    labels = members.select("text_id", "class")
    best_neighbours = materialize_and_cleanup(
        edges.join(_add_column_suffix(labels, "a"), "text_id_a")
        .join(_add_column_suffix(labels, "b"), "text_id_b")
        .selectExpr("stack(2, class_a, class_b, class_b, class_a) AS (class, linked)")
        .groupBy("class")
        .agg(F.max("linked").alias("linked"))
    )

    def propagate_labels(texts: DataFrame) -> DataFrame:
        joined = texts.join(best_neighbours.toDF("class", "name"), "class", "left")
        return joined.withColumn("class", F.greatest("class", "name")).drop("name")

    merged = materialize_and_cleanup(propagate_labels(propagate_labels(members)))
    release(members, edges, best_neighbours)
    return merged


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("text_id_a != text_id_b").selectExpr(
        "least(text_id_a, text_id_b) AS text_id_a",
        "greatest(text_id_a, text_id_b) AS text_id_b",
    )


def _add_column_suffix(
    df: DataFrame, suffix: str, join_key: str | None = None
) -> DataFrame:
    """Append a suffix to every column name except the join key."""
    return df.toDF(
        *[name if name == join_key else f"{name}_{suffix}" for name in df.columns]
    )
