"""Word sense induction from a thesaurus.

The neighbours of an ambiguous word form clusters that are similar to the word but not to each
other. Each lexeme's neighbour graph is clustered with the lexeme itself excluded (Biemann,
"Chinese Whispers", 2006). A cluster is a sense if its members share some of the lexeme's features,
and if its supporting features are not too similar to those of a stronger cluster.

All group sizes are bounded by the number of neighbours that the thesaurus keeps per lexeme.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexikin.functions.columns import RANKING_DECIMALS, round_for_ranking
from lexikin.operators.gold import PAIR_KEY
from lexikin.operators.ordering import top_k_per_group
from lexikin.operators.vectors import join_shared_features, compute_vector_sizes
from lexikin.sources.scratch import materialize

MIN_SHARED_FEATURES = 2
MAX_COSINE_BETWEEN_SENSES = 0.25

_CLUSTER_KEY = ["lexeme", "label"]


def induce_senses(
    thesaurus: DataFrame, profiles: DataFrame, n_typical: int
) -> DataFrame:
    """Return one row per sense for each lexeme with multiple senses.

    ``thesaurus`` is the materialized output of ``neighbours.thesaurus``. ``sense_no`` ranks the
    senses strongest first, ``members`` lists a sense's neighbours nearest first, and
    ``typical_features`` are those that contribute most to the lexeme's cosines with these members.
    """
    clusters = materialize(_cluster_neighbours(thesaurus))
    feature_support = materialize(_aggregate_feature_support(clusters, profiles))
    typical_features = (
        top_k_per_group(
            feature_support,
            _CLUSTER_KEY,
            [round_for_ranking("support").desc(), "feature"],
            n_typical,
        )
        .groupBy(*_CLUSTER_KEY)
        .agg(_collect_by_rank("feature")["feature"].alias("typical_features"))
    )
    lexeme_window = Window.partitionBy("lexeme")
    return (
        clusters.join(_filter_distinct_senses(feature_support), _CLUSTER_KEY)
        .join(typical_features, _CLUSTER_KEY)
        .select(
            "lexeme",
            F.row_number().over(lexeme_window.orderBy("label")).alias("sense_no"),
            F.count("*").over(lexeme_window).cast("int").alias("n_senses"),
            "members",
            "mean_cosine",
            "typical_features",
        )
        .filter("n_senses > 1")
    )


def _cluster_neighbours(thesaurus: DataFrame) -> DataFrame:
    """Return the clusters of lexemes that have several, ranked strongest first by ``label``."""
    edges_by_lexeme = _build_neighbour_edges(thesaurus).groupBy("lexeme")
    graphs = edges_by_lexeme.agg(
        F.collect_list(F.struct("node", "other", "weight")).alias("links")
    )
    lexeme_window = Window.partitionBy("lexeme")
    strength = round_for_ranking(F.size("members") * F.col("mean_cosine"))
    return (
        graphs.select(
            "lexeme", F.posexplode(_propagate_labels("links")).alias("rank_no", "label")
        )
        .join(thesaurus, ["lexeme", "rank_no"])
        .groupBy(*_CLUSTER_KEY)
        .agg(
            _collect_by_rank("neighbour")["neighbour"].alias("members"),
            F.avg("cosine").alias("mean_cosine"),
        )
        .filter("size(members) > 1")
        .withColumn(
            "label",
            F.row_number().over(lexeme_window.orderBy(strength.desc(), "members")),
        )
        .withColumn("n_clusters", F.count("*").over(lexeme_window))
        .filter("n_clusters > 1")
    )


def _build_neighbour_edges(thesaurus: DataFrame) -> DataFrame:
    """Build the edges among each lexeme's neighbours, in both directions, with ranks as node IDs.

    ``weight`` is the cosine scaled to an integer, so that sums of weights are exact. To reduce
    shuffle size, candidate edges are prefiltered against 16-bit hashes of the lexeme's neighbour
    list. An exact lookup by name then removes the false positives.
    """
    rank_map = F.expr(
        "map_from_entries(collect_list(struct(neighbour, rank_no))) AS ranks"
    )
    neighbour_ranks = materialize(thesaurus.groupBy("lexeme").agg(rank_map))
    hash_sql = "smallint(shiftright(hash(two), 16))"
    nodes = neighbour_ranks.withColumn(
        "hashes", F.expr(f"transform(map_keys(ranks), two -> {hash_sql})")
    )
    weight_sql = f"bigint(round(cosine * 1e{RANKING_DECIMALS})) AS weight"
    return (
        nodes.selectExpr("lexeme", "hashes", "explode(ranks) AS (one, one_rank)")
        .join(
            thesaurus.selectExpr("lexeme AS one", "neighbour AS two", weight_sql), "one"
        )
        .filter(f"array_contains(hashes, {hash_sql})")
        .join(neighbour_ranks, "lexeme")
        .withColumn("two_rank", F.try_element_at("ranks", "two"))
        .filter("two_rank IS NOT NULL")
        .selectExpr(
            "*", "stack(2, one_rank, two_rank, two_rank, one_rank) AS (node, other)"
        )
        .groupBy("lexeme", "node", "other")
        .agg(F.max("weight").alias("weight"))
    )


def _aggregate_feature_support(clusters: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sum each feature's contribution to a cluster's cosines as ``support``, with ``n_members``."""
    pairs = materialize(
        clusters.selectExpr("lexeme AS l1", "label", "explode(members) AS l2")
    )
    unit_vectors = profiles.selectExpr("lexeme", "feature", "weight / length AS value")
    return (
        join_shared_features(pairs, unit_vectors, compute_vector_sizes(unit_vectors))
        .join(pairs, PAIR_KEY)
        .groupBy(F.col("l1").alias("lexeme"), "label", "feature")
        .agg(F.expr("sum(value1 * value2) AS support"), F.count("*").alias("n_members"))
    )


def _filter_distinct_senses(feature_support: DataFrame) -> DataFrame:
    """Keep clusters with enough features shared by at least two members.

    Near-duplicates of a stronger such cluster are dropped.
    """
    candidates = materialize(
        feature_support.groupBy(*_CLUSTER_KEY)
        .agg(
            F.expr("sqrt(sum(support * support)) AS length"),
            F.expr("count_if(n_members > 1) AS n_agreed"),
        )
        .filter(F.col("n_agreed") >= MIN_SHARED_FEATURES)
    )
    unit_vectors = feature_support.join(candidates, _CLUSTER_KEY).selectExpr(
        *_CLUSTER_KEY, "feature", "support / length"
    )
    near_duplicates = (
        unit_vectors.toDF(*_CLUSTER_KEY, "feature", "value")
        .join(
            unit_vectors.toDF("lexeme", "stronger", "feature", "other_value"),
            ["lexeme", "feature"],
        )
        .filter("stronger < label")
        .groupBy(*_CLUSTER_KEY, "stronger")
        .agg(F.expr("sum(value * other_value) AS cosine"))
        .filter(round_for_ranking("cosine") > MAX_COSINE_BETWEEN_SENSES)
    )
    return candidates.join(near_duplicates, _CLUSTER_KEY, "left_anti").select(
        *_CLUSTER_KEY
    )


def _collect_by_rank(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("rank_no", *columns)))


def _propagate_labels(edges_col: str) -> Column:
    """Run label propagation on each graph, returning an array of labels indexed by node ID.

    Each node in turn takes the label with the highest total edge weight, keeping its own on a tie.
    Every update increases the intra-cluster weight, so the iterations converge. Each node's update
    is vectorized across all graphs in the batch.
    """

    @F.arrow_udf("array<bigint>")
    def run_chinese_whispers(graphs: pa.Array) -> pa.Array:
        graph_ids = pc.list_parent_indices(graphs).to_numpy()
        src, dst, weights = (column.to_numpy() for column in graphs.flatten().flatten())
        n_nodes = src.max(initial=0) + 1
        rows = np.arange(len(graphs))
        edges_by_node = [np.flatnonzero(src == node_id) for node_id in range(n_nodes)]
        labels = np.tile(np.arange(n_nodes), (len(graphs), 1))
        prev_labels = None
        while not np.array_equal(labels, prev_labels):
            prev_labels = labels.copy()
            for node_id, edges in enumerate(edges_by_node):
                votes = np.zeros_like(labels)
                np.add.at(
                    votes,
                    (graph_ids[edges], labels[graph_ids[edges], dst[edges]]),
                    weights[edges],
                )
                should_update = votes.max(axis=1) > votes[rows, labels[:, node_id]]
                labels[should_update, node_id] = votes.argmax(axis=1)[should_update]
        offsets = pa.array(range(0, labels.size + 1, n_nodes), pa.int32())
        return pa.ListArray.from_arrays(offsets, labels.ravel().astype(np.int64))

    return run_chinese_whispers(edges_col)
