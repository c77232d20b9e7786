"""Tests for neighbours, graphs, clusters, embeddings and senses against dense reference results."""

import itertools
import random
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.operators import (
    clusters,
    embeddings,
    graph,
    senses,
)
from lexikin.operators.smoothing import estimate_from_neighbours
from lexikin.queries import inputs
from lexikin.queries.thesaurus import lexeme_clusters, lexeme_embeddings
from lexikin.sources.scratch import materialize
from tests.support import assert_rows_equal, table


@dataclass
class DenseProfiles:
    profiles: DataFrame
    lexemes: list[str]
    features: list[str]
    weights: np.ndarray

    @property
    def units(self) -> np.ndarray:
        return self.weights / np.linalg.norm(self.weights, axis=1, keepdims=True)


def to_dense_profiles(profiles_df: DataFrame) -> DenseProfiles:
    matrix = profiles_df.toPandas().pivot(
        index="lexeme", columns="feature", values="weight"
    )
    return DenseProfiles(
        profiles_df,
        list(matrix.index),
        list(matrix.columns),
        matrix.fillna(0).to_numpy(),
    )


@pytest.fixture(scope="module")
def sample(spark, medium_dir) -> DenseProfiles:
    return to_dense_profiles(inputs.load_profiles(spark, medium_dir))


def make_shared_feature_profiles(n_lexemes: int) -> dict[str, dict[str, float]]:
    """Build profiles that share the same three features, with random weights."""
    rng = random.Random(4)
    return {
        f"w{n:04}": {f"f{i}": rng.uniform(1, 4) for i in range(3)}
        for n in range(n_lexemes)
    }


def track_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a function and return a list that records the row count of each call's result."""
    original_func = getattr(module, func_name)
    row_counts = []

    def wrapper(*args):
        result_df = original_func(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(module, func_name, wrapper)
    return row_counts


def test_unseen_pair_estimate_is_weighted_mean_of_neighbours(spark):
    neighbour_rows = [("cat", "dog", 0.5), ("cat", "fox", 0.25), ("cat", "owl", 0.25)]
    prob_rows = [
        ("dog", "run", 0.4),
        ("fox", "run", 0.0),
        ("owl", "run", np.nan),
        ("new", "run", 1.0),
    ]
    query_pairs = [("cat", "run"), ("cat", "fly"), ("new", "run")]
    estimates_df = estimate_from_neighbours(
        table(spark, "lexeme string, feature string", query_pairs),
        table(spark, "lexeme string, neighbour string, cosine double", neighbour_rows),
        table(spark, "lexeme string, feature string, prob double", prob_rows),
    )
    expected = [(3, 2, 0.2), (3, 0, 0.0), (0, 0, None)]
    assert_rows_equal(
        estimates_df, [(*key, *values) for key, values in zip(query_pairs, expected)]
    )


def test_connected_components_of_long_chain_hub_and_isolated_nodes(spark):
    chain = random.Random(2).sample([f"c{n:03}" for n in range(150)], 150)
    spokes = [f"s{n:03}" for n in range(100)]
    edges = [*itertools.pairwise(chain), ("x", "x"), ("", "y")]
    edges += [("t", spoke) for spoke in spokes * 2]
    groups = [chain, [*spokes, "t"], ["x"], ["", "y"], ["z"]]
    nodes_df = table(
        spark, "lexeme string", [(node,) for group in groups for node in group]
    )
    components_df = graph.connected_components(
        nodes_df, table(spark, "l1 string, l2 string", edges)
    )
    assert_rows_equal(
        components_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )


def test_page_rank_with_hub_edges_split_across_bands(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_BAND", 4)
    weights = np.random.default_rng(1).integers(1, 9, (30, 30))
    weights[1:, 3:] = 0
    weights[20:] = 0
    edges = [(str(i), str(j), int(weights[i, j])) for i, j in np.argwhere(weights)]
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(30, 1 / 30)
    for _ in range(7):
        scores = 0.15 / 30 + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    ranks_df = graph.page_rank(
        table(spark, "source string, target string, weight bigint", edges), 7
    )
    assert_rows_equal(ranks_df, zip(map(str, range(30)), scores))


def test_clusters_converge_and_outperform_random_assignment(
    spark, sample, medium_dir, tmp_path
):
    members = sorted(lexeme_clusters(spark, medium_dir, str(tmp_path)).collect())
    assert [row[:2] for row in members] == list(
        zip(sample.lexemes, (sample.weights > 0).sum(1))
    )
    cluster_ids, assignments = np.unique(
        [row.cluster_no for row in members], return_inverse=True
    )
    assert len(cluster_ids) >= 10 and set(cluster_ids) <= set(range(20))

    def compute_centroids(labels):
        return np.array(
            [sample.units[labels == n].mean(axis=0) for n in range(len(cluster_ids))]
        )

    def compute_cosines(labels):
        return (
            sample.units
            @ compute_centroids(labels).T
            / np.linalg.norm(compute_centroids(labels), axis=1)
        )

    row_indices = np.arange(len(members))
    assigned_cosines = compute_cosines(assignments)[row_indices, assignments]
    assert assigned_cosines == pytest.approx([row.cosine for row in members])
    assert (
        np.mean(compute_cosines(assignments).max(axis=1) - assigned_cosines <= 0.01)
        >= 0.95
    )
    random_labels = np.random.default_rng(0).permutation(assignments)
    assert (
        assigned_cosines.mean()
        > 1.15 * compute_cosines(random_labels)[row_indices, random_labels].mean()
    )

    stored_centroids = spark.read.parquet(str(tmp_path / "cluster_centres")).toPandas()
    means = stored_centroids.pivot(
        index="cluster_no", columns="feature", values="mean"
    ).fillna(0)
    assert np.allclose(means[sample.features], compute_centroids(assignments))


def test_embeddings_retain_90_percent_of_optimal_spectral_energy(
    spark, sample, medium_dir
):
    rows = sorted(lexeme_embeddings(spark, medium_dir).collect())
    assert [row[:2] for row in rows] == list(
        zip(sample.lexemes, (sample.weights > 0).sum(1))
    )
    embedding_matrix = np.array([row.embedding for row in rows])
    gram = sample.units @ sample.units.T
    assert embedding_matrix.shape[1] == 32
    assert (embedding_matrix**2).sum() >= 0.9 * np.linalg.eigvalsh(gram)[-32:].sum()
    projection = np.linalg.lstsq(sample.units, embedding_matrix)[0]
    assert np.allclose(projection.T @ projection, np.eye(32), atol=1e-6)


def test_sense_label_propagation_runs_until_convergence(spark):
    chain_edges = [(0, n, n + 1, n) for n in range(1, 40)]
    rng = random.Random(5)
    candidate_edges = [
        (graph_id, a, b, 1)
        for graph_id in range(1, 50)
        for a in range(9)
        for b in range(a)
    ]
    tied_edges = rng.sample(candidate_edges, len(candidate_edges) // 3)
    edges = [
        edge
        for graph_id, a, b, w in chain_edges + tied_edges
        for edge in ((graph_id, a, b, w), (graph_id, b, a, w))
    ]
    edges_by_graph = table(
        spark, "no int, node int, other int, weight bigint", edges
    ).groupBy("no")
    edge_lists_df = edges_by_graph.agg(
        F.collect_list(F.struct("node", "other", "weight")).alias("links")
    )
    labels = dict(
        edge_lists_df.select("no", senses._propagate_labels("links")).collect()
    )
    assert len(set(labels[0][1:])) == 1
    votes = defaultdict(Counter)
    for graph_id, node, neighbour, weight in edges:
        votes[graph_id, node][labels[graph_id][neighbour]] += weight
    assert all(
        node_votes[labels[graph_id][node]] == max(node_votes.values())
        for (graph_id, node), node_votes in votes.items()
    )
