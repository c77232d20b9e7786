"""Spherical k-means over sparse profiles.

A centroid has a value for every feature of its members, so centroids stay in a DataFrame like the
profiles. Only their squared norms, one number per cluster, are collected to the driver.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.functions import ieee
from lexikin.functions.columns import RANKING_DECIMALS
from lexikin.sources.scratch import materialize, release

EXPLORATION_ITERATIONS = 6
TOLERANCE = 0.01
MAX_UNCONVERGED_FRACTION = 0.02


@dataclass(frozen=True)
class Clustering:
    """Members as ``lexeme, n_features, cluster_no, cosine``; centroids as sparse feature means."""

    members: DataFrame
    centres: DataFrame


def cluster_profiles(profiles: DataFrame, n_clusters: int, seed: int) -> Clustering:
    """Cluster the L2-normalized profiles by cosine similarity to the centroids.

    In such a sparse space a lexeme is similar to its own centroid mostly because it contributes
    to it, so standard nearest-centroid assignment barely changes the clusters. The first
    iterations therefore use leave-one-out centroids. Standard assignment then runs until at most
    ``MAX_UNCONVERGED_FRACTION`` of the lexemes could improve their cosine similarity by more than
    ``TOLERANCE`` by switching clusters.
    """
    unit_vectors = profiles.selectExpr("lexeme", "feature", "weight / length AS value")
    initial_cluster = f"int(pmod(xxhash64({seed}, lexeme), {n_clusters})) AS cluster_no"
    assignment = materialize(
        unit_vectors.select("lexeme").distinct().selectExpr("lexeme", initial_cluster)
    )
    sums_sql = _per_cluster_array_sql(
        "sum(if(cluster_no = {}, value, 0))", n_clusters, "sums"
    )
    previous_tables = [assignment]
    for iteration in count():
        assigned_vectors = unit_vectors.join(assignment, "lexeme")
        sums = materialize(assigned_vectors.groupBy("feature").agg(F.expr(sums_sql)))
        members = materialize(
            _compute_centroid_similarities(unit_vectors, assignment, sums, n_clusters)
        )
        release(*previous_tables)
        previous_tables = [sums, members]
        is_exploring = iteration < EXPLORATION_ITERATIONS
        if not is_exploring and _has_converged(members):
            break
        nearest_cluster = _argmax_sql("unbiased" if is_exploring else "cosines")
        assignment = members.selectExpr("lexeme", f"{nearest_cluster} AS cluster_no")

    # One row per cluster is small enough to broadcast.
    cluster_sizes = F.broadcast(members.groupBy("cluster_no").count())
    centroids = (
        sums.selectExpr("feature", "posexplode(sums) AS (cluster_no, total)")
        .filter("total > 0")
        .join(cluster_sizes, "cluster_no")
        .selectExpr("cluster_no", "feature", "total / count AS mean")
    )
    cosine = "cosines[cluster_no] AS cosine"
    return Clustering(
        members.selectExpr("lexeme", "n_features", "cluster_no", cosine), centroids
    )


def _compute_centroid_similarities(
    unit_vectors: DataFrame, assignment: DataFrame, sums: DataFrame, n_clusters: int
) -> DataFrame:
    """Compute each lexeme's ``cosines`` to all centroids, and leave-one-out ones as ``unbiased``.

    A singleton cluster's sum has norm 1, and its member gets a leave-one-out similarity of 1.
    """
    squares_sql = _per_cluster_array_sql(
        "coalesce(sum(sums[{0}] * sums[{0}]), 0)", n_clusters, "squares"
    )
    squared_norms = ", ".join(
        map(ieee.literal, sums.selectExpr(squares_sql).first().squares)
    )
    leave_one_out = (
        "if(squares[i] < 1.5, 1D, (dots[i] - 1) / sqrt(squares[i] - 2 * dots[i] + 1))"
    )
    return (
        unit_vectors.join(sums, "feature")
        .groupBy("lexeme")
        .agg(
            F.count("*").alias("n_features"),
            F.expr(_per_cluster_array_sql("sum(value * sums[{}])", n_clusters, "dots")),
        )
        .join(assignment, "lexeme")
        .withColumn("squares", F.expr(f"array({squared_norms})"))
        .selectExpr(
            "lexeme",
            "n_features",
            "cluster_no",
            "transform(dots, (dot, i) -> if(dot = 0, 0D, dot / sqrt(squares[i]))) AS cosines",
            f"transform(cosines, (cosine, i) -> if(i = cluster_no, {leave_one_out}, cosine)) AS unbiased",
        )
    )


def _has_converged(members: DataFrame) -> bool:
    unconverged_count = (
        f"count_if(array_max(cosines) - cosines[cluster_no] > {TOLERANCE})"
    )
    return members.selectExpr(
        f"{unconverged_count} <= {MAX_UNCONVERGED_FRACTION} * count(*)"
    ).first()[0]


def _per_cluster_array_sql(template: str, n_clusters: int, alias: str) -> str:
    return f"array({', '.join(map(template.format, range(n_clusters)))}) AS {alias}"


def _argmax_sql(array: str) -> str:
    rounded = f"transform({array}, x -> round(x, {RANKING_DECIMALS}))"
    return f"int(array_position({rounded}, array_max({rounded})) - 1)"
