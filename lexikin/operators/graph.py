"""Graph algorithms over lexemes: connected components and PageRank.

Every iteration is materialized, so lineage stays short and losing an executor requires recomputing
only one step.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.session import get_shuffle_partitions
from lexikin.sources.scratch import materialize, release

DAMPING = 0.85
EDGES_PER_BAND = 4096


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``lexeme`` in ``nodes`` with its ``component`` and ``component_size``.

    Edges are undirected rows of ``l1, l2``, and a component is identified by its smallest lexeme.
    """
    links = build_component_stars(edges.select("l1", "l2"))
    members = materialize(
        nodes.join(links, F.col("lexeme") == F.col("child"), "left").selectExpr(
            "lexeme", "coalesce(parent, lexeme) AS component"
        )
    )
    release(links)
    sizes = materialize(
        members.groupBy("component").agg(F.count("*").alias("component_size"))
    )
    return members.join(sizes, "component").select(
        "lexeme", "component", "component_size"
    )


def build_component_stars(edges: DataFrame) -> DataFrame:
    """Link each node, as ``child``, to the smallest node of its component, as ``parent``.

    Edges are undirected rows of two columns. The smallest node itself has no row. Large-star and
    small-star steps alternate until every component is a star (Kiveris et al., "Connected
    components in MapReduce and beyond", 2014). The number of steps is logarithmic in the length
    of the longest path, and the number of edges never grows.
    """
    links = materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
        .distinct()
    )
    while True:
        parents = _find_min_parents(links)
        if parents.filter("n_links > 1").isEmpty():
            release(parents)
            return links
        large_star_links = _large_star(links, parents)
        release(links, parents)
        links = _small_star(large_star_links)
        release(large_star_links)


def _find_min_parents(links: DataFrame) -> DataFrame:
    """Return the ``smallest`` parent and total degree (``n_links``) of each node with a parent."""
    endpoints = links.selectExpr(
        "stack(2, child, parent, parent, null) AS (node, parent)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("parent").alias("smallest"), F.count("*").alias("n_links")
    )
    return materialize(node_stats.filter("smallest IS NOT NULL"))


def _large_star(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Relink the children of each node to that node's smallest parent."""
    joined_links = links.join(parents, F.col("parent") == F.col("node"), "left")
    return materialize(
        joined_links.selectExpr("child", "coalesce(smallest, parent) AS parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and its other parents, to its smallest parent."""
    parents = _find_min_parents(links)
    updated_links = materialize(
        links.join(parents, F.col("child") == F.col("node"))
        .selectExpr(
            "if(parent = smallest, child, parent) AS child", "smallest AS parent"
        )
        .distinct()
    )
    release(parents)
    return updated_links


def page_rank(edges: DataFrame, iterations: int, damping: float = DAMPING) -> DataFrame:
    """Compute the PageRank ``score`` of each ``lexeme``.

    Edges have a ``source``, a ``target`` and a positive ``weight``. Dangling nodes distribute their
    score uniformly over all nodes. The edges are partitioned once, with high-degree sources salted
    by ``band`` to avoid skew, so only the scores are shuffled in each iteration.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, null) AS (lexeme, weight)"
    )
    nodes = materialize(
        endpoints.groupBy("lexeme").agg(
            F.sum("weight").alias("out_weight"),
            F.expr(f"int(ceil(count(weight) / {EDGES_PER_BAND})) AS n_bands"),
        )
    )
    n_nodes = max(nodes.count(), 1)
    transitions = _build_transitions(edges, nodes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = nodes.select("lexeme", "n_bands", F.lit(1 / n_nodes).alias("score"))
        for _ in range(iterations):
            previous_scores, scores = scores, _propagate_scores(
                scores, transitions, n_nodes, damping
            )
            release(previous_scores)
    finally:
        transitions.unpersist()
    return scores.select("lexeme", "score")


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return (
        edges.join(nodes, F.col("source") == F.col("lexeme"))
        .selectExpr(
            "source",
            "int(pmod(xxhash64(target), n_bands)) AS band",
            "target",
            "weight / out_weight AS share",
        )
        .repartition(get_shuffle_partitions(edges.sparkSession), "source", "band")
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    source_scores = scores.filter("n_bands > 0").selectExpr(
        "lexeme AS source", "explode(sequence(0, n_bands - 1)) AS band", "score"
    )
    dangling_mass = scores.agg(F.expr("sum(if(n_bands = 0, score, 0))")).scalar()
    inflows = transitions.join(source_scores, ["source", "band"]).selectExpr(
        "target AS lexeme", "0 AS n_bands", "score * share AS inflow"
    )
    total_inflows = (
        inflows.union(scores.selectExpr("lexeme", "n_bands", "0D"))
        .groupBy("lexeme")
        .agg(F.expr("max(n_bands) AS n_bands"), F.expr("sum(inflow) AS inflow"))
    )
    score = (1 - damping) / n_nodes + damping * (
        F.col("inflow") + dangling_mass / n_nodes
    )
    return materialize(total_inflows.select("lexeme", "n_bands", score.alias("score")))
