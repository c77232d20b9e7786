"""Vocabulary-wide queries: nearest neighbours, word families, clusters, senses and centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions import ieee
from lexikin.functions.columns import checked_sum
from lexikin.ml.folds import SEED
from lexikin.operators import arcs, clusters, counts, embeddings, graph, senses
from lexikin.operators.associations import measure_associations
from lexikin.operators.gold import PAIR_KEY
from lexikin.operators.smoothing import estimate_from_neighbours
from lexikin.queries import inputs
from lexikin.sources.scratch import materialize
from lexikin.sources.tables import read_table, write_and_reload


def lexeme_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank lexemes by weighted PageRank over the dependent-to-head graph."""
    lines = arcs.get_valid_lines(inputs.load_corpus_lines(spark, data_dir)).filter(
        "total_count > 0"
    )
    tokens = arcs.explode_tokens(lines).filter("head_word IS NOT NULL")
    edges = (
        counts.aggregate_tokens(tokens, [checked_sum("total_count").alias("weight")])
        .groupBy(F.col("lexeme").alias("source"), F.col("head").alias("target"))
        .agg(checked_sum("weight").alias("weight"))
    )
    return graph.page_rank(edges, iterations)


def lexeme_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, n_clusters: int = 20
) -> DataFrame:
    """Cluster lexemes into semantic classes and write the cluster centres."""
    clustering = clusters.cluster_profiles(
        inputs.load_profiles(spark, data_dir), n_clusters, SEED
    )
    write_and_reload(
        clustering.centres,
        f"{inputs.resolve_output_folder(spark, output)}/cluster_centres",
    )
    return clustering.members


def lexeme_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None, dimensions: int = 32
) -> DataFrame:
    """Reduce the sparse profiles to low-dimensional dense embeddings and write them."""
    embeddings_df = embeddings.embed_profiles(
        inputs.load_profiles(spark, data_dir), dimensions, SEED
    )
    return write_and_reload(
        embeddings_df, f"{inputs.resolve_output_folder(spark, output)}/embeddings"
    )
