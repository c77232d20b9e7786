"""Incremental updates to stored counts and similarities.

Each query initializes its stores in ``output`` if they do not exist, so a rerun with the same
folder applies only new changes. Updates are idempotent: ``attempts`` sets how many times each
change is submitted, to simulate producer retries, and does not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.operators.associations import join_counts
from lexikin.operators.gold import PAIR_KEY
from lexikin.operators.similarity import SIMILARITY_COLUMNS
from lexikin.plans.stores import (
    CountStore,
    DictionaryStore,
    SimilarityStore,
    split_feed_batches,
)
from lexikin.queries import inputs
from lexikin.sources.tables import read_table

COUNT_COLUMNS = ["lexeme", "feature", "count_lf", "count_l", "count_f"]


def merge_feed_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, attempts: int = 2
) -> DataFrame:
    """Merge each feed batch into the stored corpus counts."""
    store = _init_count_store(
        spark, data_dir, inputs.resolve_output_folder(spark, output)
    )
    for _ in range(attempts):
        store.merge_feed(read_table(spark, data_dir, "arc_feed"))
    return join_counts(store.counts()).select(*COUNT_COLUMNS, "last_batch")


def withdraw_file_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_id: int | None = None,
    attempts: int = 2,
) -> DataFrame:
    """Subtract one corpus file (by default, the lowest ``file_id``) from the stored counts."""
    store = _init_count_store(
        spark, data_dir, inputs.resolve_output_folder(spark, output)
    )
    lines = inputs.load_corpus_lines(spark, data_dir)
    if file_id is None:
        file_id = lines.agg(F.min("file_id")).first()[0]
    for _ in range(attempts):
        store.withdraw(f"file {file_id}", lines.filter(F.col("file_id") == file_id))
    return join_counts(store.counts()).select(*COUNT_COLUMNS)


def lookup_feed_lexemes(
    spark: SparkSession, data_dir: str, output: str | None = None, attempts: int = 2
) -> DataFrame:
    """Add new words to the stored dictionary and look up the lexeme for each feed token."""
    store = DictionaryStore(
        spark, f"{inputs.resolve_output_folder(spark, output)}/dictionary"
    )
    store.add("corpus", inputs.load_corpus_lines(spark, data_dir))
    feed = read_table(spark, data_dir, "arc_feed")
    for batch_no, lines in [*split_feed_batches(feed).items()] * attempts:
        store.add(f"batch {batch_no}", lines, batch_no)
    return store.look_up(feed.select("feed_id", "line").distinct()).selectExpr(
        "feed_id", "position + 1 AS token_no", "word", "lexeme", "added_batch"
    )


def refresh_pair_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the stored counts, recompute the similarities and report the changes."""
    folder = inputs.resolve_output_folder(spark, output)
    count_store = _init_count_store(spark, data_dir, folder)
    pairs = inputs.load_stem_pairs(spark, data_dir)
    similarity_store = SimilarityStore(spark, folder)
    if not similarity_store.exists():
        similarity_store.refresh(pairs, count_store.counts())
    previous_df = similarity_store.read().selectExpr(
        *PAIR_KEY, "pmi_cosine AS old_pmi_cosine"
    )
    count_store.merge_feed(read_table(spark, data_dir, "arc_feed"))
    similarity_store.refresh(pairs, count_store.counts())
    return (
        similarity_store.read()
        .join(previous_df, PAIR_KEY, "left")
        .withColumn("is_new", F.isnull("old_pmi_cosine"))
        .select(*PAIR_KEY, "is_new", "old_pmi_cosine", *SIMILARITY_COLUMNS)
    )


def extend_pair_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None, attempts: int = 2
) -> DataFrame:
    """Add the requested word pairs to the similarity store, using the stored associations."""
    store = SimilarityStore(spark, inputs.resolve_output_folder(spark, output))
    if not store.exists():
        store.refresh(
            inputs.load_stem_pairs(spark, data_dir),
            inputs.load_corpus_counts(spark, data_dir),
        )
    for _ in range(attempts):
        store.extend(read_table(spark, data_dir, "pair_requests"))
    return store.read_with_demand().select(
        *PAIR_KEY, "in_gold", "n_requests", *SIMILARITY_COLUMNS
    )


def _init_count_store(spark: SparkSession, data_dir: str, folder: str) -> CountStore:
    store = CountStore(spark, f"{folder}/counts")
    store.add("corpus", inputs.load_corpus_lines(spark, data_dir))
    return store
