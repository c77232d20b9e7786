"""Four-stage pipeline from raw documents to packed training sequences.

Each stage consumes the full output of the previous one and is materialized as Parquet in the
cluster's checkpoint directory. All stages but the last preserve their input columns, regardless
of name. Empty input produces empty output. Texts are never truncated, so a task needs memory for
roughly 30 times the size of the longest text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexikin.llm import queries
from lexikin.llm.encoding import tokenize_into_pieces
from lexikin.llm.jaccard_join import JaccardJoin
from lexikin.llm.packing import pack_sequences
from lexikin.llm.sharing import eager_shuffle_cleanup
from lexikin.sources.scratch import materialize_with_cleanup, release


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier trained on ``labels``.

    Each distinct text is scored once, with null treated as empty. The decision depends only on
    the text, so copies, duplicate rows and rows with a null id are kept or dropped together, as
    are texts with equal scores.
    """
    return queries.rank_with_defaults(docs, sf_dir).keep_ranked(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard 0.8 on 5-word shingles).

    Null ids sort last, and duplicate rows collapse to one. Null texts and texts without words are
    never considered duplicates and are all kept.
    """
    return JaccardJoin(docs).keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id.

    Rows with a null source form their own source. Null or empty texts have zero weight but are
    sampled like any other. Duplicate rows are sampled the same number of times.
    """
    return queries.plan_default_mix(docs).take(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed training sequences with their token ids and constituent pieces.

    Every row is packed, including those with a null id, and duplicates are distinguished by their
    number in ``copies``. A null or empty text yields only the end token, and a long text is split
    into several pieces.
    """
    pieces = tokenize_into_pieces(
        docs, queries.PACKING_TOKENIZER, queries.SEQUENCE_TOKENS
    )
    return pack_sequences(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, releasing intermediate results."""
    docs = queries.read(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            input_df, docs = docs, materialize_with_cleanup(
                spark, partial(stage, spark, docs, sf_dir)
            )
            release(input_df)
    return docs
