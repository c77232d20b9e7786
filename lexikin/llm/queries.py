"""Queries that run each operator with production parameters on the full tables of a data directory.

The directory holds Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.llm.approximate_search import IVFIndex
from lexikin.llm.chats import format_chats
from lexikin.llm.collocations import rank_collocations
from lexikin.llm.encoding import tokenize_into_pieces
from lexikin.llm.exact_search import NormIndex
from lexikin.llm.jaccard_join import JaccardJoin
from lexikin.llm.licences import scan_licences
from lexikin.llm.mixing import MixPlan, plan_mix
from lexikin.llm.packing import pack_pieces
from lexikin.llm.phrases import count_phrases
from lexikin.llm.ppm import ppm_learner
from lexikin.llm.quality import QualityRanking, rank_quality
from lexikin.llm.scoring import train_and_score, unigram_learner
from lexikin.llm.search import filter_valid_vectors
from lexikin.llm.token_counts import count_tokens
from lexikin.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from lexikin.sources.files import escape_glob
from lexikin.sources.scratch import materialize

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TURNS_PER_ROW = 65_536
QUANTISATION_STEPS = 1024
WHITENING_GRID = QuantizationGrid(steps=64, offset=1_000_000)
WHITENED_COMPONENTS = 32
TOP_COLLOCATIONS = 2000


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, and flag the documents that exceed the context window."""
    counts = count_tokens(read(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_splices", "n_widenings"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with PPM and unigram language models trained on 90% of the documents."""
    learners = {"words": unigram_learner(), "bytes": ppm_learner()}
    models, scores = train_and_score(
        read(spark, data_dir, "documents"), ~_is_holdout(10), learners
    )
    return scores.select(
        "doc_id",
        _is_holdout(10),
        F.col("words.n_keys").alias("n_tokens"),
        "words.n_known",
        F.lit(models["words"].n_trained).cast("long").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("bytes.log10_p").alias("score"),
        F.expr("-bytes.log10_p * log2(10) / bytes.n_keys AS bits_per_byte"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors = read(spark, data_dir, "embeddings")
    return IVFIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of 4-word shingles (threshold 0.85)."""
    return JaccardJoin(
        read(spark, data_dir, "documents"), width=4, threshold=0.85
    ).classes()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix the size of the corpus."""
    return plan_default_mix(read(spark, data_dir, "documents")).report().drop("budget")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of another, with their training spans."""
    return format_chats(read(spark, data_dir, "conversations"), max_turns=TURNS_PER_ROW)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_defaults(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on 80% of the labels."""
    scores = rank_with_defaults(read(spark, data_dir, "documents"), data_dir).scores()
    return scores.select("doc_id", _is_holdout(5), "score", "predicted", "utility")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for every 100th quantised vector."""
    quantised = F.transform("embedding", lambda x: F.floor(x * QUANTISATION_STEPS))
    vectors = filter_valid_vectors(read(spark, data_dir, "embeddings")).withColumn(
        "embedding", quantised
    )
    return NormIndex(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences whose notices or terms appear in each document."""
    return scan_licences(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each vector onto the principal components, scaled to unit variance.

    ``deviation`` is null if it overflows 64 bits, which happens from about 50 million vectors.
    """
    vectors = read(spark, data_dir, "embeddings")
    whitening = fit_whitening(vectors, WHITENED_COMPONENTS, WHITENING_GRID)
    whitened = materialize(whiten(vectors, whitening))
    explained_variance = F.lit(whitening.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long"),
        F.col("col").alias("whitened"),
        F.get(explained_variance, "pos").alias("explained"),
        F.lit(identity_error(whitened, len(whitening.explained))).alias(
            "identity_error"
        ),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's top two- and three-word collocations that occur at least 10 times."""
    counts = count_phrases(
        read(spark, data_dir, "documents"), max_words=3, min_count=10
    )
    ranked = rank_collocations(counts, absorbing_percent=50, top=TOP_COLLOCATIONS)
    return ranked.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def plan_default_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix weighted by ``SOURCE_WEIGHTS``, with a word budget equal to the corpus size."""
    return plan_mix(documents, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)


def pack_with_defaults(documents: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a CRC32 checksum."""
    pieces = tokenize_into_pieces(documents, PACKING_TOKENIZER, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def rank_with_defaults(documents: DataFrame, data_dir: str) -> QualityRanking:
    """Rank the documents by quality, training on the data directory's labels minus the holdout."""
    labels = read(documents.sparkSession, data_dir, "labels")
    return rank_quality(documents, labels.filter(~_is_holdout(5)))


def _is_holdout(n_buckets: int) -> Column:
    """Flag about one in ``n_buckets`` rows as held out, along with all rows with a null id."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_buckets
    return F.coalesce(bucket == 0, F.lit(True)).alias("held_out")
