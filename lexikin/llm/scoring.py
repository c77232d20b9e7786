"""Train and apply language models whose lookup tables are too large to broadcast.

A model maps a text to a sequence of 64-bit keys and assigns each key a log probability. A text's
score is the sum of those log probabilities.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.llm.blocks import (
    BLOCK_BYTES,
    KeyLookupTable,
    TextBlocks,
    estimate_block_count,
    assign_buckets,
    sum_by_key,
    count_by_key,
)
from lexikin.llm.routing import (
    PACKET_SCHEMA,
    ShuffleRoute,
    partition_by_index,
    shuffle_to_receivers,
    relayed,
)
from lexikin.llm.sharing import materialize_and_cleanup
from lexikin.llm.texts import Words, segment_sums, iter_slices, text_column
from lexikin.operators.joins import lookup_join

# Maps an array of texts to their concatenated keys and the number of keys per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_END_OF_TEXT = 0

# Use small slices, because one key per byte takes far more memory than the text itself.
_SLICE_BYTES = 1 << 20

# Buckets are derived from the key modulo this prime, in both the query plan and the Python tasks.
_BUCKET_PRIME = 1_000_000_007


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a key extractor and the log probabilities of its keys.

    ``price`` maps a DataFrame of ``key`` to one of ``key`` and ``log10_p``, which may contain extra
    keys. Keys missing from the result get the log probability ``unknown``.
    """

    keys_of: KeyExtractor
    price: Callable[[DataFrame], DataFrame]
    unknown: float
    n_trained: int


@dataclass(frozen=True)
class Learner:
    """A key extractor and a function that fits a model from each ``key`` and its training ``count``."""

    keys_of: KeyExtractor
    fit: Callable[[DataFrame], LanguageModel]


def unigram_learner(smoothing: float = 0.1) -> Learner:
    """Return the baseline unigram learner over ASCII-lowercased words and an end-of-text token.

    ``smoothing`` is added to every count, including that of one extra token for all unseen words.
    Words are identified by 64-bit hashes. With no training data, every token has probability 1.
    """

    def fit(counts: DataFrame) -> LanguageModel:
        n_tokens, n_distinct = counts.selectExpr(
            "ifnull(sum(count), 0)", "count(*)"
        ).first()
        total = n_tokens + smoothing * (n_distinct + 1)
        log_probs = counts.select(
            "key", F.log10((F.col("count") + smoothing) / total).alias("log10_p")
        )
        unknown_log_prob = math.log10(smoothing / total)
        return LanguageModel(
            _extract_word_keys, lambda keys: log_probs, unknown_log_prob, n_tokens
        )

    return Learner(_extract_word_keys, fit)


def train(
    documents: DataFrame, learner: Learner, block_bytes: int = BLOCK_BYTES
) -> LanguageModel:
    """Fit a model on all texts, counting every occurrence of a duplicate text."""
    n_blocks = estimate_block_count(
        documents, F.octet_length(text_column()), block_bytes
    )
    return learner.fit(
        *_count_keys(documents, F.lit(True), [learner.keys_of], n_blocks)
    )


def score_texts(
    documents: DataFrame,
    models: Mapping[str, LanguageModel],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each full text under several models, shuffling the texts only once.

    Every input row, including duplicates and rows with a null id, yields its ``doc_id`` and one
    struct of ``n_keys``, ``n_known`` and ``log10_p`` per model, named after that model. Each
    distinct key's log probability is computed once, and identical texts are scored once. A null
    text is scored as the empty string, which contains only the end-of-text token.
    A task needs memory for about 50 times the size of the longest text.
    """
    fitted = {
        name: Learner(m.keys_of, lambda _, model=m: model) for name, m in models.items()
    }
    return train_and_score(documents, F.lit(False), fitted, block_bytes)[1]


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    learners: Mapping[str, Learner],
    block_bytes: int = BLOCK_BYTES,
) -> tuple[dict[str, LanguageModel], DataFrame]:
    """Fit models on the training rows as in ``train``, then score all rows as in ``score_texts``.

    The texts are scanned three times regardless of the number of models: to compute digests, to
    count keys, and to partition them into blocks.
    """
    blocks = TextBlocks.of(documents, block_bytes)
    to_buckets = blocks.route("i8")
    to_blocks = blocks.route("f8")
    key_counts = _count_keys(
        documents, is_training, [x.keys_of for x in learners.values()], blocks.n
    )
    models, scorers, response_dfs = {}, {}, []
    for (name, learner), counts in zip(learners.items(), key_counts):
        models[name] = model = learner.fit(counts.filter("count > 0"))
        scorers[name] = _BlockScorer(
            model.keys_of, model.unknown, to_buckets, to_blocks
        )
        responses = _lookup_log_probs(
            blocks, scorers[name], model.price(counts.select("key"))
        )
        response_dfs.append(responses.withColumn("model", F.lit(name)))

    def score_block(
        block_id: int, texts: pa.RecordBatch, packets: pa.Table
    ) -> Iterator[dict]:
        model_scores = {
            name: scorer.sums(texts, packets.filter(pc.equal(packets["model"], name)))
            for name, scorer in scorers.items()
        }
        yield {"digest": texts["digest"], **model_scores}

    fields = [
        f"`{name}` struct<n_keys: long, n_known: long, log10_p: double>"
        for name in models
    ]
    schema = ", ".join(["digest binary", *fields])
    scores = materialize_and_cleanup(
        blocks.receive(reduce(DataFrame.union, response_dfs), score_block, schema)
    )
    return models, lookup_join(blocks.rows, scores, ["digest"]).drop("digest")


@dataclass(frozen=True)
class _BlockScorer:
    """Scores a block under one model: requests its keys' log probabilities and sums them per text."""

    keys_of: KeyExtractor
    unknown: float
    to_buckets: ShuffleRoute
    to_blocks: ShuffleRoute

    def questions(self, block_id: int, texts: pa.RecordBatch) -> pa.Table:
        return self.to_buckets.pack(block_id, *self._buckets_and_keys(texts))

    def sums(self, texts: pa.RecordBatch, responses: pa.Table) -> pa.ChunkedArray:
        """Score each text, recomputing the requested keys so that responses can omit them."""
        buckets, requested_keys = self._buckets_and_keys(texts)
        messages = self.to_blocks.unpack(responses)
        values = np.empty(len(requested_keys))
        values[np.argsort(buckets, stable=True)] = messages.columns[0][
            messages.order_by("sender")[1]
        ]
        lookup = KeyLookupTable(requested_keys, values, np.nan)
        chunks = []
        for batch in iter_slices(texts, _SLICE_BYTES):
            keys, n_keys = self.keys_of(batch["text"])
            log_probs = lookup[keys]
            is_unknown = np.isnan(log_probs)
            log_probs[is_unknown] = self.unknown
            sums = [
                n_keys,
                n_keys - segment_sums(is_unknown, n_keys),
                segment_sums(log_probs, n_keys),
            ]
            chunks.append(
                pa.StructArray.from_arrays(sums, ["n_keys", "n_known", "log10_p"])
            )
        return pa.chunked_array(chunks)

    def _buckets_and_keys(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys = _tally(texts, self.keys_of)[0]
        n_buckets = self.to_buckets.n_receivers
        return (keys % _BUCKET_PRIME % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        ), keys


def _count_keys(
    documents: DataFrame,
    is_training: Column,
    extractors: Sequence[KeyExtractor],
    n_buckets: int,
) -> list[DataFrame]:
    """Return every ``key`` and its training ``count`` (possibly 0) per extractor, in one pass."""
    route = ShuffleRoute(len(extractors) * n_buckets, ["i8", "i8"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(batches):
            sender = (
                hash((TaskContext.get().partitionId(), batch_idx)) % route.n_receivers
            )
            splits = batch.filter(batch[1]), batch.filter(pc.invert(batch[1]))
            for extractor_idx, extract_keys in enumerate(extractors):
                (keys, counts), (holdout_keys, _) = (
                    _tally(split, extract_keys) for split in splits
                )
                keys, counts = sum_by_key(
                    np.r_[keys, holdout_keys], np.pad(counts, (0, len(holdout_keys)))
                )
                buckets = extractor_idx * n_buckets + assign_buckets(keys, n_buckets)
                yield from route.pack(sender, buckets, keys, counts).to_batches()

    def merge_counts(bucket: tuple, packets: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(*route.unpack(packets).columns)
        extractor_idx = np.full(len(keys), bucket[0].as_py() // n_buckets, np.int32)
        return pa.table({"reader": extractor_idx, "key": keys, "count": counts})

    texts = documents.select(text_column(), is_training.eqNullSafe(True)).toDF(
        "text", "trains"
    )
    packets = shuffle_to_receivers(
        texts.mapInArrow(count_partition, PACKET_SCHEMA), route
    )
    counts = materialize_and_cleanup(
        packets.applyInArrow(merge_counts, "reader int, key long, count long")
    )
    return [
        counts.filter(F.col("reader") == i).drop("reader")
        for i in range(len(extractors))
    ]


def _extract_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    keys = np.insert(
        words.hashes().view(np.int64), np.cumsum(words.per_text), _END_OF_TEXT
    )
    return keys, words.per_text + 1


def _tally(
    texts: pa.RecordBatch, extract_keys: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    return count_by_key(
        extract_keys(batch["text"])[0] for batch in iter_slices(texts, _SLICE_BYTES)
    )


def _lookup_log_probs(
    blocks: TextBlocks, scorer: _BlockScorer, log_probs: DataFrame
) -> DataFrame:
    """Return each block's response packets: a log probability or NaN per key, in request order."""

    def lookup_bucket(bucket: tuple, packets: pa.Table, entries: pa.Table) -> pa.Table:
        lookup = KeyLookupTable(
            entries["key"].to_numpy(), entries["log10_p"].to_numpy(), np.nan
        )
        messages = scorer.to_buckets.unpack(packets)
        return scorer.to_blocks.pack(
            bucket[0].as_py(), messages.senders(), lookup[messages.columns[0]]
        )

    bucketed = log_probs.selectExpr(
        "*", f"int(pmod(key, {_BUCKET_PRIME}) % {blocks.n}) AS bucket"
    )
    requests = blocks.send(scorer.questions, scorer.to_buckets)
    cogrouped = requests.cogroup(
        partition_by_index(bucketed, "bucket", blocks.n).groupBy("bucket")
    )
    return relayed(
        cogrouped.applyInArrow(lookup_bucket, PACKET_SCHEMA), scorer.to_blocks
    )
