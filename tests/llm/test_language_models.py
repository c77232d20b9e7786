"""Test the PPM and unigram baseline models against per-symbol reference implementations."""

import math
import random
from collections import Counter, defaultdict
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from lexikin.llm import blocks, queries
from lexikin.llm.blocks import KeyLookupTable, TextBlocks
from lexikin.llm.ppm import ppm_learner
from lexikin.llm.scoring import score_texts, train, unigram_learner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    words,
)
from tests.support import assert_rows_equal, physical_plan, run_sql, temporary_conf


def context_symbol_pairs(text: str | None, order: int):
    padded = b"\xff" * order + " ".join(words(text)).encode() + b"\xff"
    return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]


def reference_ppm(training_texts: list, order: int, method: str):
    """Return a log10 probability scorer using textbook PPM backoff with symbol exclusion."""
    counts_by_context = defaultdict(Counter)
    for text in training_texts:
        for context, symbol in context_symbol_pairs(text, order):
            for start in range(order + 1):
                counts_by_context[context[start:]][symbol] += 1

    def symbol_probability(context: bytes, symbol: int) -> float:
        prob, excluded = 1.0, set()
        for counts in filter(
            None, (counts_by_context.get(context[start:]) for start in range(order + 1))
        ):
            escape = {"A": 1, "C": len(counts), "D": len(counts) / 2}[method]
            weights = {
                s: n - (method == "D") / 2
                for s, n in counts.items()
                if s not in excluded
            }
            prob *= weights.get(symbol, escape) / (sum(weights.values()) + escape)
            if symbol in weights:
                return prob
            excluded.update(counts)
        return prob / (256 - len(excluded))

    def score(text: str | None) -> float:
        pair_counts = Counter(context_symbol_pairs(text, order))
        return sum(
            n * math.log10(symbol_probability(*pair)) for pair, n in pair_counts.items()
        )

    return score


def test_all_models_match_reference_on_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    rng = random.Random(2)
    training_texts = (
        [generate_text(rng, 60) for _ in range(20)] + EDGE_CASE_TEXTS[:5] + ["one"] * 9
    )
    extra_texts = [
        generate_text(rng, 40),
        generate_text(rng, 700_000, vocabulary=20),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(training_texts + extra_texts),
        (None, training_texts[0]),
        (0, training_texts[0]),
    ]
    training_df = documents(spark, enumerate(training_texts))
    configs = {"d": (5, "D"), "c": (2, "C"), "a": (0, "A")}
    models = {
        name: train(training_df, ppm_learner(*config))
        for name, config in configs.items()
    }
    models["words"] = train(training_df, unigram_learner())
    scored_df = score_texts(documents(spark, rows), models)

    counts = Counter(word for text in training_texts for word in [*words(text), ""])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scorers = [reference_ppm(training_texts, *config) for config in configs.values()]
    expected = []
    for doc_id, text in rows:
        freqs = [counts[word] for word in [*words(text), ""]]
        baseline = (
            len(freqs),
            np.count_nonzero(freqs),
            sum(math.log10((n + 0.1) / smoothed_total) for n in freqs),
        )
        expected.append(
            (
                doc_id,
                *map(int, baseline[:2]),
                baseline[2],
                *[scorer(text) for scorer in scorers],
            )
        )
    assert_rows_equal(
        scored_df.select("doc_id", "words.*", *[f"{n}.log10_p" for n in configs]),
        expected,
    )


def test_symbol_probabilities_sum_to_one_per_context(spark):
    model = train(
        documents(spark, [(1, "Abracadabra")]), ppm_learner(2, "C", normalise=False)
    )
    contexts = [
        int.from_bytes(b"\x01" + context) for context in (b"ra", b"Ab", b"xa", b"xy")
    ]
    keys_df = spark.range(256).selectExpr(
        f"explode(array{tuple(contexts)}) AS asked", "id"
    )
    log_probs_df = model.price(keys_df.selectExpr("asked", "asked * 256 + id AS key"))
    sums_df = (
        log_probs_df.selectExpr("asked", "pow(10, log10_p) AS p")
        .groupBy("asked")
        .sum("p")
    )
    assert_rows_equal(sums_df, [(context, 1.0) for context in contexts])


def test_handles_empty_training_and_scoring_inputs(spark):
    empty_df = documents(spark, [])
    models = {
        "words": train(empty_df, unigram_learner()),
        "bytes": train(empty_df, ppm_learner()),
    }
    scored_df = score_texts(documents(spark, [(1, "a b")]), models).select(
        "words.*", "bytes.log10_p"
    )
    assert_rows_equal(scored_df, [(3, 0, 0.0, -4 * math.log10(256))])
    assert score_texts(empty_df, models).isEmpty()
    trained_model = train(documents(spark, [(1, "a")]), unigram_learner())
    assert score_texts(empty_df, {"words": trained_model}).isEmpty()


def test_text_blocks_deduplicate_texts(spark):
    rows = [(n, "the same" if n % 3 else f"text {n}") for n in range(300)]
    text_blocks = TextBlocks.of(documents(spark, rows).repartition(4), block_bytes=200)
    assert (
        text_blocks.n > 8
        and text_blocks.rows.count() == 300
        and text_blocks.texts.count() == 101
    )


def test_lookup_table_returns_stored_value_or_default():
    keys = np.unique(np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000))
    table = KeyLookupTable(keys[::2], np.arange(len(keys[::2])), default=-1)
    assert (table[keys[::2]] == np.arange(len(keys[::2]))).all() and (
        table[keys[1::2]] == -1
    ).all()


def test_query_matches_sql_and_compresses_held_out_text(spark, small_dir):
    rows = queries.language_model_scores(spark, small_dir).collect()
    sql = files("lexikin.llm").joinpath("unigram_scores.sql").read_text()
    assert_rows_equal([row[:6] for row in rows], run_sql(sql, small_dir)[1])
    training_bpb, held_out_bpb = (
        np.median([row.bits_per_byte for row in rows if row.held_out == flag])
        for flag in (0, 1)
    )
    assert training_bpb < held_out_bpb < 3.2 and all(row.score < 0 for row in rows)
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    scorer = reference_ppm(
        [texts[row.doc_id] for row in rows if not row.held_out], 5, "D"
    )
    assert [row.score for row in rows] == pytest.approx(
        [scorer(texts[row.doc_id]) for row in rows]
    )


def test_query_scans_text_column_three_times(spark, small_dir, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with temporary_conf(spark, "spark.sql.adaptive.enabled", "false"):
        plans.append(physical_plan(queries.language_model_scores(spark, small_dir)))
    lines = "\n".join(plans).splitlines()
    assert sum("FileScan" in line and "text:string" in line for line in lines) == 3


def test_rejects_order_exceeding_key_width():
    with pytest.raises(ValueError, match="order"):
        ppm_learner(order=7)
