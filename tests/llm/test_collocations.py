"""Test phrase counts and collocations against brute-force counts of the literal n-grams."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from lexikin.llm import queries
from lexikin.llm.collocations import rank_collocations
from lexikin.llm.phrases import PhraseCounts, count_phrases
from lexikin.llm.routing import ShuffleRoute
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, table

PHRASES_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def documents(spark, rows):
    df = table(
        spark, "doc_id bigint, lang string, text string", [(None, *row) for row in rows]
    )
    return with_conflicting_columns(
        df.selectExpr("*", "1 AS count", "2 AS block", "'own' AS phrase")
    )


def reference_counts(rows, max_words: int, min_count: int) -> tuple[dict, Counter]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            totals[lang] += len(words)
            for width in range(1, max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[n:] for n in range(width)))
                )
    return {key: count for key, count in counts.items() if count >= min_count}, totals


def reference_ranking(counts: dict, totals: Counter, percent: int) -> list[tuple]:
    subsumed = {
        (lang, ngram[start:end])
        for (lang, ngram), count in counts.items()
        for end in range(len(ngram) + 1)
        for start in range(end)
        if end - start < len(ngram)
        and 100 * count >= percent * counts[lang, ngram[start:end]]
    }
    rows, ranks = [], Counter()
    for (lang, ngram), count in counts.items():
        if len(ngram) > 1 and (lang, ngram) not in subsumed:
            split_counts = [
                (counts[lang, ngram[:k]], counts[lang, ngram[k:]])
                for k in range(1, len(ngram))
            ]
            scores = [
                10**6 * count**2 // (left * right) for left, right in split_counts
            ]
            min_score_split = split_counts[scores.index(min(scores))]
            rows.append(
                (
                    lang,
                    " ".join(ngram),
                    count,
                    *min_score_split,
                    totals[lang],
                    min(scores),
                )
            )
    rows.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    return [(lang, ranks.update([lang]) or ranks[lang], *rest) for lang, *rest in rows]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(13)
    delimiters = [*".,;:!?\n\x0b\x0c\r", " . ", "\t", "  ", " "]
    texts = [
        "".join(
            generate_text(rng, rng.randrange(9), 40) + rng.choice(delimiters)
            for _ in range(20)
        )
        for _ in range(120)
    ]
    rows = [(rng.choice(["en", "en", "de", None, "und", ""]), text) for text in texts]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] * 4 + [
        ("en", texts[0].upper())
    ] * 60
    return [
        *rows,
        ("empty", None),
        ("long", generate_text(rng, 60_000, 60)),
        ("run", "Ha ha HA " * 5),
    ]


@pytest.mark.parametrize(
    "cost",
    [
        {},
        {"fingerprint_bits": 5, "block_bytes": 4000},
        {"block_bytes": 4000, "fan_out": 4},
    ],
    ids=["usual", "colliding", "relayed"],
)
def test_counts_are_exact_regardless_of_fingerprint_and_block_settings(
    spark, corpus, cost
):
    counts, totals = reference_counts(corpus, 4, 3)
    actual = count_phrases(documents(spark, corpus), max_words=4, min_count=3, **cost)
    expected = [
        (lang, " ".join(ngram), len(ngram), n) for (lang, ngram), n in counts.items()
    ]
    assert_rows_equal(actual.phrases, expected)
    assert_rows_equal(actual.totals, totals.items())


def test_collocation_ranking_matches_reference(spark, corpus):
    counts = count_phrases(documents(spark, corpus), max_words=4, min_count=3)
    expected = reference_ranking(*reference_counts(corpus, 4, 3), percent=60)
    assert_rows_equal(rank_collocations(counts, absorbing_percent=60), expected)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    a = 3 * 10**15
    counts = {
        "x": a + 1,
        "y": 3 * a,
        "z": a + 2,
        "x y": a,
        "y z": a,
        "x y z": a,
        "y y": a - 1,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    totals_df = table(spark, "lang string, total bigint", [("en", 9 * a)])
    ranked_df = rank_collocations(
        PhraseCounts(table(spark, PHRASES_SCHEMA, rows), totals_df)
    )
    expected = [
        ("en", 1, "x y z", a, a + 1, a, 9 * a, 999_999),
        ("en", 2, "y y", a - 1, 3 * a, 3 * a, 9 * a, 111_111),
    ]
    assert_rows_equal(ranked_df, expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " .\n")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert rank_collocations(count_phrases(documents(spark, rows))).isEmpty()


def test_shuffle_route_limits_fan_out_with_many_receivers():
    route = ShuffleRoute(n_receivers=5000, kinds=["i8"], fan_out=20)
    rng = np.random.default_rng(1)
    receivers = rng.integers(0, 5000, 3000)
    stage_outputs = [route.pack(7, receivers, -receivers)]
    for hop in range(1, route.n_relays + 1):
        assert all(len(packets) <= 20 for packets in stage_outputs)
        stage_inputs = [
            packets.slice(n, 1)
            for packets in stage_outputs
            for n in range(len(packets))
        ]
        stage_outputs = [route.repack(0, hop, packet) for packet in stage_inputs]
    received = pa.concat_tables(stage_outputs)
    assert route.n_relays == 2 and received["address"].to_pylist() == sorted(
        set(receivers)
    )
    assert route.unpack(received).columns[0].tolist() == (-np.sort(receivers)).tolist()


def test_query_matches_reference_sql(spark, medium_dir):
    sql = Path(queries.__file__).with_name("phrase_collocations.sql").read_text()
    assert_matches_sql(queries.phrase_collocations(spark, medium_dir), sql, medium_dir)
