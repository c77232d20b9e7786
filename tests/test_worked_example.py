"""Tests against hand-computed results for five corpus lines, from parsing to the 24 similarities."""

import math

import pytest

from lexikin.operators import arcs, gold
from lexikin.operators.associations import ASSOCIATIONS, measure_associations
from lexikin.operators.counts import Totals, count_corpus
from lexikin.operators.similarity import compare_pairs
from tests.support import assert_rows_equal, corpus, table

CORPUS_LINES = [
    "likes\tdog/NN/nsubj/2 likes/VBZ/ROOT/0 sausage/NN/dobj/2\t10\t1999,10",
    "likes\tcat/NN/nsubj/2 likes/VBZ/ROOT/0 fish/NN/dobj/2\t5\t2000,5",
    "eats\tdog/NN/nsubj/2 eats/VBZ/ROOT/0\t20\t2001,20",
    # These two lines are intentionally malformed.
    "c\ta/b/NN/nn/2 c/NN/ROOT/0\t7\t2001,7",
    "c\td/NN/nn/x c/NN/ROOT/0\t7\t2001,7",
]
GOLD_LINES = [
    "likes\teats\ttrue",
    "like\tzebra\tFalse",
    "like\teat\tfalse",
    "zebra\ttiger\ttrue",
    "like\tlikes\ttrue",
    "two\tfields",
    "",
]


@pytest.fixture(scope="module")
def counts(spark):
    return count_corpus(corpus(spark, CORPUS_LINES))


@pytest.fixture(scope="module")
def judged(spark):
    return gold.parse_gold(
        table(spark, "line_no bigint, line string", enumerate(GOLD_LINES))
    )


def test_every_line_is_either_parsed_or_rejected(spark):
    lines_df = corpus(spark, CORPUS_LINES)
    parsed_by_id = {
        row.line_id: row[2:] for row in arcs.parse_lines(lines_df).collect()
    }
    assert sorted(parsed_by_id) == [1, 2, 3]
    assert parsed_by_id[3] == (
        "eat",
        ["dog", "eat"],
        [2, 0],
        ["dog-nsubj", "eat-ROOT"],
        20,
    )
    rejected_df = arcs.get_rejected_lines(lines_df).select("line_id", "reason")
    assert_rows_equal(rejected_df, [(4, "head_index"), (5, "head_index")])


def test_counts(counts):
    expected_features = {
        "dog-nsubj": 30,
        "sausag-dobj": 10,
        "cat-nsubj": 5,
        "fish-dobj": 5,
    }
    expected_lexemes = {
        "dog": 30,
        "eat": 20,
        "like": 15,
        "sausag": 10,
        "cat": 5,
        "fish": 5,
    }
    assert dict(counts.features.collect()) == expected_features
    assert dict(counts.lexemes.collect()) == expected_lexemes
    assert counts.totals == Totals(count_all_l=85, count_all_f=50)


def test_associations(counts):
    expected = [
        ("like", "dog-nsubj", 10.0, 0.666667, 0.152003, 0.036155),
        ("like", "sausag-dobj", 10.0, 0.666667, 1.736966, 0.438357),
        ("like", "cat-nsubj", 5.0, 0.333333, 1.736966, 0.309965),
        ("like", "fish-dobj", 5.0, 0.333333, 1.736966, 0.309965),
        ("eat", "dog-nsubj", 20.0, 1.0, 0.736966, 0.250490),
    ]
    assert_rows_equal(measure_associations(counts), expected, tolerance=2e-5)


def test_custom_association_measure_does_not_affect_defaults(counts):
    extended_df = measure_associations(
        counts, ASSOCIATIONS | {"share": "count_lf / count_f"}
    )
    assert_rows_equal(extended_df.drop("share"), measure_associations(counts).collect())
    assert extended_df.filter("lexeme = 'eat'").first().share == pytest.approx(2 / 3)


def test_stem_pair_uses_label_from_first_occurrence(judged):
    first_labels_df = gold.get_first_labels(judged).filter("l2 = 'eat'")
    assert_rows_equal(first_labels_df, [("like", "eat", "likes", "eats", True)])


def test_malformed_gold_lines_are_reported(spark, caplog):
    lines_df = table(
        spark, "line_no bigint, line string", enumerate([*GOLD_LINES, None])
    )
    assert gold.report_malformed_lines(lines_df) == 3
    assert "Skipped 3 gold lines" in caplog.text


def test_similarities(counts, judged):
    with_eat = [
        *(30.0, 15.811388, 0.632456, 0.25, 0.4, 15.561934),
        *(1.666667, 0.881917, 0.632456, 0.285714, 0.444444, 0.957755),
        *(5.795859, 3.064854, 0.050460, 0.025556, 0.049838, 3.821446),
        *(1.272622, 0.655937, 0.058222, 0.027625, 0.053765, 0.823607),
    ]
    with_unknown_word = [
        *(30.0, 15.811388, math.nan, 0.0, 0.0, 20.794415),
        *(2.0, 1.054093, math.nan, 0.0, 0.0, 1.386294),
        *(5.362900, 3.012350, math.nan, 0.0, 0.0, 3.717279),
        *(1.094442, 0.620984, math.nan, 0.0, 0.0, 0.758610),
    ]
    with_itself = [0.0, 0.0, 1.0, 1.0, 1.0, 0.0] * 4
    expected = [
        ("like", "eat", *with_eat),
        ("like", "zebra", *with_unknown_word),
        ("like", "like", *with_itself),
    ]
    assert_rows_equal(
        compare_pairs(gold.get_distinct_pairs(judged), counts), expected, tolerance=2e-5
    )
