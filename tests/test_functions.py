"""Tests for the Porter stemmer, IEEE 754 arithmetic and other column helpers."""

import itertools
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexikin.functions import ieee, porter
from lexikin.functions.columns import checked_sum, lower_case, split_fields
from lexikin.queries.sql import build_duckdb_sql
from tests.support import (
    assert_rows_equal,
    run_sql,
    temporary_conf,
    table,
    write_data_folder,
)

KNOWN_STEMS = {
    "caresses": "caress",
    "ponies": "poni",
    "cats": "cat",
    "feed": "feed",
    "agreed": "agre",
    "bled": "bled",
    "motoring": "motor",
    "sing": "sing",
    "conflated": "conflat",
    "sized": "size",
    "hopping": "hop",
    "falling": "fall",
    "fizzed": "fizz",
    "filing": "file",
    "meetings": "meet",
    "happy": "happi",
    "sky": "sky",
    "rational": "ration",
    "relational": "relat",
    "generalizations": "gener",
    "oscillators": "oscil",
    "possibly": "possibl",
    "analogy": "analog",
    "element": "element",
    "replacement": "replac",
    "adoption": "adopt",
    "opinion": "opinion",
    "sausage": "sausag",
    "rate": "rate",
    "roll": "roll",
    "ies": "i",
    "as": "as",
    "Dogs": "Dog",
    "DOGS": "DOGS",
    "𐐨s": "𐐨s",
    "cats\n": "cats\n",
    "": "",
    None: None,
}
SPECIAL_VALUES = [0.0, -0.0, 1.0, -2.5, math.inf, -math.inf, math.nan]


def test_stems_of_known_words(spark):
    words = table(spark, "word string", [(word,) for word in KNOWN_STEMS])
    assert dict(words.select("word", porter.stem("word")).collect()) == KNOWN_STEMS


def test_stems_match_reference_sql_for_all_word_shapes_and_suffixes(spark, tmp_path):
    bases = [
        "".join(letters)
        for n in range(5)
        for letters in itertools.product("aty", repeat=n)
    ]
    bases += "atal atatal atatall ataz azz tax taw atass aÉÉ a𐐨𐐨 abl".split()
    suffixes = [
        *porter.DOUBLE_SUFFIX_RULES,
        *porter.DERIVATIONAL_RULES,
        *porter.RESIDUAL_SUFFIXES,
        "",
        "e",
        "ee",
        "y",
    ]
    endings = [*porter.PLURAL_RULES, "", "ed", "ing"]
    words = {"".join(parts) for parts in itertools.product(bases, suffixes, endings)}
    data_dir = write_data_folder(tmp_path, {"gold_lines": list(enumerate(words))})

    words_df = table(spark, "word string", [(word,) for word in words])
    stems = words_df.select("word", porter.stem("word"))
    assert dict(stems.collect()) == dict(
        run_sql(build_duckdb_sql("stems"), data_dir)[1]
    )


def test_stems_very_long_word_without_truncation(spark):
    word = "b" * 50_000 + "yayt" * 10_000
    stemmed = table(spark, "word string", [(word + "izations",)]).select(
        porter.stem("word")
    )
    assert stemmed.first()[0] == word


def test_arithmetic_matches_numpy_on_special_values(spark):
    pairs = list(itertools.product(SPECIAL_VALUES, repeat=2))
    df = table(
        spark, "n int, a double, b double", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    exprs = [
        operation("a", "b") for operation in (ieee.divide, ieee.minimum, ieee.maximum)
    ]
    exprs.append(ieee.log2("a"))
    with np.errstate(all="ignore"):
        expected = [
            (
                n,
                np.divide(a, b),
                np.minimum(a, b),
                np.maximum(a, b),
                np.log2(a),
                math.isfinite(a),
            )
            for n, (a, b) in enumerate(pairs)
        ]
    assert_rows_equal(df.selectExpr("n", *exprs, ieee.is_finite("a")), expected)


def test_literals_round_trip_exactly(spark):
    numbers = [*SPECIAL_VALUES, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    row = spark.range(1).selectExpr(*map(ieee.literal, numbers)).first()
    assert list(map(repr, row)) == list(map(repr, numbers))


def test_splitting_drops_only_trailing_empty_fields(spark):
    fields = spark.range(1).select(split_fields(F.lit("/a//b//"), "/")).first()[0]
    assert fields == ["", "a", "", "b"]


def test_lower_case_uses_default_unicode_mapping(spark):
    words = ["TITLE", "İstanbul", "ΟΔΟΣ", "ÉCOLE", "𐐀"]
    lowercased = table(spark, "word string", [(word,) for word in words]).select(
        lower_case("word")
    )
    assert_rows_equal(lowercased, [(word.lower(),) for word in words])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_sum_raises_on_int64_overflow(spark, ansi):
    raises_overflow = pytest.raises(PySparkException, match="64 bits")
    with temporary_conf(spark, "spark.sql.ansi.enabled", ansi), raises_overflow:
        table(spark, "n bigint", [(2**63 - 1,), (1,)]).select(
            checked_sum("n")
        ).collect()
