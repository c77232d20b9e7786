"""Tests that filter pushdown limits how much of a large table is read, paired and stemmed."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexikin.functions.porter import stem
from lexikin.operators import arcs, bloom, dictionary, paths
from lexikin.operators.gold import explode_pair_sides
from lexikin.sources import vector_index
from lexikin.sources.files import HadoopFiles
from lexikin.sources.vector_index import VectorIndex
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    corpus,
    physical_plan,
    temporary_conf,
    table,
)

PAIR_SCHEMA = "l1 string, l2 string"


def make_vectors(spark, n_rows: int, lexeme_expr: str):
    df = spark.range(0, n_rows, 1, 4)
    return df.selectExpr(
        f"{lexeme_expr} AS lexeme", "md5(string(id)) AS feature", "sin(id) AS pmi"
    )


def measure_bytes_read(spark, df) -> int:
    """Return the file system bytes read while evaluating ``df`` with a 4 KB read buffer."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    read_conf = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "fs.file.impl.disable.cache": "true",
        "io.file.buffer.size": "4096",
    }
    try:
        for name, value in read_conf.items():
            spark.conf.set(name, value)
        df.write.format("noop").mode("overwrite").save()
    finally:
        for name in read_conf:
            spark.conf.unset(name)
    return statistics.getLong("bytesRead") - bytes_before


def make_flat_parse_line(words: list[str]) -> str:
    """Build a synthetic corpus line in which the first word is the head of all the others."""
    tokens = [f"{words[0]}/X/ROOT/0", *(f"{word}/X/dep/1" for word in words[1:])]
    return f"{words[0]}\t{' '.join(tokens)}\t2"


def test_bytes_read_scale_with_requested_vectors(spark, tmp_path):
    n_lexemes = 20_000
    n_features = 100
    folder = str(tmp_path / "index")
    vectors = make_vectors(
        spark, n_lexemes * n_features, f"string(id div {n_features})"
    )
    index = VectorIndex.write(vectors, folder)
    lexeme_ids = random.Random(1).sample(range(20_000), 1000)
    bytes_per_vector = HadoopFiles(spark).size(folder) / n_lexemes
    for n_requests, max_amplification in ((500, 6), (5, 25)):
        pairs = [
            tuple(map(str, lexeme_ids[2 * n : 2 * n + 2])) for n in range(n_requests)
        ]
        actual = index.look_up(explode_pair_sides(table(spark, PAIR_SCHEMA, pairs)))
        expected = [(lexeme, n_features) for pair in pairs for lexeme in pair]
        assert_rows_equal(actual.groupBy("lexeme").count(), expected)
        assert (
            0.8
            < measure_bytes_read(spark, actual) / (2 * n_requests * bytes_per_vector)
            < max_amplification
        )


@pytest.mark.parametrize("max_pushed_keys", [1, 50_000])
def test_lookup_returns_all_rows_of_hot_lexeme_split_across_files(
    spark, tmp_path, monkeypatch, max_pushed_keys
):
    monkeypatch.setattr(vector_index, "MAX_PUSHED_KEYS", max_pushed_keys)
    vectors = make_vectors(spark, 60_000, "if(id % 3 = 0, 'hot', string(id))")
    index = VectorIndex.write(vectors, str(tmp_path / "index [1]"))
    actual = index.look_up(
        table(spark, "lexeme string", [("hot",), ("7",), ("absent",), (None,)])
    )
    assert_rows_equal(actual.groupBy("lexeme").count(), [("hot", 20_000), ("7", 1)])
    assert (
        actual.filter("lexeme = 'hot'").select(F.input_file_name()).distinct().count()
        > 1
    )
    assert index.look_up(table(spark, "lexeme string", [])).isEmpty()


@pytest.mark.parametrize("max_words, most_wrong", [(1 << 17, 30), (4, 50_000)])
def test_bloom_filter_has_no_false_negatives_and_bounded_size(
    spark, monkeypatch, max_words, most_wrong
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = spark.range(55_000).selectExpr("string(id) AS value", "id < 5000 AS is_own")
    bloom_filter = bloom.BloomFilter.of(df.filter("is_own").select("value"))
    hits = Counter(
        row.is_own
        for row in df.filter(bloom_filter.might_hold(F.col("value"))).collect()
    )
    assert (
        hits[True] == 5000
        and hits[False] <= most_wrong
        and len(bloom_filter.words) <= max_words
    )


def test_only_target_words_are_paired_in_long_lines(spark):
    filler = [f"w{n}" for n in range(15_000)]
    lines = corpus(
        spark,
        [
            make_flat_parse_line([*filler, "cat"]),
            make_flat_parse_line([*filler, "cats", "dog", "cat"]),
        ],
    )
    pairs = table(spark, PAIR_SCHEMA, [("cat", "dog"), ("cat", "cat"), ("dog", "owl")])
    bloom_filter = bloom.BloomFilter.of(explode_pair_sides(pairs).select("lexeme"))
    assert_rows_equal(
        paths.get_candidate_trees(lines, bloom_filter).select("held"),
        [(["cat", "dog"],)],
    )
    expected = [("cat", l2, "<dep w0 >dep", 2, 4) for l2 in ("dog", "cat")]
    assert_rows_equal(paths.count_paths(pairs, lines), expected)


def test_line_of_only_target_words_scales_with_requested_pairs(spark):
    words = [f"w{n}" for n in range(1500)]
    pairs = [(word, "absent") for word in words] + [
        ("w0", "w7"),
        ("w9", "w0"),
        ("w3", "w3"),
    ]
    actual = paths.count_paths(
        table(spark, PAIR_SCHEMA, pairs),
        corpus(spark, [make_flat_parse_line(words)] * 2),
    )
    assert_rows_equal(actual, [("w0", "w7", ">dep", 2, 4), ("w9", "w0", "<dep", 2, 4)])


@pytest.mark.parametrize("n_slots", [1, 64, dictionary.FREQUENT_WORD_SLOTS])
def test_stem_cache_matches_stemmer_without_extra_shuffle(spark, n_slots):
    lines = corpus(
        spark, [row[2] for row in generate_edge_case_tables()["arc_lines"]]
    ).repartition(1)
    stem_cache = dictionary.FrequentWords.of(lines, n_slots)
    assert len(stem_cache.words) == n_slots and any(stem_cache.words)
    parsed = arcs.parse_or_reject(lines, stem_cache.stem)
    with temporary_conf(spark, "spark.sql.adaptive.enabled", "false"):
        assert physical_plan(parsed).count("Exchange") == physical_plan(lines).count(
            "Exchange"
        )
    assert_rows_equal(parsed, arcs.parse_or_reject(lines, stem).collect())


def test_frequent_word_uses_cached_stem(spark):
    words = table(spark, "word string", [("ponies",), ("dogs",), (None,)])
    stem_cache = dictionary.FrequentWords(["ponies"], ["from the dictionary"])
    expected = [("from the dictionary",), ("dog",), (None,)]
    assert_rows_equal(words.select(stem_cache.stem(F.col("word"))), expected)
