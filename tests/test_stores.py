"""Tests for incremental updates and persistence of the count, similarity and dictionary stores."""

import pytest

from lexikin.operators.counts import Totals, count_corpus
from lexikin.plans.stores import CountStore, DictionaryStore, SimilarityStore
from lexikin.sources import versioned
from tests.support import assert_rows_equal, corpus, table

DOG, CAT = (f"eats\t{word}/N/nsubj/2 eats/V/ROOT/0\t{{}}" for word in ("dog", "cat"))
SAMPLE_CORPUS_LINE = "barks\tdog/N/nsubj/2 barks/V/ROOT/0\t1"


def test_withdrawal_deletes_row_only_when_no_tokens_remain(spark, tmp_path):
    withdrawn_df = corpus(spark, [DOG.format(5), CAT.format(2)])
    CountStore(spark, str(tmp_path)).add("a", withdrawn_df)
    CountStore(spark, str(tmp_path)).add("b", corpus(spark, [DOG.format(0)]))
    assert CountStore(spark, str(tmp_path)).withdraw("a", withdrawn_df)
    assert not CountStore(spark, str(tmp_path)).withdraw("a", withdrawn_df)

    remaining_counts = CountStore(spark, str(tmp_path)).counts()
    assert_rows_equal(remaining_counts.pairs, [("eat", "dog-nsubj", 0, None)])
    assert_rows_equal(remaining_counts.lexemes, [("eat", 0), ("dog", 0)])
    assert_rows_equal(remaining_counts.features, [("dog-nsubj", 0)])
    assert remaining_counts.totals == Totals(0, 0)


def test_withdrawal_survives_partial_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "PARTS_PER_MERGE", 2)
    store = CountStore(spark, str(tmp_path))
    withdrawn_df = corpus(spark, [DOG.format(5), SAMPLE_CORPUS_LINE])
    store.add("a", withdrawn_df)
    store.add("b", corpus(spark, [CAT.format(2)]))
    store.withdraw("a", withdrawn_df)
    store.add("c", corpus(spark, [DOG.format(1)]))
    assert_rows_equal(store.counts().features, [("dog-nsubj", 1), ("cat-nsubj", 2)])


def test_merge_feed_applies_out_of_order_batches(spark, tmp_path):
    schema = "feed_id bigint, batch_no int, line string"
    messages = [(1, 2, DOG.format(3)), (1, 2, DOG.format(3)), (2, 1, DOG.format(4))]
    store = CountStore(spark, str(tmp_path))
    assert store.merge_feed(table(spark, schema, messages[:2])) == [2]
    assert store.merge_feed(table(spark, schema, messages)) == [1]
    assert_rows_equal(store.counts().pairs, [("eat", "dog-nsubj", 7, 2)])


def test_refresh_includes_requested_pairs(spark, tmp_path):
    gold_pairs_df = table(spark, "l1 string, l2 string", [("eat", "eat")])
    request_rows = [
        (1, "eats", "barks"),
        (1, "eats", "barks"),
        (2, "barking", "x"),
        (3, "eat", "bark"),
    ]
    requests_df = table(
        spark, "request_id bigint, word1 string, word2 string", request_rows
    )
    store = SimilarityStore(spark, str(tmp_path))

    def read_summary():
        columns = ["l1", "l2", "in_gold", "n_requests", "freq_manhattan"]
        return store.read_with_demand().select(*columns)

    store.refresh(gold_pairs_df, count_corpus(corpus(spark, [DOG.format(5)])))
    store.extend(requests_df.limit(1))
    store.extend(requests_df)
    assert_rows_equal(
        read_summary(), [("eat", "eat", True, 0, 0.0), ("eat", "bark", False, 2, 5.0)]
    )

    store.refresh(
        gold_pairs_df, count_corpus(corpus(spark, [DOG.format(5), SAMPLE_CORPUS_LINE]))
    )
    expected = [
        ("eat", "eat", True, 0, 0.0),
        ("eat", "bark", False, 2, 4.0),
        ("bark", "x", False, 1, 1.0),
    ]
    assert_rows_equal(read_summary(), expected)


@pytest.mark.parametrize("line", [CAT.format(5), DOG.format(4)])
def test_lines_that_were_never_added_cannot_be_withdrawn(spark, tmp_path, line):
    store = CountStore(spark, str(tmp_path))
    store.add("a", corpus(spark, [DOG.format(5)]))
    with pytest.raises(ValueError, match="Cannot withdraw a"):
        store.withdraw("a", corpus(spark, [line]))
    assert store.counts().totals == Totals(10, 5)


def test_failed_refresh_preserves_previous_associations(spark, tmp_path, monkeypatch):
    gold_pairs_df = table(spark, "l1 string, l2 string", [("eat", "x")])
    store = SimilarityStore(spark, str(tmp_path))
    store.refresh(gold_pairs_df, count_corpus(corpus(spark, [DOG.format(5)])))

    def raise_os_error(*_, **__):
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(SimilarityStore, "_compare", raise_os_error)
        store.refresh(gold_pairs_df, count_corpus(corpus(spark, [DOG.format(9)])))
    reopened_store = SimilarityStore(spark, str(tmp_path))
    requests_df = table(
        spark, "request_id bigint, word1 string, word2 string", [(1, "eat", "y")]
    )
    reopened_store.extend(requests_df)
    assert_rows_equal(
        reopened_store.read().select("l2", "freq_manhattan"), [("x", 5.0), ("y", 5.0)]
    )


def test_dictionary_entries_are_immutable(spark, tmp_path):
    DictionaryStore(spark, str(tmp_path)).add("corpus", corpus(spark, [DOG.format(1)]))
    store = DictionaryStore(spark, str(tmp_path))
    batch_df = corpus(spark, [SAMPLE_CORPUS_LINE, SAMPLE_CORPUS_LINE, "x"])
    assert store.add("first", batch_df, 1) and not store.add("first", batch_df, 1)
    assert store.add("second", batch_df, 2)
    assert_rows_equal(
        store.read(),
        [("dog", "dog", None), ("eats", "eat", None), ("barks", "bark", 1)],
    )
