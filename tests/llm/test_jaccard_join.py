"""Test the grouped prefix-filter Jaccard join against brute-force pairwise comparison."""

import random

import pytest

from lexikin.llm import blocks, queries
from lexikin.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_jaccard_pairs,
    generate_text,
    shingles,
    reference_component_ids,
    read_table_rows,
)
from tests.support import assert_rows_equal


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate small-vocabulary seed texts and variants a few edits away from earlier texts."""
    texts = [
        generate_text(rng, rng.randint(2, 70), rng.choice([4, 40])).split()
        for _ in range(25)
    ]
    for _ in range(350):
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 2), 40
            ).split()
        texts.append(edited)
    return [
        rng.choice([str, str.upper])(rng.choice(" \n").join(text)) for text in texts
    ]


def expected_classes(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            reference_component_ids(
                ids, brute_force_jaccard_pairs(shingle_sets, percent)
            ),
        )
    )


@pytest.mark.parametrize("width, percent, fan_out", [(4, 85, 4096), (2, 60, 3)])
def test_clusters_edges_and_deduplication_match_reference(
    spark, monkeypatch, width, percent, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rng = random.Random(width)
    long_text = generate_text(rng, 200_000, 10**6)
    texts = [
        *generate_near_duplicates(rng),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text[5000:],
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    input_df = documents(spark, rows)
    join = JaccardJoin(input_df, width, percent / 100)

    expected = expected_classes(rows, width, percent)
    assert_rows_equal(join.classes().drop("copy_of"), expected)

    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    ids = list(min_id_by_text.values())
    edges = brute_force_jaccard_pairs(
        [shingles(text, width) for text in min_id_by_text], percent
    )
    assert_rows_equal(
        join.links(),
        [(*sorted([ids[i], ids[j]]), similarity) for i, j, similarity in edges],
    )
    assert any(similarity == percent / 100 for _, _, similarity in edges)

    canonical_ids = {row[2] for row in expected}
    assert_rows_equal(
        join.keep_one(input_df),
        [row for row in input_df.collect() if row.doc_id in canonical_ids],
    )


def test_large_cluster_without_hub_needs_few_comparisons(spark, monkeypatch):
    """Variants with two edits match only the few variants with an edit adjacent to one of theirs."""
    rng = random.Random(5)
    rows = []
    for n in range(2400):
        edit_positions = rng.sample(range(4, 146), 1 + n % 2)
        rows.append(
            (
                n,
                " ".join(
                    f"own{n}" if pos in edit_positions else f"w{pos}"
                    for pos in range(150)
                ),
            )
        )
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    clusters_df = JaccardJoin(documents(spark, rows), width=4, threshold=0.85).classes()
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert sum(candidate_counts) < 0.1 * len(rows) ** 2 / 2


@pytest.mark.parametrize("n_values", [3, 2])
def test_prunes_templated_page_candidates_without_losing_matches(
    spark, monkeypatch, n_values
):
    """Use synthetic 200-word pages in which every tenth word takes one of ``n_values`` values."""
    rng = random.Random(6)
    pages = [
        [
            f"w{pos}" if pos % 10 else f"{pos}-{rng.randrange(n_values)}"
            for pos in range(5, 205)
        ]
        for _ in range(700)
    ]
    pages += [[*page[:-1], "edited"] for page in pages[:20]]
    rows = list(enumerate(map(" ".join, pages)))
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    clusters_df = JaccardJoin(documents(spark, rows), width=4, threshold=0.85).classes()
    assert_rows_equal(clusters_df.drop("copy_of"), expected_classes(rows, 4, 85))
    assert sum(candidate_counts) < 0.05 * len(rows) ** 2 / 2


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (7, "a b"),
        (7, "a b"),
        (None, "A  B"),
        (None, "c"),
        (7, "d"),
        (8, ""),
        (8, None),
    ]
    input_df = documents(spark, rows)
    join = JaccardJoin(input_df)
    expected = [(7, 7), (7, 7), (None, 7), (None, None), (7, 7), (8, 8), (8, 8)]
    assert_rows_equal(join.classes().select("doc_id", "component_id"), expected)
    assert_rows_equal(
        join.keep_one(input_df).select("doc_id", "text"), [rows[0], *rows[3:]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()


def test_query_matches_reference_on_sample_corpus(spark, medium_dir):
    expected = expected_classes(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), 4, 85
    )
    assert_rows_equal(
        queries.near_duplicate_classes(spark, medium_dir).drop("copy_of"), expected
    )
