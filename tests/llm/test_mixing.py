"""Test source mixing against hand-computed targets and a sort by the sampling key (``lot``)."""

import itertools
import random
from collections import Counter

import pytest

from lexikin.llm import mixing, queries
from lexikin.llm.mixing import plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_table_rows, words
from tests.support import assert_rows_equal


def sum_by_source(rows, column: str) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


def test_redistributes_excess_from_capped_sources_iteratively(spark):
    sizes = {"B": 10, "a": 60, "é": 900, None: 30}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    report_df = plan_mix(documents(spark, rows), (5, 2, 1)).report()
    expected = [("B", 10, 30.0, 30), ("a", 60, 180.0, 180), (None, 30, 90.0, 90)]
    expected.append(("é", 900, 700.0, 900))
    assert_rows_equal(
        report_df.select("source", "source_size", "target", "taken"), expected
    )


def test_thresholds_match_full_sort_and_samples_nest_across_budgets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 5)
    rng = random.Random(3)
    rows = [(n, "w " * rng.randint(0, 50), rng.choice("aaaabc")) for n in range(3000)]
    mix = plan_mix(documents(spark, rows), {"a": 1, "b": 2}, budgets=(0.1, 0.5, 0.7))
    sampling_keys = {row.doc_id: row.lot for row in mix.sizes.collect()}
    report = sorted(
        mix.report().collect(),
        key=lambda r: (r.source, r.budget, sampling_keys[r.doc_id]),
    )
    for _, group in itertools.groupby(report, lambda row: (row.source, row.budget)):
        group = list(group)
        cumulative_sizes = itertools.accumulate(
            [row["size"] for row in group] * 3, initial=0
        )
        target_error = abs(sum(row.taken for row in group) - group[0].target)
        assert target_error == min(
            abs(total - group[0].target) for total in cumulative_sizes
        )
        assert [row.copies for row in group] == sorted(
            (row.copies for row in group), reverse=True
        )
    copies = {(row.doc_id, row.budget): row.copies for row in report}
    assert all(
        copies[n, 0.1] <= copies[n, 0.5] <= copies[n, 0.7] <= 3 for n in sampling_keys
    )
    assert sum_by_source(report, "taken")["c"] == 0


def test_sample_matches_report_on_edge_case_rows(spark):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, "x y", None)] * 2 + [
        (None, "z", None),
        (21, None, "void"),
        (22, "w " * 99_999),
    ]
    rows += [(n, "", "odd") for n in range(100, 200)]
    input_df = documents(spark, rows)
    mix = plan_mix(input_df, (1,))
    report = mix.report().collect()
    assert_rows_equal(
        [row[:2] for row in report], [(row[0], len(words(row[1]))) for row in rows]
    )
    copies = {row.doc_id: row.copies for row in report}
    assert (copies[20], copies[None], copies[21], copies[22]) == (3, 3, 0, 1)
    assert max(copies.values()) == 3
    expected = [row for row in input_df.collect() for _ in range(copies[row.doc_id])]
    assert_rows_equal(mix.take(input_df), expected)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(documents(spark, []), (5, 2, 1)).report().isEmpty()
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, []), {"web": -1})


def test_query_samples_sources_in_proportion_to_weights(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    input_rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        [row[:2] for row in rows], [(n, len(words(text))) for n, text in input_rows]
    )
    sizes = sum_by_source(rows, "size")
    sampled_sizes = sum_by_source(rows, "taken")
    weights = dict(zip(sorted(sizes), itertools.cycle([5, 2, 1])))
    for source, weight in weights.items():
        group = [row for row in rows if row.source == source]
        assert group[0].target == pytest.approx(
            sizes.total() * weight / sum(weights.values())
        )
        assert (
            abs(sampled_sizes[source] - group[0].target)
            <= max(row["size"] for row in group) / 2
        )
