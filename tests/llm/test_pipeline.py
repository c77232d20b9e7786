"""Test that each pipeline stage produces the expected output for the input it receives."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import Row

import corpus_pipeline
from lexikin.llm.sharing import materialize_and_cleanup
from lexikin.session import run_concurrently
from lexikin.sources.files import HadoopFiles
from lexikin.sources.scratch import new_scratch_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_jaccard_pairs,
    generate_text,
    shingles,
    reference_component_ids,
    read_table_rows,
    words,
)
from tests.llm.test_packing import assert_well_packed, reference_pieces
from tests.support import assert_rows_equal, table


def assert_sequences_contain_rows(sequences: list, rows: list) -> None:
    """Assert that all pieces of all rows are tightly packed, with duplicates numbered from 1."""
    actual, placements = [], []
    for sequence in sequences:
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual += zip(
            sequence.doc_ids, sequence.pieces, map(bytes, parts), sequence.copies
        )
        for offset, ids in zip(sequence.offsets, parts):
            placements.append(
                Row(sequence_id=sequence.sequence_id, offset=offset, length=len(ids))
            )
    pieces = reference_pieces([(row.doc_id, row.text) for row in rows], 2048)
    piece_counts = Counter((doc_id, piece, ids) for doc_id, piece, _, _, ids in pieces)
    assert_rows_equal(
        actual,
        [(*key, n + 1) for key in piece_counts for n in range(piece_counts[key])],
    )
    assert_well_packed(placements, 2048)


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, medium_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def record_and_run(spark, docs, data_dir):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, data_dir)

        return record_and_run

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    scratch_dir = new_scratch_path(spark).rpartition("/")[0]
    n_tables = len(HadoopFiles(spark).names(scratch_dir))
    packed = corpus_pipeline.run(spark, medium_dir).collect()
    assert len(HadoopFiles(spark).names(scratch_dir)) == n_tables + 1
    raw, filtered, deduplicated, mixed = stage_inputs
    assert set(raw) > set(filtered) > set(deduplicated) > set(mixed)
    assert raw[0].asDict().keys() == mixed[0].asDict().keys()

    filtered_ids = [row.doc_id for row in filtered]
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    confusion = Counter((quality, doc_id in filtered_ids) for doc_id, quality in labels)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )

    edges = brute_force_jaccard_pairs([shingles(row.text, 5) for row in filtered], 80)
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        set(reference_component_ids(filtered_ids, edges))
    )

    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(words(row.text))
    high, medium, low = (
        [word_counts[source] for source in sorted(word_counts)[n::3]] for n in range(3)
    )
    assert min(high) > max(medium) and min(medium) > max(low)
    assert (
        abs(word_counts.total() / sum(len(words(row.text)) for row in deduplicated) - 1)
        < 0.02
    )
    assert max(Counter(mixed).values()) <= 3

    assert_sequences_contain_rows(packed, mixed)


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    long_text = generate_text(random.Random(1), 30_000, 10**6)
    texts = [*EDGE_CASE_TEXTS, long_text, "spam spam spam", "a fine text"]
    rows = [(n, text, ["web", None][n % 2]) for n, text in enumerate(texts)]
    rows += [*rows[:4], (None, "spam spam spam", "web"), (None, "A fine text", None)]
    input_df = documents(spark, rows)
    input_rows = input_df.collect()
    labels_df = table(spark, "doc_id bigint, quality int", [(10, 0), (11, 1)])
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    filtered, deduplicated, mixed, packed = run_concurrently(
        spark,
        lambda stage: stage[1](spark, input_df, str(tmp_path)).collect(),
        corpus_pipeline.STAGES,
    )

    filtered_texts = {row.text or "" for row in filtered}
    assert "a fine text" in filtered_texts and "spam spam spam" not in filtered_texts
    assert_rows_equal(
        filtered, [row for row in input_rows if (row.text or "") in filtered_texts]
    )
    assert_rows_equal(deduplicated, input_rows[: len(texts) + 3])
    input_counts = Counter(input_rows)
    assert mixed and all(
        n / input_counts[row] in (1, 2, 3) for row, n in Counter(mixed).items()
    )
    assert_sequences_contain_rows(packed, input_rows)


def test_concurrent_jobs_preserve_session_config(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    run_concurrently(
        spark,
        lambda n: materialize_and_cleanup(spark.range(10**n).distinct()),
        range(6),
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )


def test_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
