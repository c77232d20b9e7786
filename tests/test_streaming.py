"""Tests for streaming jobs under restarts, late duplicates and mid-batch failures."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lexikin.cli import main
from lexikin.sources.tables import read_table
from lexikin.sources.vector_files import get_malformed_vector_lines, parse_vector_lines
from lexikin.sources.vector_index import VectorIndex
from lexikin.streaming import feed, serving
from tests.support import assert_rows_equal, table, write_table


def at(hour: int, minute: int = 0, day: int = 10) -> datetime:
    """Return a March 2024 datetime, by default on New York's DST start (02:00 jumps to 03:00)."""
    return datetime(2024, 3, day, hour, minute)


DOGS = "eats\tdogs/N/nsubj/2 eats/V/ROOT/0 dog/N/dobj/2\t3"
FIRST = (1, 1, at(2, 30), at(3, 30), DOGS)
COPY_OF_TEXT = (2, 1, None, at(9), DOGS)
# The text of message 3 is intentionally malformed.
INPUT_BATCHES = [
    [FIRST, FIRST, (3, 1, at(2, 59), at(4), "cut\tshort")],
    [
        COPY_OF_TEXT,
        FIRST,
        (4, 2, at(2), at(2, 1), "eat\tdog/N/nsubj/2 eat/V/ROOT/0\t4"),
    ],
]


def run_batches_with_restarts(tmp_path: Path, job_class, batches, *job_args):
    """Restart the job for each batch. The last batch fails once after writing and is retried."""
    input_dir = tmp_path / "arrivals"
    for batch_no, rows in enumerate(batches, 1):
        write_table(input_dir / f"{batch_no}.parquet", job_class.input_table, rows)
        if batch_no == len(batches):
            with pytest.raises(StreamingQueryException, match="made to fail"):
                inject_failure_after_write(job_class(*job_args)).catch_up(
                    str(input_dir)
                )
        job = job_class(*job_args)
        job.catch_up(str(input_dir))
    return job


def inject_failure_after_write(job):
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("made to fail")

    job.process = process_and_fail
    return job


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_class, batches, *extra_args: run_batches_with_restarts(
        tmp_path, job_class, batches, spark, str(tmp_path / "out"), *extra_args
    )


def test_ingests_each_message_exactly_once(run):
    expected = [
        (1, "valid", "eat", ["dog-nsubj", "eat-ROOT", "dog-dobj"], 3),
        (2, "valid", "eat", ["dog-nsubj", "eat-ROOT", "dog-dobj"], 3),
        (3, "columns", None, None, None),
        (4, "valid", "eat", ["dog-nsubj", "eat-ROOT"], 4),
    ]
    assert_rows_equal(run(feed.LineIngest, INPUT_BATCHES).result(), expected)


def test_pair_counts_accumulate_across_batches(run):
    expected = [("eat", "dog-nsubj", 10, at(9)), ("eat", "dog-dobj", 6, at(9))]
    assert_rows_equal(run(feed.PairCounter, INPUT_BATCHES).result(), expected)


def test_late_line_updates_hourly_volume(run):
    expected = [(at(2), 3, 1, 1, 7), (at(9), 1, 0, 0, 3)]
    assert_rows_equal(run(feed.VolumeMonitor, INPUT_BATCHES).result(), expected)


def test_new_lexeme_uses_earliest_message_timestamp(spark, run):
    job = run(
        feed.NewLexemeDetector, INPUT_BATCHES, table(spark, "lexeme string", [("eat",)])
    )
    assert_rows_equal(job.result(), [("dog", at(2, 1), 3, 16)])


def test_answers_each_request_exactly_once(spark, run, tmp_path):
    schema = "lexeme string, feature string, freq double, prob double, pmi double, ttest double"
    associations_df = table(
        spark, schema, [("dog", "f", *[3.0] * 4), ("cat", "f", *[1.0] * 4)]
    )
    repeated_request = (1, at(1), "dogs", "cat")
    batches = [
        [repeated_request, (2, at(1), None, "cats")],
        [
            repeated_request,
            (3, at(0), "dog", "cats"),
            (4, at(1), "Dog", ""),
            (5, at(1), "yak", "cat"),
        ],
    ]
    index = VectorIndex.write(associations_df, str(tmp_path / "index"))
    responses_df = run(serving.PairRequestHandler, batches, index).result()
    expected = [
        (1, "dog", "cat", "ok", 2.0, 1.0),
        (2, None, "cat", "invalid", None, None),
        (3, "dog", "cat", "ok", 2.0, 1.0),
        (4, "Dog", "", "unknown", None, None),
        (5, "yak", "cat", "ok", 1.0, math.nan),
    ]
    assert_rows_equal(
        responses_df.select(*responses_df.columns[:4], "freq_manhattan", "pmi_cosine"),
        expected,
    )


def test_late_prediction_updates_daily_metrics(run):
    def make_prediction(prediction_id, related, p_true, day):
        return (prediction_id, "m", 0, "a", "b", related, p_true, at(0, 30, day))

    batches = [
        [
            make_prediction(1, True, 0.9, 10),
            make_prediction(2, False, 0.5, 11),
            make_prediction(3, None, 0.9, 12),
        ],
        [make_prediction(4, True, 0.2, 10), make_prediction(5, True, math.nan, 10)],
    ]
    expected = [
        ("m", date(2024, 3, 10), 0, 0, 1, 1, 50.0, 1.0, 0.5, 2 / 3),
        ("m", date(2024, 3, 11), 1, 0, 0, 0, 100.0, math.nan, math.nan, math.nan),
    ]
    assert_rows_equal(run(serving.ModelMonitor, batches).result(), expected)


def test_running_query_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    write_table(input_dir / "1.parquet", "arc_feed", INPUT_BATCHES[0])
    job = feed.VolumeMonitor(spark, str(tmp_path / "out"))
    query = job.start(str(input_dir), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().count() == 1
        write_table(tmp_path / "2.parquet", "arc_feed", INPUT_BATCHES[1])
        (tmp_path / "2.parquet").rename(input_dir / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 2


def test_cli_stream_command(spark, tmp_path):
    write_table(tmp_path / "arrivals" / "1.parquet", "arc_feed", INPUT_BATCHES[0])
    path_args = [
        "--arrivals",
        str(tmp_path / "arrivals"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["stream", "answers", *path_args]) == 1
    assert main(["stream", "ingest", *path_args]) == 0
    assert feed.LineIngest(spark, str(tmp_path / "out")).result().count() == 2
