"""Tests for reading and writing corpus files, vector files, versioned tables and scratch tables."""

import glob
import math
import random
import struct
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexikin.operators.similarity import SIMILARITY_COLUMNS
from lexikin.plans.input_check import check_input_lists
from lexikin.queries.similarity import pair_vector_text
from lexikin.sources import corpus, scratch, vector_files, versioned
from lexikin.sources.files import HadoopFiles
from tests.support import assert_rows_equal, temporary_conf, table

SIMILARITY_SCHEMA = ", ".join(f"{name} double" for name in SIMILARITY_COLUMNS)
EDGE_CASE_DOUBLES = [
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    5e-324,
    1.7976931348623157e308,
    1e7,
    1e-3,
]


def random_doubles(seed: int) -> list[float]:
    return [
        *EDGE_CASE_DOUBLES,
        *struct.unpack("16d", random.Random(seed).randbytes(128)),
    ]


def test_sequence_and_text_files_are_read_as_one_corpus(spark, tmp_path):
    records = [(1, "first é"), (2**40, "second"), (3, None)]
    sequence_path = str(tmp_path / "seq [1]")
    text_path = tmp_path / "plain {a}.txt"
    corpus.write_sequence_files(
        table(spark, "line_id bigint, line string", records), sequence_path
    )
    text_path.write_text("SEQUEL\tis a word\nfirst é\n")
    (tmp_path / "empty").touch()

    paths = corpus.split_path_list(
        f"{sequence_path},,{text_path},{sequence_path},{tmp_path / 'empty'}"
    )
    rows = corpus.read_corpus(spark, paths).collect()
    expected = ["", "SEQUEL\tis a word", "first é", "first é", "second"]
    assert sorted(row.line for row in rows) == expected
    assert {row.line_id for row in rows if sequence_path in row.file} == {1, 2**40, 3}
    header = HadoopFiles(spark).leading_bytes(
        HadoopFiles(spark).data_files(sequence_path)[0], 80
    )
    assert b"LongWritable" in header and b"Text" in header

    stats_df = corpus.compute_path_stats(
        spark, {"sequence": sequence_path, "text": str(text_path)}
    )
    assert_rows_equal(stats_df, [("sequence", 3, 14), ("text", 2, 24)])


@pytest.fixture(scope="module")
def nested(spark, tmp_path_factory) -> Path:
    """Create text and sequence files at three depths. Each has 300 lines; line 251 is malformed."""
    root = tmp_path_factory.mktemp("nested + 100%")
    for name in [
        "a",
        "b.seq",
        "more/1/c.seq",
        "more/1/d",
        "more/12/e",
        "more/_f/1/g",
        "more/.h",
    ]:
        lines = [
            (n, name if n == 251 else f"{name}\tw/N/ROOT/0\t{n}") for n in range(1, 301)
        ]
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).with_name("_SUCCESS").write_text("not a line\n")
        if name.endswith(".seq"):
            parts_dir = tmp_path_factory.mktemp("sequence") / "parts"
            records_df = table(spark, "line_id bigint, line string", lines).coalesce(1)
            corpus.write_sequence_files(records_df, str(parts_dir))
            (root / name).write_bytes((parts_dir / "part-00000").read_bytes())
        else:
            (root / name).write_text("".join(f"{line}\n" for _, line in lines))
    return root


@pytest.mark.parametrize(
    "paths, names",
    [
        (["."], ["a", "b.seq", "more/1/c.seq", "more/1/d", "more/12/e"]),
        (["more"], ["more/1/c.seq", "more/1/d", "more/12/e"]),
        (["more/1", "more/*/d"], ["more/1/c.seq", "more/1/d"]),
        (["*.seq", "*/1?", "[!b-z]"], ["a", "b.seq", "more/12/e"]),
    ],
)
def test_reads_directories_and_globs_recursively_without_duplicates(
    spark, nested, paths, names
):
    lines_df = corpus.read_corpus(spark, [f"{nested}/{path}" for path in paths])
    line_counts_df = lines_df.groupBy(
        "file", F.substring_index("line", "\t", 1)
    ).count()
    assert_rows_equal(
        line_counts_df, [(f"file:{nested}/{name}", name, 300) for name in names]
    )


def test_path_matching_no_files_raises_paths_not_found(spark, nested, tmp_path):
    for path in (f"{nested}/A*", f"{nested}/more/*/1", f"{nested}/a/*", str(tmp_path)):
        with pytest.raises(corpus.PathsNotFoundError) as exc_info:
            corpus.read_corpus(spark, [f"{nested}/a", path])
        assert exc_info.value.paths == [path]
    with pytest.raises(corpus.PathsNotFoundError):
        corpus.read_corpus(spark, [f"{nested}/*"], patterns=False)


def test_line_numbers_are_correct_across_input_splits(spark, nested):
    with temporary_conf(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        lines_df = corpus.read_corpus(spark, [str(nested)])
        malformed_df = corpus.with_line_numbers(
            lines_df.filter("line NOT LIKE '%ROOT%'"), lines_df
        )
        assert [row.line_no for row in malformed_df.collect()] == [251] * 5
        expected = [
            ("more/1", "more/1/c.seq", "sequence", 300, 299, 251),
            ("more/1", "more/1/d", "text", 300, 299, 251),
            ("a,z*,y*", "z*", None, None, None, None),
        ]
        assert_rows_equal(
            check_input_lists(spark, ["more/1", "a,z*,y*"], str(nested)), expected
        )


def test_reads_special_file_names_without_opening_files_on_driver(
    spark, nested, tmp_path, monkeypatch
):
    names = ["a,b", "c{", "d}e,f", "g[1]*", *(f"wide/{n}/part" for n in range(40))]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            (nested / ("a" if "/" in name else "b.seq")).read_bytes()
        )
    monkeypatch.setattr(
        HadoopFiles, "leading_bytes", lambda *_: pytest.fail("opened by the driver")
    )
    counts_df = (
        corpus.read_corpus(spark, [str(tmp_path)])
        .groupBy("file")
        .agg(F.count("line_id"))
    )
    assert_rows_equal(
        counts_df,
        [(f"file:{tmp_path}/{name}", 0 if "/" in name else 300) for name in names],
    )


def test_reads_from_hadoop_only_filesystem(spark, nested):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", nested.as_uri()
    )
    input_dir = "viewfs://far/in/more/1"
    files = corpus.find_files(spark, [input_dir])
    formats = {name: file.format for name, file in files.items()}
    assert formats == {f"{input_dir}/c.seq": "sequence", f"{input_dir}/d": "text"}
    assert corpus.read_files(spark, files).count() == 600
    assert corpus.find_files(spark, ["viewfs://far/in/m*/1/[c-d]*"]) == files


def test_glob_expansion_on_executors_matches_shell_semantics(
    spark, tmp_path, monkeypatch
):
    for n in range(70):
        for name in ("part-1", "part-2,é", "Part-3", "_part", "deeper/part-4"):
            (file := tmp_path / f"day {n}" / name).parent.mkdir(
                parents=True, exist_ok=True
            )
            file.write_text("line\n")
    patterns = [
        "*/part-*",
        "day ?/*/part-[!1-3]",
        "day [1-3]7/?art-?",
        "*/none",
        "none/*/*",
    ]
    monkeypatch.setattr(
        HadoopFiles, "_listed", lambda *_: pytest.fail("listed by the driver")
    )
    actual = HadoopFiles(spark).listings(
        [f"{tmp_path}/{pattern}" for pattern in patterns], patterns=True
    )
    expected = [sorted(glob.glob(pattern, root_dir=tmp_path)) for pattern in patterns]
    assert actual == [
        [f"file:{tmp_path}/{name}" for name in names] for names in expected
    ]
    assert list(map(len, actual)) == [140, 10, 6, 0, 0]


def test_error_lists_all_missing_corpus_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="gone.*lost"):
        corpus.read_corpus(
            spark, [str(tmp_path / "gone"), str(tmp_path), str(tmp_path / "lost")]
        )


def test_vector_file_round_trip_preserves_precision(spark, tmp_path):
    valid_rows = [(f"<é {n}>", '"]', *random_doubles(n)) for n in range(200)]
    invalid_rows = [
        (*pair, *random_doubles(0)) for pair in [("", "a"), ("a", "b,c"), ("a\tb", "c")]
    ]
    similarities_df = table(
        spark, f"l1 string, l2 string, {SIMILARITY_SCHEMA}", valid_rows + invalid_rows
    )
    vector_dir = str(tmp_path / "vectors")
    vector_files.write_vector_folder(similarities_df, vector_dir)
    Path(vector_dir, "stray").write_text("\n<cut,short>\t[1.0, \n")

    lines_df = vector_files.read_vector_folder(spark, vector_dir)
    loaded_df = vector_files.load_vectors(
        lines_df, str(tmp_path / "quarantine")
    ).orderBy("vector_id")
    assert [repr(tuple(row[1:])) for row in loaded_df.collect()] == list(
        map(repr, sorted(valid_rows))
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).first().file_name == "stray"


def open_sum_table(spark, table_dir) -> versioned.VersionedTable:
    return versioned.VersionedTable(
        spark, str(table_dir), lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "PARTS_PER_MERGE", 2)
    for batch_id in range(5):
        updates_df = table(
            spark, "key string, n bigint", [("all", 1), (f"own {batch_id}", 1)]
        )
        assert open_sum_table(spark, tmp_path).upsert(updates_df, "feed", batch_id)
        assert not open_sum_table(spark, tmp_path).upsert(updates_df, "feed", batch_id)
    result_df = open_sum_table(spark, tmp_path).read()
    assert_rows_equal(
        result_df, [("all", 5), *[(f"own {batch_id}", 1) for batch_id in range(5)]]
    )
    assert len({Path(name).parent for name in result_df.inputFiles()}) == 2
    assert len(open_sum_table(spark, tmp_path).superseded_folders()) == 3


def test_small_upserts_do_not_rewrite_a_large_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "PARTS_PER_MERGE", 3)
    monkeypatch.setattr(versioned, "SMALL_PART_BYTES", 10_000)
    sum_table = open_sum_table(spark, tmp_path)
    sum_table.upsert(spark.range(9000).selectExpr("md5(string(id)) AS key", "1L AS n"))
    base_files = set(sum_table.read().inputFiles())
    for _ in range(3):
        sum_table.upsert(table(spark, "key string, n bigint", [("a", 1)]))
    assert (
        base_files < set(sum_table.read().inputFiles())
        and sum_table.superseded_folders()
    )
    assert sum_table.read().agg(F.sum("n")).first()[0] == 9003


def test_failed_upsert_preserves_state_and_can_be_retried(spark, tmp_path):
    sum_table = open_sum_table(spark, tmp_path)
    updates_df = table(spark, "key string, n bigint", [("a", 1)])
    sum_table.upsert(updates_df, "first")
    snapshot_df = sum_table.read()
    with pytest.raises(PySparkException):
        sum_table.upsert(
            updates_df.selectExpr("key", "bigint(raise_error('on purpose')) AS n"),
            "second",
        )
    assert_rows_equal(open_sum_table(spark, tmp_path).read(), [("a", 1)])
    assert sum_table.upsert(updates_df, "second")
    assert_rows_equal(sum_table.read(), [("a", 2)])
    assert_rows_equal(snapshot_df, [("a", 1)])


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = open_sum_table(spark, tmp_path)
    second_writer = open_sum_table(spark, tmp_path)
    updates_df = table(spark, "key string, n bigint", [("a", 1)])
    first_writer.upsert(updates_df)
    with pytest.raises(FileExistsError):
        second_writer.upsert(updates_df)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up_per_scope(
    spark, tmp_path
):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None) or ""
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(3)).inputFiles()[0]
        assert HadoopFiles(spark).exists(scoped_file)
    assert not HadoopFiles(spark).exists(scoped_file)
    assert outer_df.count() == 3 and checkpoint_dir in outer_df.inputFiles()[0]


def test_only_scratch_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = scratch.materialize(source_df)
    scratch_file = scratch_df.inputFiles()[0]
    scratch.release(source_df, scratch_df, scratch_df)
    assert source_df.count() == 3 and not HadoopFiles(spark).exists(scratch_file)
