"""End-to-end tests for both pipelines through the library API and the CLI."""

import json
import logging
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from lexikin.operators.arcs import FatalLineError
from lexikin.plans import stages
from lexikin.queries.corpus import corpus_file_check
from lexikin.sources.corpus import find_files
from tests.awkward import generate_edge_case_tables
from tests.support import table


def write_inputs(folder: Path) -> SimpleNamespace:
    """Write the edge-case corpus to two text files and its gold standard to a third."""
    tables = generate_edge_case_tables()
    lines = [row[2] for row in tables["arc_lines"]]
    gold_lines = [row[1] for row in sorted(tables["gold_lines"])]
    for name, file_lines in {
        "one": lines[:300],
        "two": lines[300:],
        "gold": gold_lines,
    }.items():
        (folder / name).write_text("".join(f"{line or ''}\n" for line in file_lines))
    file1, file2, gold_file, output = (
        str(folder / name) for name in ("one", "two", "gold", "out")
    )
    return SimpleNamespace(
        one=file1, two=file2, corpus=f"{file1},{file2}", gold=gold_file, output=output
    )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_strict_file_check_reports_first_fatal_line(spark, awkward_dir):
    first_fatal_id = (
        corpus_file_check(spark, awkward_dir)
        .selectExpr("min(first_fatal_line_id)")
        .first()[0]
    )
    with pytest.raises(FatalLineError, match=f"'line_id': {first_fatal_id},"):
        corpus_file_check(spark, awkward_dir, strict=True)
