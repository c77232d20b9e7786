"""Test that the operators run on workers that cannot import the package."""

import os
import subprocess
import sys
from pathlib import Path

import lexikin

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from lexikin.llm import queries
from lexikin.session import get_session, run_concurrently

spark = get_session(settings={"spark.master": "local[4]", "spark.sql.shuffle.partitions": "2"})
names = '''token_counts language_model_scores approximate_neighbours near_duplicate_classes
    packed_pieces quality_scores top_inner_products whitened_embeddings phrase_collocations
'''.split()
rows = run_concurrently(spark, lambda n: getattr(queries, n)(spark, sys.argv[2]).collect(), names)
assert all(rows)
"""


def test_queries_run_without_package_installed_on_workers(small_dir, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        Path(lexikin.__file__).parents[1],
        small_dir,
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=900)
