"""Test data builders and reference implementations for the training-data operators."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size digest score length group lot class text_id document weight rank norm".split()
)

# Synthetic edge cases: null, empty, whitespace-only, control characters and rare scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS\n",
    "no break here \x1c \x85",
    "ÉCOLE école İstanbul ΟΔΟΣ ǅ",
    "\x00 𓀀😀 中文没有空格 ▁",
    "<s> a</s><|endoftext|>b <|ENDOFTEXT|> it's 'll 3.14",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows. The source defaults to "web"."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string, source string", padded_rows)
    )


def embeddings(
    spark: SparkSession, rows: Sequence[Sequence], element_type=pa.float32()
) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding)`` rows."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(element_type))
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 500) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())


def shingles(text: str | None, width: int) -> frozenset:
    """Return the set of word shingles in a text."""
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_jaccard_pairs(
    sets: Sequence[frozenset], threshold_percent: int
) -> list[tuple[int, int, float]]:
    """Compare all pairs of sets and return ``(i, j, jaccard)`` for those meeting the threshold."""
    return [
        (i, j, overlap / (len(a) + len(b) - overlap))
        for j, b in enumerate(sets)
        for i, a in enumerate(sets[:j])
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]


def reference_component_ids(ids: Sequence[int], edges: Sequence[tuple]) -> list[int]:
    """Return the smallest ID in each node's connected component."""
    labels = list(ids)
    while unconverged_edges := [(i, j) for i, j, _ in edges if labels[i] != labels[j]]:
        for i, j in unconverged_edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels
