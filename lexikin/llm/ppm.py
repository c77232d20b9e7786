"""Prediction by partial matching (PPM): a pretrained byte-level language model.

A byte is coded in the longest context seen in training. If it never followed that context, the
model codes an escape and backs off to the next shorter context, excluding the symbols that the
longer one ruled out (Cleary and Witten, 1984). Below the empty context, the remaining bytes are
uniformly distributed.

Any symbol that follows a context also follows its suffix, so the symbols excluded on backoff are
exactly those seen in the context. Excluding them rescales the remaining probabilities by a single
factor, which is folded into the context's escape probability. A byte's log probability is then that
of its longest matching trie edge plus the log escape probabilities of all longer contexts, and both
are looked up with joins.

The trie is materialized as two tables. A byte string is encoded as a big-endian integer with a
leading 1, so an edge's context is ``edge >> 8`` and the root is 1.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.llm.scoring import KeyExtractor, LanguageModel, Learner
from lexikin.llm.sharing import materialize_and_cleanup
from lexikin.llm.texts import text_bytes
from lexikin.sources.scratch import release

DEFAULT_ORDER = 5
MAX_ORDER = 6
N_SYMBOLS = 256

# This byte never occurs in UTF-8. It terminates each text and pads the contexts at its start.
BOUNDARY_BYTE = b"\xff"

# For each method: the discount on a symbol's count, and the SQL expression for the escape weight.
ESCAPE_METHODS = {
    "A": (0.0, "1D"),
    "C": (0.0, "double(count(*))"),
    "D": (0.5, "count(*) / 2"),
}

_UNIFORM_LOG_PROB = -math.log10(N_SYMBOLS)


def ppm_learner(
    order: int = DEFAULT_ORDER, escape: str = "D", normalise: bool = True
) -> Learner:
    """Return a learner that builds a trie of all training contexts of up to ``order`` bytes.

    With ``normalise``, ASCII letters are lowercased and whitespace is trimmed and collapsed to
    single spaces. Duplicate texts are each counted; a null or empty text contributes only the
    end-of-text symbol. Without training data, every symbol costs 8 bits.
    """
    if not 0 <= order <= MAX_ORDER or escape not in ESCAPE_METHODS:
        raise ValueError(
            f"The order is 0 to {MAX_ORDER}, and the escape in {[*ESCAPE_METHODS]}"
        )
    keys_of = partial(_extract_max_order_edges, order=order, normalise=normalise)
    return Learner(keys_of, partial(_fit, keys_of, order, escape))


def _fit(
    keys_of: KeyExtractor, order: int, escape: str, counts: DataFrame
) -> LanguageModel:
    discount, escape_weight = ESCAPE_METHODS[escape]
    edge_counts = materialize_and_cleanup(
        counts.select("count", _explode_suffixes(order))
        .groupBy("edge", "shorter")
        .agg(F.sum("count").alias("count"))
    )
    edge_weights = edge_counts.selectExpr(
        "edge",
        "shorter",
        "shiftright(edge, 8) AS context",
        f"count - {discount}D AS weight",
    )
    suffix_weights = edge_weights.selectExpr(
        "edge AS shorter", "weight AS weight_in_suffix"
    )
    nodes = materialize_and_cleanup(
        edge_weights.join(suffix_weights, "shorter", "left")
        .groupBy("context", F.shiftright("shorter", 8).alias("suffix"))
        .agg(
            F.expr(f"{escape_weight} AS escape"),
            F.expr(f"sum(weight) + {escape_weight} AS total"),
            F.expr("sum(ifnull(weight_in_suffix, 1)) AS excluded"),
        )
    )
    edges = materialize_and_cleanup(
        edge_weights.join(nodes, "context").selectExpr(
            "edge", "log10(weight / total) AS log10_p"
        )
    )
    escapes = materialize_and_cleanup(
        nodes.join(
            nodes.selectExpr("context AS suffix", "total AS whole"), "suffix", "left"
        )
        .fillna({"whole": N_SYMBOLS})
        .selectExpr(
            "context",
            "log10(escape / total * try_divide(whole, whole - excluded)) AS log10_escape",
        )
    )
    n_symbols = edge_counts.filter("shorter = 1").agg(F.sum("count")).first()[0] or 0
    release(edge_counts, nodes)
    return LanguageModel(
        keys_of,
        partial(_compute_log_probs, edges, escapes, order),
        _UNIFORM_LOG_PROB,
        n_symbols,
    )


def _extract_max_order_edges(
    texts: pa.Array, order: int, normalise: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each byte and end-of-text marker, with its ``order`` preceding bytes, as an edge.

    Returns the edges and the number of edges per text.
    """
    if normalise:
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        texts = pc.binary_join(words, pa.scalar(" ", texts.type))
    padded = pc.binary_join_element_wise(
        BOUNDARY_BYTE * order, texts.cast(pa.binary()), BOUNDARY_BYTE, b""
    )
    data, offsets = text_bytes(padded)
    windows = np.ndarray(len(data), ">u8", np.pad(data, (0, 7)), strides=(1,)).astype(
        np.uint64
    )
    is_within_text = np.ones(len(data), bool)
    is_within_text[offsets[1:, None] - np.arange(1, order + 1)] = False
    edges = windows[is_within_text]
    edges >>= 8 * (7 - order)
    edges |= 1 << 8 * (order + 1)
    return edges.view(np.int64), np.diff(offsets) - order


def _explode_suffixes(order: int) -> Column:
    """Explode ``key`` into its suffixes: each ``edge``, and ``shorter`` without its first byte."""
    suffix_exprs = [
        f"key % {256**length}L + {256**length}L" for length in range(order + 2)
    ]
    pairs = ", ".join(
        f"{edge}, {shorter}" for shorter, edge in zip(suffix_exprs, suffix_exprs[1:])
    )
    return F.expr(f"stack({order + 1}, {pairs}) AS (edge, shorter)")


def _compute_log_probs(
    edges: DataFrame, escapes: DataFrame, order: int, keys: DataFrame
) -> DataFrame:
    joined = materialize_and_cleanup(
        keys.join(edges.withColumnRenamed("edge", "key"), "key", "left")
    )
    backoff_log_probs = (
        joined.filter("log10_p IS NULL")
        .select(*keys.columns, _explode_suffixes(order))
        .withColumn("context", F.shiftright("edge", 8))
        .join(edges, "edge", "left")
        .join(escapes, "context", "left")
        .groupBy(*keys.columns)
        .agg(
            F.expr(
                f"ifnull(max_by(log10_p, edge) FILTER (WHERE log10_p IS NOT NULL), {_UNIFORM_LOG_PROB}D)"
                " + ifnull(sum(log10_escape) FILTER (WHERE log10_p IS NULL), 0) AS log10_p"
            )
        )
    )
    log_probs = materialize_and_cleanup(
        joined.filter("log10_p IS NOT NULL").unionByName(backoff_log_probs)
    )
    release(joined)
    return log_probs
