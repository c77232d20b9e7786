"""Chat formatting that deduplicates cumulative snapshots, using only native Spark expressions.

A service that logs the full history on every request produces many conversations that are prefixes
of others. A rolling hash is computed for every prefix of every conversation. A conversation whose
final hash matches a proper prefix of another is such a snapshot, and an anti-join removes it. Only
hashes are shuffled up to that point; texts are collected only for the remaining conversations.

Rolling hashes are computed per segment: the messages of a conversation within one range partition
(the ``stretch`` column). This spreads a very large conversation across tasks regardless of its turn
numbers, and does not affect the result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexikin.llm.texts import text_column
from lexikin.sources.scratch import materialize, release

UNKNOWN_ROLE = "unknown"

_SEGMENT_KEYS = ["conv_id", "stretch"]
_MESSAGE_KEYS = ["conv_id", "turn", "role", "digest"]
_HASH_COLUMNS = ["hash_1", "hash_2"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of one turn: ``header`` with the role substituted for ``%s``, the text, ``footer``."""

    header: str = "<|im_start|>%s\n"
    footer: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int | None = None,
) -> DataFrame:
    """Render the ``maximal_conversations`` from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Returns one row per conversation with ``conv_id``, ``n_turns``, ``n_copies``, the rendered
    ``text`` and ``trained_spans``. The spans are 0-based, end-exclusive character offsets covering
    the text and footer of each turn with a trained role. Each row must fit in a task's memory. If
    ``max_turns`` is set, longer conversations are split across rows, numbered from 0 in ``part``.
    """
    messages = _normalize_messages(turns)
    prefixes = _compute_prefix_hashes(messages)
    maximal = _find_maximal_conversations(prefixes)
    if max_turns and not maximal.filter(F.col("n_turns") > max_turns).isEmpty():
        positions = materialize(
            prefixes.select(*_MESSAGE_KEYS, "position").join(maximal, "conv_id")
        )
        conversations = _collect_messages(
            messages.join(positions, _MESSAGE_KEYS), f"(position - 1) div {max_turns}"
        )
    else:
        conversations = _collect_messages(messages.join(maximal, "conv_id"), part="0L")
    rendered = F.transform(
        "messages",
        lambda message: F.struct(
            F.format_string(template.header, message.role).alias("header"),
            F.concat(message.text, F.lit(template.footer)).alias("body"),
            message.role.isin(*template.trained_roles).alias("is_trained"),
        ),
    )
    return conversations.withColumn("rendered", rendered).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        F.expr("array_join(transform(rendered, r -> r.header || r.body), '') AS text"),
        _compute_training_spans(F.col("rendered")).alias("trained_spans"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the conversations that are not a proper prefix of another conversation.

    The output columns are ``conv_id``, ``n_turns`` and ``n_copies``. Conversations are compared by
    their roles and texts in ``turn`` order; the turn numbers themselves are ignored. Among
    identical conversations, the smallest id is kept. Duplicate rows count once. Distinct messages
    that share a turn number are all kept, ordered by role and then by the SHA-256 of the text. A
    null turn defaults to -1, a null role to "unknown", and a null text to the empty string. Rows
    with a null ``conv_id`` are dropped.
    """
    return _find_maximal_conversations(
        _compute_prefix_hashes(_normalize_messages(turns))
    )


def _collect_messages(messages: DataFrame, part: str) -> DataFrame:
    grouped = messages.groupBy(
        "conv_id", F.expr(part).alias("part"), "n_turns", "n_copies"
    )
    return grouped.agg(
        F.expr("array_sort(collect_set(struct(turn, role, digest, text))) AS messages")
    )


def _normalize_messages(turns: DataFrame) -> DataFrame:
    return (
        turns.filter("conv_id IS NOT NULL")
        .select(
            "conv_id",
            F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
            F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
            text_column().alias("text"),
        )
        .selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Compute and materialize the ``maximal_conversations`` from their prefix hashes."""
    last_prefix = F.max(F.struct("position", *_HASH_COLUMNS)).alias("last")
    distinct_conversations = (
        prefixes.groupBy("conv_id")
        .agg(last_prefix)
        .groupBy("last.position", *[f"last.{name}" for name in _HASH_COLUMNS])
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter("position > 1").selectExpr(
        "position - 1 AS position",
        *[f"{name} ^ own_{name} AS {name}" for name in _HASH_COLUMNS],
    )
    maximal = distinct_conversations.join(
        proper_prefixes.distinct(), ["position", *_HASH_COLUMNS], "left_anti"
    )
    return materialize(maximal.selectExpr("conv_id", "position AS n_turns", "n_copies"))


def _compute_prefix_hashes(messages: DataFrame) -> DataFrame:
    """Compute each turn's 1-based ``position`` and two hashes of the prefix ending at that turn.

    A prefix hash is the XOR of the per-turn hashes, each of which includes the turn's position.
    """
    range_partitioned = (
        messages.drop("text").distinct().repartitionByRange(*_MESSAGE_KEYS)
    )
    segments = materialize(
        range_partitioned.withColumn("stretch", F.spark_partition_id())
    )
    numbered = _add_running_totals(
        segments, {"position": F.lit(1)}, F.sum, lambda a, b: a + b
    )
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "role", "digest")
        for name in _HASH_COLUMNS
    }
    hashed = numbered.withColumns(
        {f"own_{name}": value for name, value in turn_hashes.items()}
    )
    terms = {name: F.col(f"own_{name}") for name in _HASH_COLUMNS}
    prefix_hashes = materialize(
        _add_running_totals(hashed, terms, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    )
    release(segments)
    return prefix_hashes


def _add_running_totals(
    messages: DataFrame,
    terms: dict[str, Column],
    agg_func: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add per-conversation running totals, offsetting each segment by the preceding segments."""
    conversation_window = Window.partitionBy("conv_id").orderBy("stretch")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_offsets = (
        messages.groupBy(*_SEGMENT_KEYS)
        .agg(*[agg_func(term).alias(name) for name, term in terms.items()])
        .withColumns(
            {
                name: F.ifnull(agg_func(F.col(name)).over(preceding_window), F.lit(0))
                for name in terms
            }
        )
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy(
        "turn", "role", "digest"
    )
    return messages.join(segment_offsets, _SEGMENT_KEYS).withColumns(
        {
            name: combine(F.col(name), agg_func(term).over(segment_window))
            for name, term in terms.items()
        }
    )


def _compute_training_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.header)
        end = start + F.length(turn.body)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(turn.is_trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial_value = F.expr("struct(0, array())").cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(rendered, initial_value, accumulate_spans).spans
