"""Licence detection using the Dice coefficient over word bigrams, in native Spark expressions only.

A passage with bigram set A matches a template with bigram set T if 2 * overlap / (|A| + |T|)
reaches a threshold t, where overlap is the size of their intersection. This bounds |A| between
t / (2 - t) and (2 - t) / t times |T|, and the lower bound also applies to the overlap. Each whole
text is first prefiltered on that bound, which leaves most texts with no candidate template. Only
the remaining texts are split into passages, and each passage is compared only with candidates of a
compatible size. Neither filter causes false negatives, and no shuffle is needed.

A licence may also span paragraphs or sit inside a sentence, so a sliding *window* search finds each
candidate's best run of consecutive words at any offset. A window with fewer bigrams than the
template must end at a line or sentence boundary. Otherwise it could stop just before the words that
name a different licence, and every SPDX tag would match the MIT tag.

For long texts, only the *region* that can contain a match is split and scanned. A match identifies
the licence wording; ``licence_names`` then resolves the exact version and variant.
"""

import json
from collections.abc import Callable, Sequence
from configparser import ConfigParser, ExtendedInterpolation
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions.columns import evaluate_once
from lexikin.llm.licence_names import (
    MARKERS_SCHEMA,
    LOOKAHEAD_CHARS,
    marks,
    resolve_licence_name,
    drop_superseded_matches,
    assign_families,
)
from lexikin.llm.texts import select_id_and_text

MIN_DICE = 0.8

# Paragraph, line and sentence delimiters. A line with only comment characters ends a paragraph.
PASSAGE_DELIMITERS = [r"\n[^\p{L}\p{N}\n]*\n", r"[\r\n]+", r"[.!?]\s+"]

# Creative Commons licence versions, with the wording that differs between their notices.
CREATIVE_COMMONS_VERSIONS = [
    {"version": "2.0", "scope": "Generic", "no_derivatives": "NoDerivs"},
    {"version": "2.5", "scope": "Generic", "no_derivatives": "NoDerivs"},
    {"version": "3.0", "scope": "Unported", "no_derivatives": "NoDerivs"},
    {"version": "4.0", "scope": "International", "no_derivatives": "NoDerivatives"},
]

BLOCK_WORDS = 512

_TEMPLATES_SCHEMA = (
    "array<struct<licence: string, bigrams: array<string>,"
    f" marks: {MARKERS_SCHEMA}, family: string, versions: array<string>>>"
)
_WORD_PATTERN = "[A-Za-z0-9]++[^A-Za-z0-9]*+"
_WINDOWS_SCHEMA = "array<struct<first: int, size: int, shared: int>>"
_BEST_WINDOW_SCHEMA = "struct<minus_dice: double, length: int, first: int>"
_EPSILON = 1e-9


def load_default_templates() -> list[tuple[str, str]]:
    """Load the bundled templates as (licence name, text) pairs."""
    parser = ConfigParser(interpolation=ExtendedInterpolation())
    parser.read_string(
        files(__package__).joinpath("licence_templates.ini").read_text("utf-8")
    )
    templates = [
        (licence.format(**cc_version), text.format(**cc_version))
        for licence in parser.sections()
        for cc_version in CREATIVE_COMMONS_VERSIONS
        for text in [f"SPDX-License-Identifier: {licence}", *parser[licence].values()]
    ]
    return list(dict.fromkeys(templates))


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Match each full text, and its paragraphs, lines, sentences and windows, against templates.

    Words are lowercased runs of ASCII letters and digits, with "licence" normalized to "license".
    Every input row, including duplicates and null ids, yields one row: ``doc_id``, the best
    ``licence``, its ``dice`` score, the matching ``passage``, and ``licences``, the names of all
    detected licences, best first. A missing or unrecognized version is reported as "unknown", as in
    "GPL-unknown". Ties are broken by larger template (one licence may contain another), then name
    in ascending order, then delimited passage over window, then shorter passage. A text with no
    match, including a null or empty one, gets an empty list and nulls. Each task needs memory for
    about 30 times the longest text.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    prepared_templates = _prepare_templates(
        documents.sparkSession,
        load_default_templates() if templates is None else templates,
    )
    vocabulary = sorted(
        {bigram for template in prepared_templates for bigram in template["bigrams"]}
    )
    in_vocabulary = f"bigram -> bigram IN ({', '.join(map(repr, ['', *vocabulary]))})"
    min_ratio = min_dice / (2 - min_dice) - _EPSILON

    def is_candidate(template: Column) -> Column:
        min_overlap = F.size(template.bigrams) * min_ratio
        shared_bigrams = F.array_intersect("hits", template.bigrams)
        return (F.size("hits") >= min_overlap) & (F.size(shared_bigrams) >= min_overlap)

    hits = F.expr(f"array_distinct(filter(bigrams, {in_vocabulary}))")
    candidates = F.filter(
        F.from_json(F.lit(json.dumps(prepared_templates)), _TEMPLATES_SCHEMA),
        is_candidate,
    )
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    matches = F.concat(
        F.flatten(
            F.transform(_extract_passages(), lambda p: _matches(p, min_ratio, min_dice))
        ),
        F.flatten(
            F.transform(
                "candidates", lambda t: _find_window_matches(t, min_ratio, min_dice)
            )
        ),
    )
    return (
        select_id_and_text(documents)
        .withColumn("bigrams", _extract_bigrams(F.col("text")))
        .select("doc_id", "text", evaluate_once(hits).alias("hits"))
        .withColumn("candidates", evaluate_once(candidates))
        .withColumn(
            "region",
            evaluate_once(
                F.when(F.size("candidates") > 0, _trim_to_candidate_region(min_ratio))
            ),
        )
        .selectExpr("doc_id", "region AS text", "candidates")
        .withColumn("words", evaluate_once(F.when(F.size("candidates") > 0, words)))
        .withColumn(
            "steps", evaluate_once(F.when(F.size("candidates") > 0, _index_bigrams()))
        )
        .withColumn(
            "known", evaluate_once(F.expr(f"transform(steps.bigram, {in_vocabulary})"))
        )
        .withColumn(
            "matches",
            evaluate_once(
                _let(_best_match_per_licence(matches), drop_superseded_matches)
            ),
        )
        .selectExpr(
            "doc_id",
            "get(matches, 0).licence AS licence",
            "-get(matches, 0).minus_dice AS dice",
            "get(matches, 0).passage AS passage",
            "array_distinct(matches.licence) AS licences",
        )
    )


def _extract_bigrams(text: Column) -> Column:
    normalized = F.trim(F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", " ")))
    words = F.split(F.replace(normalized, F.lit("licenc"), F.lit("licens")), " ")

    def to_bigrams(words: Column) -> Column:
        left_words, right_words = (
            F.slice(words, start, F.size(words) - 1) for start in (1, 2)
        )
        return F.zip_with(
            left_words, right_words, lambda a, b: F.concat(a, F.lit(" "), b)
        )

    return _let(words, to_bigrams)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, binding it as a lambda argument so it is evaluated only once."""
    return F.transform(F.array(value), body)[0]


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Extract template bigrams and markers with the same expressions used for the documents."""
    templates_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in templates]
    )
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(
            F.inline(
                F.from_json(
                    F.lit(templates_json), "array<struct<licence string, text string>>"
                )
            )
        )
        .withColumn("bigrams", F.array_distinct(_extract_bigrams(F.col("text"))))
        .select("licence", "bigrams", marks(F.col("text")).alias("marks"))
    )
    return assign_families(
        [row.asDict(recursive=True) for row in templates_df.collect() if row.bigrams]
    )


def _trim_to_candidate_region(min_ratio: float) -> Column:
    """Trim the leading and trailing word blocks of ``text`` that cannot contain a match.

    A block with more distinct bigrams than the largest possible match cannot lie inside a match. If
    that holds for all interior blocks, a match spans at most two adjacent blocks, which must then
    reach the template's minimum overlap. One block of padding is kept on each side, so that a
    passage truncated by the trim does not become a false positive.
    """
    max_match_size = (
        F.array_max(F.transform("candidates", lambda t: F.size(t.bigrams))) / min_ratio
    )

    def may_match(hits: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            shared_bigrams = F.array_intersect(hits, template.bigrams)
            return F.size(shared_bigrams) >= F.size(template.bigrams) * min_ratio

        return F.exists("candidates", has_min_overlap)

    def summarize_bigrams(bigrams: Column) -> Column:
        exceeds_max_size = (F.size(F.array_distinct(bigrams)) > max_match_size).alias(
            "is_varied"
        )
        return F.struct(
            exceeds_max_size, F.array_intersect(bigrams, "hits").alias("hits")
        )

    def trim_blocks(blocks: Column) -> Column:
        def summarize_block(block: Column, index: Column) -> Column:
            next_word = F.regexp_substr(F.get(blocks, index + 1), F.lit(_WORD_PATTERN))
            return _let(
                _extract_bigrams(F.concat_ws("", block, next_word)), summarize_bigrams
            )

        def select_region(summaries: Column) -> Column:
            def index_if_candidate(summary: Column, index: Column) -> Column:
                next_hits = F.coalesce(F.get(summaries, index + 1).hits, summary.hits)
                return F.when(
                    _let(F.array_union(summary.hits, next_hits), may_match), index
                )

            def concat_padded_span(indices: Column) -> Column:
                span = F.array_min(indices) - 1, F.array_max(indices) + 2
                return F.array_join(F.filter(blocks, lambda _, i: i.between(*span)), "")

            interior = F.slice(summaries, 2, F.size(summaries) - 2)
            candidate_indices = F.array_compact(
                F.transform(summaries, index_if_candidate)
            )
            return F.when(
                F.forall(interior, lambda summary: summary.is_varied),
                _let(candidate_indices, concat_padded_span),
            )

        return F.when(
            F.size(blocks) > 4,
            _let(F.transform(blocks, summarize_block), select_region),
        )

    block_pattern = F.lit(f"[^A-Za-z0-9]*+(?:{_WORD_PATTERN}){{1,{BLOCK_WORDS}}}+")
    return F.coalesce(
        _let(F.regexp_extract_all("text", block_pattern, 0), trim_blocks), "text"
    )


def _best_match_per_licence(matches: Column) -> Column:
    """Return the best match for each non-null licence name, sorted best first."""

    def deduplicate_by_licence(ranked: Column) -> Column:
        def get_first_match(licence: Column) -> Column:
            return F.get(
                ranked, F.array_position(ranked.licence, licence).cast("int") - 1
            )

        return F.transform(F.array_distinct(ranked.licence), get_first_match)

    return _let(
        F.sort_array(F.filter(matches, lambda match: match.licence.isNotNull())),
        deduplicate_by_licence,
    )


def _extract_passages() -> Column:
    """Split ``text`` into distinct passages with their bigrams, if it has ``candidates``."""
    passages = F.concat(
        F.array("text"), *[F.split("text", pattern) for pattern in PASSAGE_DELIMITERS]
    )

    def with_bigrams(text: Column) -> Column:
        return F.struct(
            text.alias("text"),
            F.array_distinct(_extract_bigrams(text)).alias("bigrams"),
        )

    distinct_passages = F.when(
        F.size("candidates") > 0, F.array_distinct(passages)
    ).otherwise(F.array())
    return F.transform(distinct_passages, with_bigrams)


def _matches(passage: Column, min_ratio: float, min_dice: float) -> Column:
    """Match a passage against ``candidates``, returning structs that sort best first."""
    size = F.size(passage.bigrams)

    def has_compatible_size(template: Column) -> Column:
        return size.between(
            F.size(template.bigrams) * min_ratio, F.size(template.bigrams) / min_ratio
        )

    def match_template(template: Column) -> Column:
        def apply_threshold(negative_dice: Column) -> Column:
            match = _build_match(template, negative_dice, passage.text, is_window=False)
            return F.when(-negative_dice >= min_dice, match)

        overlap = F.size(F.array_intersect(passage.bigrams, template.bigrams))
        return _let(_negative_dice(template, size, overlap), apply_threshold)

    return F.array_compact(
        F.transform(F.filter("candidates", has_compatible_size), match_template)
    )


def _negative_dice(template: Column, size: Column, overlap: Column) -> Column:
    return -2 * overlap / (size + F.size(template.bigrams))


def _build_match(
    template: Column, negative_dice: Column, passage: Column, is_window: bool
) -> Column:
    def build_struct(start: Column) -> Column:
        lookahead_text = F.substr("text", start, F.length(passage) + LOOKAHEAD_CHARS)
        return F.struct(
            negative_dice.alias("minus_dice"),
            (-F.size(template.bigrams)).alias("minus_size"),
            _let(
                _let(lookahead_text, marks),
                lambda markers: resolve_licence_name(template, markers),
            ).alias("licence"),
            F.lit(is_window).alias("is_window"),
            F.octet_length(passage).alias("n_bytes"),
            passage.alias("passage"),
            start.alias("start"),
            (start + F.length(passage)).alias("end"),
            template.family.alias("family"),
        )

    return _let(F.position(passage, "text"), build_struct)


def _index_bigrams() -> Column:
    """List each ``bigram`` of ``text`` in order, with its position ``at`` and that of its previous
    occurrence, ``seen_at`` (-1 if none). ``is_end`` is true before a delimiter or the end of text.
    """
    indexed_bigrams = F.transform(
        _extract_bigrams(F.col("text")),
        lambda bigram, pos: F.struct(bigram.alias("bigram"), pos.alias("at")),
    )

    def link_previous_occurrences(sorted_bigrams: Column) -> Column:
        def build_step(current: Column, index: Column) -> Column:
            previous = F.get(sorted_bigrams, index - 1)
            at_delimiter = F.get("words", current.at + 1).rlike(
                "|".join(PASSAGE_DELIMITERS)
            )
            return F.struct(
                current.at.alias("at"),
                current.bigram.alias("bigram"),
                F.when(previous.bigram == current.bigram, previous.at)
                .otherwise(-1)
                .alias("seen_at"),
                (at_delimiter | (current.at == F.size(sorted_bigrams) - 1)).alias(
                    "is_end"
                ),
            )

        return F.transform(sorted_bigrams, build_step)

    return F.sort_array(_let(F.sort_array(indexed_bigrams), link_previous_occurrences))


def _find_window_matches(template: Column, min_ratio: float, min_dice: float) -> Column:
    """Return the template's best window as a one-match array, empty if below ``min_dice``."""

    def to_match(window: Column) -> Column:
        leading_words = F.array_join(
            F.slice("words", window.first + 1, window.length), ""
        )
        last_word = F.regexp_extract(
            F.get("words", window.first + window.length), "[A-Za-z0-9]+", 0
        )
        return _build_match(
            template,
            window.minus_dice,
            F.concat(leading_words, last_word),
            is_window=True,
        )

    best_window = F.array(_find_best_window(template, min_ratio))
    return F.transform(
        F.filter(best_window, lambda window: -window.minus_dice >= min_dice), to_match
    )


def _find_best_window(template: Column, min_ratio: float) -> Column:
    """Find the window most similar to a template in a single pass over ``steps``.

    A window opens at each occurrence of a template bigram. It closes once it has too many
    non-template bigrams to match, or once its first bigram repeats, since a later window then scores
    at least as well. The number of open windows is therefore bounded by the template's bigram count,
    however long or repetitive the text is.
    """
    n_bigrams = F.size(template.bigrams)

    def make_state(windows: Column, best: Column) -> Column:
        return F.struct(windows.alias("windows"), best.alias("best"))

    def make_window(start: Column, size: Column, overlap: Column) -> Column:
        return F.struct(
            start.alias("first"), size.alias("size"), overlap.alias("shared")
        )

    def update_state(acc: Column, step: Column) -> Column:
        def stays_open(window: Column) -> Column:
            may_match = (
                window.size - window.shared + n_bigrams
            ) * min_ratio <= n_bigrams
            return may_match & (window.first != step.seen_at)

        def update_windows(is_hit: Column) -> Column:
            def extend_window(window: Column) -> Column:
                extended = make_window(
                    window.first, window.size + 1, window.shared + is_hit.cast("int")
                )
                return F.when(window.first > step.seen_at, extended).otherwise(window)

            open_windows = F.filter(F.transform(acc.windows, extend_window), stays_open)
            new_window = F.array(make_window(step.at, F.lit(1), F.lit(1)))
            return F.when(is_hit, F.concat(open_windows, new_window)).otherwise(
                open_windows
            )

        def score_window(window: Column) -> Column:
            score = F.struct(
                _negative_dice(template, window.size, window.shared).alias(
                    "minus_dice"
                ),
                (step.at - window.first + 1).alias("length"),
                window.first.alias("first"),
            )
            return F.when(step.is_end | (window.size >= n_bigrams), score)

        def update_best(windows: Column) -> Column:
            return make_state(
                windows,
                F.least(acc.best, F.array_min(F.transform(windows, score_window))),
            )

        is_hit = F.get("known", step.at) & F.array_contains(
            template.bigrams, step.bigram
        )
        is_idle = (F.size(acc.windows) == 0) & ~is_hit
        return F.when(is_idle, acc).otherwise(
            _let(_let(is_hit, update_windows), update_best)
        )

    initial_state = make_state(
        F.array().cast(_WINDOWS_SCHEMA), F.lit(None).cast(_BEST_WINDOW_SCHEMA)
    )
    return F.aggregate("steps", initial_state, update_state, lambda acc: acc.best)
