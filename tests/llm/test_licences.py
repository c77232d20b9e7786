"""Test the pruned licence scan against a brute-force comparison of passages and templates."""

import random
from functools import cache
from itertools import combinations, pairwise

import regex
from pyspark.sql import functions as F

from lexikin.llm import licences, queries
from lexikin.llm.licence_names import (
    VERSION_PREFIX_PATTERN,
    QUALIFIER_PATTERNS,
    LOOKAHEAD_CHARS,
)
from lexikin.llm.licences import (
    PASSAGE_DELIMITERS,
    scan_licences,
    load_default_templates,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_rows_equal, physical_plan

TEMPLATES = load_default_templates()


def bigrams(text: str) -> set:
    words = (
        regex.sub("[^A-Za-z0-9]", " ", text).lower().replace("licenc", "licens").split()
    )
    return set(zip(words, words[1:]))


def windows(text: str, words: list, pairs: list[tuple], template: set, min_dice: float):
    """Yield the negated Dice score, length, start and text of each matching window."""
    for first in (i for i, pair in enumerate(pairs) if pair in template):
        window = set()
        for last in range(first, len(pairs)):
            if (window and pairs[last] == pairs[first]) or len(
                window
            ) * min_dice > 2 * len(template):
                break
            window.add(pairs[last])
            dice = 2 * len(window & template) / (len(window) + len(template))
            if dice >= min_dice and (
                len(window) >= len(template) or is_end(text, words, last + 1)
            ):
                yield -dice, last - first, first, text[
                    words[first].start() : words[last + 1].end()
                ]


def is_end(text: str, words: list, index: int) -> bool:
    if index == len(words) - 1:
        return True
    gap = text[words[index].end() : words[index + 1].start()]
    return any(regex.search(delimiter, gap) for delimiter in PASSAGE_DELIMITERS)


@cache
def marks(text: str) -> tuple[str, list[bool]]:
    version_match = regex.search(
        rf"(?a)(?:{VERSION_PREFIX_PATTERN})\W*(\d(?:\.\d+)?)(?!\d)", text.lower()
    )
    prefix = text.lower()[: version_match.end() if version_match else None]
    qualifiers = [
        bool(regex.search(f"(?a){pattern}", prefix)) for pattern in QUALIFIER_PATTERNS
    ]
    return version_match[1].removesuffix(".0") if version_match else "", qualifiers


def unknown(licence: str) -> str:
    return regex.sub(r"(-\d.*|-unknown)?$", "-unknown", licence, count=1)


def expected_licence_name(
    text: str, passage: str, licence: str, template_text: str
) -> str | None:
    version, qualifiers = marks(
        text[text.index(passage) :][: len(passage) + LOOKAHEAD_CHARS]
    )
    if not marks(template_text)[0] or (version, qualifiers) == marks(template_text):
        return licence
    family_versions = [
        marks(body)[0] for name, body in TEMPLATES if unknown(name) == unknown(licence)
    ]
    is_other_variant = qualifiers != marks(template_text)[1] or (
        version and version in family_versions
    )
    return None if is_other_variant else unknown(licence)


def resolve_overlapping_matches(text: str, matches: list[tuple]) -> list[tuple]:
    named = [
        (*m[:2], name, *m[3:])
        for m in matches
        if (name := expected_licence_name(text, m[5], *m[2]))
    ]
    best = sorted({match[2]: match for match in sorted(named, reverse=True)}.values())
    spans = {m: set(range(start := text.index(m[5]), start + len(m[5]))) for m in best}
    known = [match for match in best if match[2] != unknown(match[2])]
    superseded = [
        match
        for match in best
        for m in known
        if m[:2] < match[:2] and spans[m] & spans[match]
    ]
    resolved_families = [unknown(match[2]) for match in known]
    return [
        match
        for match in best
        if match not in superseded and match[2] not in resolved_families
    ]


def reference_licence_scan(rows: list[tuple], min_dice: float = 0.8) -> list[tuple]:
    templates = [(licence, bigrams(licence[1])) for licence in TEMPLATES]
    results = []
    for doc_id, text in rows:
        text = text or ""
        passages = {
            text,
            *(
                part
                for delimiter in PASSAGE_DELIMITERS
                for part in regex.split(delimiter, text)
            ),
        }
        matches = [
            (-dice, -len(template), licence, False, len(passage.encode()), passage)
            for passage, passage_pairs in zip(passages, map(bigrams, passages))
            for licence, template in templates
            if (
                dice := 2
                * len(passage_pairs & template)
                / (len(passage_pairs) + len(template))
            )
            >= min_dice
        ]
        words = list(regex.finditer("[A-Za-z0-9]+", text))
        pairs = list(
            pairwise(word[0].lower().replace("licenc", "licens") for word in words)
        )
        distinct_pairs = set(pairs)
        for licence, template in (
            entry for entry in templates if entry[1] & distinct_pairs
        ):
            for score, _, _, window_text in sorted(
                windows(text, words, pairs, template, min_dice)
            )[:1]:
                matches.append(
                    (
                        score,
                        -len(template),
                        licence,
                        True,
                        len(window_text.encode()),
                        window_text,
                    )
                )
        matches = resolve_overlapping_matches(text, matches)
        best = (
            (matches[0][2], -matches[0][0], matches[0][5]) if matches else (None,) * 3
        )
        results.append(
            (doc_id, *best, list(dict.fromkeys(match[2] for match in matches)))
        )
    return results


def test_pruning_preserves_all_matches_for_edited_notices(spark):
    # Synthetic data: templates with words deleted or inserted, embedded in generated text.
    rng = random.Random(11)
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(rng, 200_000)}\nAll rights reserved."]
    for _, template in load_default_templates() * 4:
        edited = template.split()
        pos = rng.randint(0, len(edited))
        edited[pos : pos + rng.randint(0, len(edited) // 2)] = generate_text(
            rng, rng.randint(0, 3)
        ).split()
        separator = rng.choice(["\n", "\n\n", ". ", " "])
        texts.append(
            separator.join(
                [
                    generate_text(rng, rng.randint(0, 9)),
                    " ".join(edited),
                    generate_text(rng, 2),
                ]
            )
        )
    rows = [*enumerate(texts), (None, texts[-1]), (3, "one")]
    result_df = scan_licences(documents(spark, rows), min_dice=0.7)
    expected = reference_licence_scan(rows, 0.7)
    assert 50 < sum(row[1] is not None for row in expected) < len(rows) - 50
    assert_rows_equal(result_df, expected)
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_identifies_each_template_uniquely_in_code_comment(spark):
    templates = load_default_templates()
    comment_bodies = [text.upper().replace("\n", "\n * ") for _, text in templates]
    rows = enumerate(
        f"/* (c) 2001 A\n *\n * {text}\n */\nint main;" for text in comment_bodies
    )
    result_df = scan_licences(documents(spark, rows)).drop("passage")
    assert_rows_equal(
        result_df, [(n, name, 1.0, [name]) for n, (name, _) in enumerate(templates)]
    )


def test_detects_multi_paragraph_and_inline_licences_in_long_texts(spark):
    # Synthetic data: licence notices embedded in generated text.
    rng = random.Random(5)
    bsd2, bsd3 = (dict(load_default_templates())[f"BSD-{n}-Clause"] for n in (2, 3))
    bsd2, bsd3 = (
        regex.sub(r"\s(?=\d\. |THIS SOFTWARE IS)", "\n\n", text)
        for text in (bsd2, bsd3)
    )
    notices = [
        bsd2,
        f"(c) 2001 A. All rights reserved.\n\n{bsd2}",
        bsd3,
        "This project is licensed under the MIT License.",
        "and, being licensed under the MIT License, it",
        "SPDX-License-Identifier: Zlib",
        "Licensed under the Apache License, Version 1.1.",
    ]
    rows = enumerate(
        f"{generate_text(rng, 3000)} {notice} {generate_text(rng, 3000)}"
        for notice in notices
    )
    expected = [
        (0, "BSD-2-Clause", 1.0, bsd2.rstrip(".")),
        (1, "BSD-2-Clause", 1.0, bsd2.rstrip(".")),
        (2, "BSD-3-Clause", 1.0, bsd3.rstrip(".")),
        (3, "MIT", 1.0, "licensed under the MIT License"),
        (4, "MIT", 1.0, "licensed under the MIT License"),
        (5, None, None, None),
        (6, None, None, None),
    ]
    expected_licences = [[name] if name else [] for _, name, *_ in expected]
    expected_licences[1].append("LicenseRef-All-Rights-Reserved")
    result_df = scan_licences(documents(spark, rows))
    assert_rows_equal(
        result_df, [(*row, names) for row, names in zip(expected, expected_licences)]
    )


def test_resolves_licence_variants_and_versions(spark):
    # Synthetic data: realistic notices, some with nonexistent versions.
    cc_notice = "This work is licensed under a Creative Commons Attribution{} License."
    gnu_notice = (
        "This {} is free software; you can redistribute it and/or modify it under the\nterms of the"
        " GNU {}General Public License as published by the Free Software Foundation; either\n"
        "version {} of the License, or (at your option) any later version."
    )
    cases = {
        gnu_notice.format("program", "", 3): ["GPL-3.0"],
        gnu_notice.format("library", "Lesser ", 2.1): ["LGPL-2.1"],
        gnu_notice.format("program", "Lesser ", 2.1): ["LGPL-2.1"],
        gnu_notice.format("library", "", 2): ["GPL-2.0"],
        gnu_notice.format("program", "", 4): ["GPL-unknown"],
        gnu_notice.format("program", "Affero ", 2): ["AGPL-unknown"],
        cc_notice.format("-NonCommercial 4.0 International"): ["CC-BY-NC-4.0"],
        cc_notice.format("-\nNonCommercial 3.0 Unported"): ["CC-BY-NC-3.0"],
        cc_notice.format("-\nNon-Commercial 4.0 International"): ["CC-BY-NC-4.0"],
        cc_notice.format("-\nNonCommercial 5.0 International"): ["CC-BY-NC-unknown"],
        cc_notice.format("-\nNoncommercial-Share Alike 7.7 Atlantis"): [],
        "SPDX-License-Identifier: AGPL-3.0": ["AGPL-3.0"],
        "SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL-3.0"],
        f"{gnu_notice.format('program', '', 2)}\n\n{gnu_notice.format('program', '', 3)}": [
            "GPL-2.0",
            "GPL-3.0",
        ],
        "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "CC-BY-4.0",
        ],
        "Released under the MIT License. Licensed under CC BY-SA 3.0.": [
            "CC-BY-SA-3.0",
            "MIT",
        ],
    }
    result_df = scan_licences(documents(spark, enumerate(cases))).drop(
        "dice", "passage"
    )
    expected = [
        (n, next(iter(names), None), names) for n, names in enumerate(cases.values())
    ]
    assert_rows_equal(result_df, expected)


def test_scans_only_candidate_region_around_notice(spark):
    words = [f"w{n}" for n in range(40 * licences.BLOCK_WORDS)]
    positions = [0, 20 * licences.BLOCK_WORDS - 1, len(words)]
    rows = [
        (pos, " ".join([*words[:pos], "do no harm", *words[pos:]])) for pos in positions
    ]
    input_df = documents(spark, rows).selectExpr(
        "*", "array('do no', 'no harm') AS hits"
    )
    candidates_df = input_df.withColumn(
        "candidates", F.expr("array(struct(hits AS bigrams))")
    )
    for (region,) in candidates_df.select(
        licences._trim_to_candidate_region(2 / 3)
    ).collect():
        assert (
            "do no harm" in region and len(region.split()) <= 5 * licences.BLOCK_WORDS
        )
    result_df = scan_licences(input_df, [("A", "do no harm")]).select(
        "doc_id", "licence"
    )
    assert_rows_equal(result_df, [(pos, "A") for pos in positions])


def test_best_window_score_matches_brute_force_on_repetitive_text(spark):
    rng = random.Random(8)
    template_text = "w1 w2 w1 w3 w2 w4 w1"
    template = bigrams(template_text)
    rows = [(n, generate_text(rng, 30, vocabulary=7)) for n in range(200)]
    expected = [(-1, 1.0)]
    for doc_id, text in rows:
        words = text.split()
        scores = [
            2 * len(window & template) / (len(window) + len(template))
            for start, end in combinations(range(len(words) + 1), 2)
            if len(window := bigrams(" ".join(words[start:end]))) >= len(template)
            or end == len(words)
        ]
        expected.append((doc_id, max(scores) if max(scores) >= 0.6 else None))
    input_df = documents(spark, [*rows, (-1, f"{template_text} a b c d e f " * 5000)])
    assert_rows_equal(
        scan_licences(input_df, [("A", template_text)], 0.6).select("doc_id", "dice"),
        expected,
    )


def test_handles_custom_templates_ties_and_empty_inputs(spark):
    input_df = documents(spark, [(1, "Our licence: do no harm")])
    templates = [
        ("B", "our license do no harm"),
        ("A", "OUR LICENCE, DO NO HARM!"),
        ("C", "word"),
    ]
    assert_rows_equal(
        scan_licences(input_df, templates).select("licence", "licences"),
        [("A", ["A", "B"])],
    )
    assert_rows_equal(scan_licences(input_df, []), [(1, None, None, None, [])])
    assert scan_licences(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_corpus(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    actual = queries.licence_scan(spark, medium_dir).collect()
    assert_rows_equal(actual, reference_licence_scan(rows))
    mit_doc_ids = {
        doc_id for doc_id, text in rows if "Released under the MIT License." in text
    }
    assert mit_doc_ids and mit_doc_ids <= {
        row.doc_id for row in actual if "MIT" in row.licences
    }
