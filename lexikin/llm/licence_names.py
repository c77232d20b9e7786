"""Resolve the licence name of a passage that has matched a template.

Related licences differ by only a word or two, well within the tolerance of the Dice threshold: the
version, and qualifiers preceding it such as "Lesser" or "NonCommercial". These are a text's
*markers*. If a template has a version, the passage plus a short lookahead must have the same
markers as the template.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_VERSION = "unknown"
MARKERS_SCHEMA = "struct<version: string, qualifiers: array<boolean>>"

# A line break or window boundary may truncate a name, so look this far past a passage for markers.
LOOKAHEAD_CHARS = 60

# Lowercase patterns for the qualifiers of the GNU and Creative Commons licences.
QUALIFIER_PATTERNS = [
    r"lesser|library\W+general|lgpl",
    r"affero|agpl",
    r"non\W*commercial|\bnc\b",
    r"share\W*alike|\bsa\b",
    r"no\W*deriv|\bnd\b",
]

# Words that can precede a version number.
VERSION_PREFIX_PATTERN = (
    r"version|\bv|gplv?|apache|mpl|bsd|cc0|attribution|commercial|alike|deriv[a-z]*|works"
    r"|\bby|\bnc|\bsa|\bnd"
)
_VERSION_PATTERN = rf"(?:{VERSION_PREFIX_PATTERN})\W*(\d(?:\.\d+)?)(?!\d)"


def marks(text: Column) -> Column:
    """Extract a text's first ``version`` and the ``qualifiers`` that precede it.

    A trailing ".0" is stripped from the version, which is empty if the text has none.
    """
    version = F.regexp_replace(
        F.regexp_extract(F.lower(text), _VERSION_PATTERN, 1), r"\.0$", ""
    )
    prefix = F.regexp_replace(F.lower(text), f"(?s)({_VERSION_PATTERN}).*", "$1")
    qualifiers = F.array(*map(prefix.rlike, QUALIFIER_PATTERNS))
    return F.struct(version.alias("version"), qualifiers.alias("qualifiers"))


def assign_families(templates: Sequence[dict]) -> list[dict]:
    """Add the licence ``family`` and its known ``versions`` to templates that have ``marks``."""
    families = [re.sub(r"-\d.*", "", template["licence"]) for template in templates]
    versions_by_family = {family: set() for family in families}
    for family, template in zip(families, templates):
        versions_by_family[family].add(template["marks"]["version"])
    return [
        template
        | {"family": family, "versions": sorted(versions_by_family[family] - {""})}
        for family, template in zip(families, templates)
    ]


def resolve_licence_name(template: Column, markers: Column) -> Column:
    """Return the licence name for a passage that matches ``template`` and has ``markers``.

    The result is null if the markers indicate a related licence, and "<family>-unknown" if no
    template in the family has that version.
    """
    return (
        F.when(template.marks.version == "", template.licence)
        .when(markers.qualifiers != template.marks.qualifiers, None)
        .when(markers.version == template.marks.version, template.licence)
        .when(
            ~F.array_contains(template.versions, markers.version),
            _unknown(template.family),
        )
    )


def drop_superseded_matches(matches: Column) -> Column:
    """Remove superseded entries from the ranked array of each licence's best match.

    A match is superseded by a better one that overlaps it, as when the BSD-2-Clause terms match
    inside BSD-3-Clause. An unknown version is superseded by any known version of the same family.
    """

    def supersedes(other: Column, current: Column) -> Column:
        is_known = other.licence != _unknown(other.family)
        ranks = [
            F.struct(match.minus_dice, match.minus_size) for match in (other, current)
        ]
        is_better_overlap = (
            (other.start < current.end)
            & (current.start < other.end)
            & (ranks[0] < ranks[1])
        )
        resolves_version = current.licence == _unknown(other.family)
        return is_known & (is_better_overlap | resolves_version)

    return F.filter(
        matches,
        lambda current: ~F.exists(matches, lambda other: supersedes(other, current)),
    )


def _unknown(family: Column) -> Column:
    return F.concat(family, F.lit(f"-{UNKNOWN_VERSION}"))
