"""The Porter stemming algorithm (1980) as a single native column expression.

The rule tables below are compiled into a short chain of ``regexp_replace`` calls. Each call
references its input once, so the expression stays small wherever Catalyst inlines it, and it works
in array lambdas and streaming queries without a dictionary join or a Python worker.

The chain runs on the reversed word. A suffix then becomes a match anchored at the start, which
fails fast for most words, and the condition on the remaining stem becomes a lookahead.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix rules for steps 1a, 2, 3 and 4 of the algorithm, with the two standard amendments:
# "bli" replaces "abli", and "logi" is added.
PLURAL_RULES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIX_RULES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
DERIVATIONAL_RULES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()

MIN_STEMMABLE_LENGTH = 3

# Conditions on the reversed stem. "y" is a vowel after a consonant, so consecutive "y"s alternate
# between vowel and consonant. Any non-vowel character is a consonant. A "syllable" is a vowel
# followed by a consonant; the syllable count is the measure m in the paper.
_VOWEL = r"(?:[aeiou]|y(?=(?:yy)*+(?:[^aeiouy]|y[aeiou]|y\z)))"
_CONSONANT = rf"(?!{_VOWEL})."
_HAS_VOWEL = rf".*?{_VOWEL}"
_SYLLABLE = rf"(?>.*?{_CONSONANT}{_VOWEL})"
_TWO_SYLLABLES = _SYLLABLE * 2
_ONE_SHORT_SYLLABLE = rf"[^aeiouwxy]{_VOWEL}(?!{_HAS_VOWEL})."

RewriteRule = tuple[str, str]


def _reverse(text: str) -> str:
    return text[::-1]


def _longest_suffix_pattern(*suffixes: str) -> str:
    """Build a pattern that matches the longest suffix without backtracking to a shorter one."""
    return (
        "(?>" + "|".join(map(_reverse, sorted(suffixes, key=len, reverse=True))) + ")"
    )


def _build_suffix_rules(
    rules: Mapping[str, str], condition: str = ""
) -> list[RewriteRule]:
    """Build rewrites that apply the longest matching rule if the stem satisfies ``condition``.

    Replacement strings are constants, so rules are grouped by the letters they add. The
    deletion-only group comes last so that no other group can match its output.
    """
    patterns_by_replacement: dict[str, list[str]] = {}
    for suffix in sorted(rules, key=len, reverse=True):
        prefix = commonprefix([suffix, rules[suffix]])
        pattern = f"{_reverse(suffix.removeprefix(prefix))}(?={_reverse(prefix)})"
        patterns_by_replacement.setdefault(
            rules[suffix].removeprefix(prefix), []
        ).append(pattern)
    guard = f"(?={_longest_suffix_pattern(*rules)}{condition})"
    return [
        (
            f"{guard}(?:{'|'.join(patterns_by_replacement[replacement])})",
            _reverse(replacement),
        )
        for replacement in sorted(patterns_by_replacement, key=len, reverse=True)
    ]


def _build_step1b_rules() -> list[RewriteRule]:
    """Build step 1b: remove "ed" or "ing", then restore an "e" or undouble a consonant."""
    eed = _reverse("eed")
    participle = f"(?!{eed}){_longest_suffix_pattern('ed', 'ing')}(?={_HAS_VOWEL})"
    needs_final_e = (
        f"(?={_longest_suffix_pattern('at', 'bl', 'iz')}|{_ONE_SHORT_SYLLABLE})"
    )
    double_consonant = rf"(?![lsz])({_CONSONANT})(?=\1)"
    return [
        (participle + needs_final_e, "e"),
        (f"{participle}(?:{double_consonant})?|(?={eed}{_SYLLABLE})d", ""),
    ]


def _build_step4_rules() -> list[RewriteRule]:
    """Build step 4: remove a suffix when m > 1, and "ion" only after "s" or "t"."""
    return [
        (
            f"(?!{_reverse('ion')}[^st]){_longest_suffix_pattern(*RESIDUAL_SUFFIXES)}(?={_TWO_SYLLABLES})",
            "",
        )
    ]


def _build_step5_rules() -> list[RewriteRule]:
    """Build step 5: remove a silent "e", and reduce a final "ll" to "l" when m > 1."""
    return [
        (f"e(?={_SYLLABLE})(?!{_ONE_SHORT_SYLLABLE})", ""),
        (f"l(?=l)(?={_TWO_SYLLABLES})", ""),
    ]


def _fuse_rules(*rules: RewriteRule) -> Iterator[RewriteRule]:
    """Merge consecutive deletion-only rules into one pattern that applies them in order."""
    for is_deletion, group in groupby(rules, key=lambda rule: rule[1] == ""):
        if is_deletion:
            yield "".join(f"(?:{pattern})?+" for pattern, _ in group) + "(?!^)", ""
        else:
            yield from group


_REWRITE_RULES = list(
    _fuse_rules(
        *_build_suffix_rules(PLURAL_RULES),
        *_build_step1b_rules(),
        *_build_suffix_rules({"y": "i"}, _HAS_VOWEL),
        *_build_suffix_rules(DOUBLE_SUFFIX_RULES, _SYLLABLE),
        *_build_suffix_rules(DERIVATIONAL_RULES, _SYLLABLE),
        *_build_step4_rules(),
        *_build_step5_rules(),
    )
)

# Words that are too short, or that match no rule in their original form, skip the whole chain.
_SUFFIXES = (
    *PLURAL_RULES,
    "ed",
    "ing",
    "y",
    *DOUBLE_SUFFIX_RULES,
    *DERIVATIONAL_RULES,
    *RESIDUAL_SUFFIXES,
    "e",
    "ll",
)
_STEMMABLE_PATTERN = (
    f"(?s)^(?=.{{{MIN_STEMMABLE_LENGTH}}}){_longest_suffix_pattern(*_SUFFIXES)}"
)


def stem(word: Column | str) -> Column:
    """Return the Porter stem, or null for null input. Only lowercase suffixes and vowels match."""
    # The lambda keeps the chain out of the whole-stage codegen method. Otherwise, two stem calls
    # would push that method past the JVM's size limit for compilation.
    return F.reverse(F.transform(F.array(F.reverse(word)), _apply_rules)[0])


def _apply_rules(backwards: Column) -> Column:
    reversed_stem = backwards
    for pattern, replacement in _REWRITE_RULES:
        reversed_stem = F.regexp_replace(
            reversed_stem, f"(?s)^(?:{pattern})", replacement
        )
    return F.when(backwards.rlike(_STEMMABLE_PATTERN), reversed_stem).otherwise(
        backwards
    )
