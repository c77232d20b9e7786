"""Validating and parsing corpus lines.

A line is ``head word, fragment, total_count`` and any number of ``year,count`` entries, separated
by tabs. The fragment is tokens separated by spaces, each ``word/tag/label/head index``. The head
index is the 1-based position of a token in the line, and 0 marks the root.

A ``lines`` DataFrame has a ``line`` column. It may be streaming; other columns are passed through.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.functions.columns import evaluate_once
from lexikin.functions.porter import stem

# Rejection reasons for malformed lines, as opposed to well-formed lines with an unusable parse.
FATAL_REASONS = ("columns", "token_fields", "count")

# A token is "full" if it has a fourth field, and "indexed" if that field is a head index. A
# fragment is valid if all tokens are indexed and the last of several tokens has a non-empty word.
_THREE_FIELDS_PATTERN = "[^/ ]*/" * 3
_FULL_TOKEN_PATTERN = f"{_THREE_FIELDS_PATTERN}/*[^/ ][^ ]*"
_INDEXED_TOKEN_PATTERN = f"{_THREE_FIELDS_PATTERN}[0-9]{{1,9}}(?:/[^ ]*)?"
_FULL_TOKEN_LIST_PATTERN = rf"^(?:{_FULL_TOKEN_PATTERN} )*+{_FULL_TOKEN_PATTERN}\z"
_INDEXED_TOKEN_LIST_PATTERN = (
    rf"^(?:{_INDEXED_TOKEN_PATTERN} )*+{_INDEXED_TOKEN_PATTERN}\z"
)
_VALID_FRAGMENT_PATTERN = (
    rf"^(?:{_INDEXED_TOKEN_PATTERN} )*+(?:^|(?!/)){_INDEXED_TOKEN_PATTERN}\z"
)
_THREE_COLUMNS_PATTERN = r"^[^\t]*\t[^\t]*\t+[^\t]"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_YEAR_ENTRY_PATTERN = r"(?<![^\t])[0-9]{4},[0-9]{1,12}(?![^\t])"

Stemmer = Callable[[Column], Column]


class FatalLineError(ValueError):
    """Raised in strict mode when a corpus line is malformed."""


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``head_field``, ``fragment``, ``total_count``, ``years`` and ``reason``.

    ``reason`` is null for a valid line, and otherwise names the first failed check:

    - ``columns``: the line is null or has fewer than three fields
    - ``token_fields``: there is no token, or a token has fewer than four fields
    - ``count``: the count is not a 64-bit integer
    - ``head_index``: a head index is not 1 to 9 digits
    - ``empty_tail``: the last of several words is empty
    """
    fields = F.col("_fields")
    fragment = F.col("fragment")
    raw_count = F.get(fields, 2)
    reason = (
        F.when(
            F.isnotnull("total_count") & fragment.rlike(_VALID_FRAGMENT_PATTERN), None
        )
        .when(
            F.isnull("line") | ~F.col("line").rlike(_THREE_COLUMNS_PATTERN), "columns"
        )
        .when(~fragment.rlike(_FULL_TOKEN_LIST_PATTERN), "token_fields")
        .when(F.isnull("total_count"), "count")
        .when(~fragment.rlike(_INDEXED_TOKEN_LIST_PATTERN), "head_index")
        .otherwise("empty_tail")
    )
    return (
        lines.withColumn("_fields", evaluate_once(F.split("line", "\t", 4)))
        .withColumns(
            {
                "head_field": F.get(fields, 0),
                "fragment": F.rtrim(F.get(fields, 1)),
                "total_count": F.when(
                    raw_count.rlike(_INTEGER_PATTERN), raw_count.try_cast("bigint")
                ),
                "years": F.get(fields, 3),
            }
        )
        .withColumn("reason", reason)
        .drop("_fields")
    )


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with the fields from ``validate_lines`` replacing the raw text."""
    return validate_lines(lines).filter("reason IS NULL").drop("line", "reason")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, each with its rejection ``reason``."""
    return (
        validate_lines(lines)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )


def raise_on_fatal_line(rejected_lines: DataFrame) -> None:
    """Raise ``FatalLineError`` for the first rejected line with a fatal reason, if any."""
    fatal_lines = rejected_lines.filter(F.col("reason").isin(*FATAL_REASONS))
    first_row = fatal_lines.orderBy(*rejected_lines.columns).first()
    if first_row is not None:
        raise FatalLineError(f"Broken corpus line: {first_row.asDict()}")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each valid line into ``root``, ``lexemes``, ``heads``, ``features``, ``total_count``.

    The root is the stem of the head word. The three arrays hold, in token order, the stem of each
    word, its head index and its feature.
    """
    return _parse(get_valid_lines(lines), lines.drop("line").columns, stem)


def parse_or_reject(lines: DataFrame, stemmer: Stemmer = stem) -> DataFrame:
    """Combine ``parse_lines`` and ``get_rejected_lines`` in a single pass.

    Valid rows have a null ``line`` and ``reason``; rejected rows have null parsed columns.
    """
    is_valid = F.isnull("fault")
    validated_lines = validate_lines(lines).withColumn(
        "fault", evaluate_once(F.col("reason"))
    )
    source_columns = ("head_field", "fragment", "total_count")
    fields = {name: F.when(is_valid, F.col(name)) for name in source_columns}
    rejection = {"line": F.when(~is_valid, F.col("line")), "reason": F.col("fault")}
    return _parse(
        validated_lines.withColumns(fields | rejection),
        [*lines.columns, "reason"],
        stemmer,
    )


def serialize_tokens(parsed_lines: DataFrame) -> DataFrame:
    """Serialize the three token arrays into one string column to greatly reduce shuffle size.

    Lexemes and labels never contain a space or a slash, so ``deserialize_tokens`` is lossless.
    """
    labels = (
        "zip_with(lexemes, features, (own, whole) -> substring(whole, length(own) + 2))"
    )
    arrays = ["lexemes", labels, "cast(heads AS array<string>)"]
    tokens_sql = " || '/' || ".join(f"array_join({array}, ' ')" for array in arrays)
    return parsed_lines.withColumn("tokens", F.expr(tokens_sql)).drop(
        "lexemes", "heads", "features"
    )


def deserialize_tokens(serialized_lines: DataFrame) -> DataFrame:
    """Restore the token arrays from the output of ``serialize_tokens``."""
    lexemes, labels, heads = (F.split(F.split("tokens", "/")[i], " ") for i in range(3))
    return serialized_lines.withColumns(
        {
            "lexemes": lexemes,
            "heads": heads.cast("array<int>"),
            "features": F.zip_with(lexemes, labels, feature),
        }
    ).drop("tokens")


def _parse(
    validated_lines: DataFrame, passthrough_columns: list[str], stemmer: Stemmer
) -> DataFrame:
    """Parse validated lines. The head word is usually also a token, whose stem is then reused."""
    stemmed_lines = validated_lines.withColumn(
        "_words", _extract_token_field(0)
    ).withColumn("lexemes", F.transform("_words", stemmer))
    root_from_tokens = F.expr(
        "get(lexemes, int(array_position(_words, head_field)) - 1)"
    )
    return stemmed_lines.select(
        *passthrough_columns,
        F.coalesce(root_from_tokens, stemmer(F.col("head_field"))).alias("root"),
        "lexemes",
        _extract_token_field(3).cast("array<int>").alias("heads"),
        F.zip_with("lexemes", _extract_token_field(2), feature).alias("features"),
        "total_count",
    )


def _extract_token_field(index: int) -> Column:
    """Extract the field at ``index`` from every token of a valid fragment."""
    prefix_pattern = "[^/ ]*/" * index
    return F.regexp_extract_all(
        "fragment", F.lit(rf"(?!\z){prefix_pattern}([^/ ]*)[^ ]* ?"), 1
    )


def explode_tokens(valid_lines: DataFrame) -> DataFrame:
    """Explode ``get_valid_lines`` into one row per token: ``position, word, label, head_index``.

    ``is_arc`` is true if the head index refers to a token of the line. ``head_word`` is that
    token's word if the arc is valid, and null otherwise. Words are not stemmed; stemming never
    empties a word or removes its commas, so it cannot change which arcs are valid.
    """
    head_word = F.col("head_word")
    return (
        valid_lines.withColumn("_tokens", evaluate_once(F.split("fragment", " ")))
        .select("*", F.posexplode("_tokens").alias("position", "_token"))
        .withColumn("_fields", evaluate_once(F.split("_token", "/")))
        .selectExpr(
            *valid_lines.columns,
            "position",
            "_fields[0] AS word",
            "_fields[2] AS label",
            "int(_fields[3]) AS head_index",
            "substring_index(get(_tokens, head_index - 1), '/', 1) AS head_word",
        )
        .withColumns(
            {
                "is_arc": head_word.isNotNull(),
                "head_word": F.when(
                    is_valid_arc(head_word, feature("word", "label")), head_word
                ),
            }
        )
    )


def extract_valid_arcs(lines: DataFrame) -> DataFrame:
    """Return one row per valid arc, with the head's ``lexeme`` and the dependent's ``feature``."""
    tokens = explode_tokens(get_valid_lines(lines)).filter("head_word IS NOT NULL")
    return tokens.withColumns(
        {"lexeme": stem("head_word"), "feature": feature(stem("word"), "label")}
    )


def feature(lexeme: Column | str, label: Column | str) -> Column:
    """Build the ``lexeme-label`` feature that a dependent token contributes to its head."""
    return F.concat_ws("-", lexeme, label)


def is_valid_arc(head: Column, arc_feature: Column) -> Column:
    """Check that the head is non-empty and that neither head nor feature contains a comma."""
    return (
        head.isNotNull()
        & (head != "")
        & ~head.contains(",")
        & ~arc_feature.contains(",")
    )


def parse_year_entries(years: Column | str) -> Column:
    """Parse the well-formed ``year,count`` fields into an array of ``(year, count)`` structs."""
    return F.transform(
        F.regexp_extract_all(
            F.coalesce(years, F.lit("")), F.lit(_YEAR_ENTRY_PATTERN), 0
        ),
        lambda entry: F.struct(
            F.substring_index(entry, ",", 1).cast("int").alias("year"),
            F.substring_index(entry, ",", -1).cast("bigint").alias("count"),
        ),
    )
