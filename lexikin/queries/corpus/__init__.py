"""Queries over the corpus lines: parsing, data quality, vocabulary and historical trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions.columns import checked_sum
from lexikin.functions.porter import stem
from lexikin.operators import arcs, counts, dictionary, history
from lexikin.queries import inputs
from lexikin.sources.scratch import materialize
from lexikin.sources.tables import read_table, write_and_reload


def reformat_arcs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and stem valid corpus lines, write them clustered by root, and quarantine the rest."""
    lines = inputs.load_corpus_lines(spark, data_dir)
    return inputs.stages(spark, output).reformat(lines).drop("file_id")


def arc_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each invalid corpus line with its rejection reason."""
    rejected = arcs.get_rejected_lines(inputs.load_corpus_lines(spark, data_dir))
    return write_and_reload(
        rejected, f"{inputs.resolve_output_folder(spark, output)}/quarantine"
    )


def arc_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each valid arc with its source line and token, to trace counts back to the corpus."""
    valid_arcs = arcs.extract_valid_arcs(inputs.load_corpus_lines(spark, data_dir))
    return valid_arcs.selectExpr(
        "line_id", "position + 1 AS token_no", "lexeme", "feature", "total_count"
    )


def token_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two corpus totals by aggregating token counts and weights by file and outcome.

    The outcome (``fate``) is ``kept`` for a valid arc, ``root`` for a root token, ``past_end`` for
    an out-of-range head index, or ``dropped`` for an arc with an empty head or a comma.
    """
    outcome_expr = """
        CASE WHEN head_word IS NOT NULL THEN 'kept' WHEN is_arc THEN 'dropped'
             WHEN head_index = 0 THEN 'root' ELSE 'past_end' END AS fate
    """
    return (
        arcs.explode_tokens(
            arcs.get_valid_lines(inputs.load_corpus_lines(spark, data_dir))
        )
        .groupBy("file_id", F.expr(outcome_expr))
        .agg(F.count("*").alias("n_tokens"), checked_sum("total_count").alias("weight"))
    )


def corpus_file_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count each corpus file's valid, dropped and fatal lines before a long run.

    With ``strict``, raise ``FatalLineError`` for the first fatal line, as a strict run would.
    """
    files = read_table(spark, data_dir, "corpus_files")
    lines = inputs.load_corpus_lines(spark, data_dir)
    if strict:
        lines_with_paths = lines.join(files, "file_id").select(
            "line_id", "path", "line"
        )
        arcs.raise_on_fatal_line(arcs.get_rejected_lines(lines_with_paths))
    is_fatal = F.col("reason").isin(*arcs.FATAL_REASONS)
    count_exprs = {
        "n_lines": F.count("*"),
        "n_valid": F.count_if(F.isnull("reason")),
        "n_dropped": F.count_if(~is_fatal),
        "n_fatal": F.count_if(is_fatal),
    }
    file_stats = (
        arcs.validate_lines(lines)
        .groupBy("file_id")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min(F.when(is_fatal, F.col("line_id"))).alias("first_fatal_line_id"),
        )
    )
    report = files.join(file_stats, "file_id", "left").fillna(0, list(count_exprs))
    return report.withColumn("passes_strict", F.col("n_fatal") == 0)


def arcs_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the corpus by root lexeme to show its size and skew."""
    sum_exprs = [
        checked_sum(name).alias(name) for name in ("n_lines", "n_tokens", "total_count")
    ]
    root_stats = materialize(
        arcs.get_valid_lines(inputs.load_corpus_lines(spark, data_dir))
        .selectExpr("*", "1 AS n_lines", "size(split(fragment, ' ')) AS n_tokens")
        .groupBy("head_field")
        .agg(*sum_exprs)
        .groupBy(stem("head_field").alias("root"))
        .agg(*sum_exprs)
    )
    total_lines = F.lit(counts.sum_counts(root_stats, "n_lines"))
    return root_stats.withColumn("line_share", F.try_divide("n_lines", total_lines))


def lexeme_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the word-to-lexeme lookup table for the corpus."""
    words = dictionary.extract_words(inputs.load_corpus_lines(spark, data_dir))
    path = f"{inputs.resolve_output_folder(spark, output)}/lexeme_dictionary"
    return write_and_reload(dictionary.build_dictionary(words), path)


def stem_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the surface forms of each lexeme, using the most frequent as its display word."""
    # Bitwise NOT reverses the sort order of 64-bit counts and, unlike negation, cannot overflow.
    most_frequent = F.min(F.struct(F.bitwise_not("weight"), "word", "weight"))
    return (
        counts.count_words(inputs.load_corpus_lines(spark, data_dir))
        .groupBy("lexeme")
        .agg(
            F.sort_array(F.collect_list("word")).alias("words"),
            most_frequent["word"].alias("display_word"),
            most_frequent["weight"].alias("display_count"),
            checked_sum("weight").alias("count_l"),
        )
    )


def lexeme_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexeme's frequency by decade."""
    return history.count_by_decade(inputs.load_corpus_lines(spark, data_dir))


def lexeme_drift(
    spark: SparkSession, data_dir: str, split_year: int = 1950
) -> DataFrame:
    """Detect semantic drift by comparing each lexeme's contexts before and since ``split_year``."""
    return history.compare_periods(
        inputs.load_corpus_lines(spark, data_dir), split_year
    )
