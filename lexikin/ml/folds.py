"""Cross-validation fold assignment, determined only by the input rows and the seed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.operators.ordering import add_row_numbers

N_FOLDS = 10
SEED = 23


def assign_stratified_folds(
    df: DataFrame, key: Sequence[str], n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` so that fold sizes differ by at most one row, overall and per ``label``."""
    return _assign_folds_round_robin(
        df, ["label", F.xxhash64(F.lit(seed), *key), *key], n_folds
    )


def assign_grouped_folds(
    df: DataFrame, group_col: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, keeping each group in one fold. Fold sizes differ by at most one group."""
    groups = df.select(group_col).distinct()
    return df.join(
        _assign_folds_round_robin(
            groups, [F.xxhash64(F.lit(seed), group_col), group_col], n_folds
        ),
        group_col,
    )


def _assign_folds_round_robin(
    df: DataFrame, order: Sequence[Column | str], n_folds: int
) -> DataFrame:
    numbered = add_row_numbers(df, order, "fold")
    return numbered.withColumn("fold", F.expr(f"int((fold - 1) % {n_folds})"))
