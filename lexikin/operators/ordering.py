"""Row numbering, running totals and top-k without processing a whole group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexikin.sources.scratch import materialize

# monotonically_increasing_id() puts the row index in these low bits and the partition ID above them.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers, starting at 1, in the given order.

    The data is sorted into range partitions, and each partition is offset by the total size of the
    preceding ones. Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_position", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    row_number = partition_offset + F.col("_position") % (1 << _ROW_BITS)
    return sorted_df.withColumn(output_col, row_number).drop("_position")


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value's running sum per group as ``<name>``, and its total as ``<name>_total``.

    The ordering must have no ties within a group. Large groups are split into range partitions
    that are summed independently, then offset by the subtotals of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_key = [*group_cols, "_range"]
    range_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy(*range_key)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            *range_key,
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in values
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in values],
        )
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(offsets, range_key).withColumns(
        {
            name: F.col(name) + F.sum(value).over(running_window)
            for name, value in values.items()
        }
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_no``.

    For this query pattern, and ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``,
    Spark limits each group to ``k`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)
