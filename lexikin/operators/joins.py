"""Skew-resistant joins that distribute the work for hot keys evenly across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.session import get_shuffle_partitions
from lexikin.sources.scratch import materialize

TILE_ROWS = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an "inner" or "left" join against a lookup table with at most one row per key.

    A key is hot if its row count exceeds half the average shuffle partition size, so there are at
    most two hot keys per partition. Hot keys use a broadcast join and the remaining rows are
    shuffled. Both inputs should be materialized.
    """
    keyed_df = df.withColumn("_key", F.struct(*join_keys))
    skew_threshold = df.count() / (2 * get_shuffle_partitions(df.sparkSession))
    hot_keys = materialize(
        df.groupBy(*join_keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > skew_threshold)
        .join(lookup_df.withColumn("_found", F.lit(True)), list(join_keys), "left")
        .withColumn("_key", F.struct(*join_keys))
        .drop("_rows", *join_keys)
    )
    hot_lookup = (hot_keys if how == "left" else hot_keys.filter("_found")).drop(
        "_found"
    )
    unskewed_df = keyed_df.join(F.broadcast(hot_keys), "_key", "left_anti").join(
        lookup_df, list(join_keys), how
    )
    return unskewed_df.unionByName(keyed_df.join(F.broadcast(hot_lookup), "_key")).drop(
        "_key"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    left_id_cols: Sequence[str],
    right_id_cols: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on ``join_key``, salting hot keys to split their output into bounded tiles.

    Adaptive query execution splits partitions with a large input, but misses keys with a small
    input and a huge join output. On each side, the rows of such a key are hashed by their ID
    columns into bands (salt buckets) of about ``tile_rows`` rows. Each combination of a left and
    a right band forms a tile with its own salted join key. Other keys are not replicated.
    """
    all_keys = left.select(join_key, F.lit(True).alias("is_left")).union(
        right.select(join_key, F.lit(False))
    )
    hot_keys = materialize(
        all_keys.groupBy(join_key)
        .agg(
            F.expr(f"int(ceil(count_if(is_left) / {tile_rows})) AS _left_bands"),
            F.expr(f"int(ceil(count_if(NOT is_left) / {tile_rows})) AS _right_bands"),
        )
        .filter("greatest(_left_bands, _right_bands) > 1")
    )
    salted_key = [join_key, "_left_band", "_right_band"]

    def add_salt(
        df: DataFrame, id_cols: Sequence[str], band_col: str, other_col: str
    ) -> DataFrame:
        n_bands, n_other_bands = (
            F.expr(f"coalesce({name}s, 1)") for name in (band_col, other_col)
        )
        return (
            df.join(hot_keys, join_key, "left")
            .filter(n_other_bands > 0)
            .withColumn(band_col, F.pmod(F.xxhash64(*id_cols), n_bands).cast("int"))
            .withColumn(other_col, F.explode(F.sequence(F.lit(0), n_other_bands - 1)))
            .drop("_left_bands", "_right_bands")
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_key)
        )

    left_salted = add_salt(left, left_id_cols, "_left_band", "_right_band")
    right_salted = add_salt(right, right_id_cols, "_right_band", "_left_band")
    # Spark's size estimates ignore the replicated rows, so force a sort-merge join over a broadcast.
    return left_salted.join(right_salted.hint("merge"), salted_key).drop(
        "_left_band", "_right_band"
    )
