"""Best-fit bin packing of pieces into sequences, in a few bulk-synchronous iterations.

Each iteration range-partitions and sorts the pending pieces and the gaps (free space) of the open
sequences by descending size. Assignment is then bracket matching, where a gap is an opening
bracket and a piece a closing one: each piece gets the smallest gap that fits and that no
earlier-ranked piece has taken. Matching brackets are adjacent at the same depth, and a row's depth
follows from its rank, so matching is a window function partitioned by depth. Each gap then shrinks
by the size of its assigned pieces, and the next iteration handles the unmatched pieces.

Two rules keep the iteration count low. Each iteration opens as many sequences as the pending pieces
provably need, and a gap with room for several pieces is split into several slots. Both rules use
only the row counts by size, which are the only data collected to the driver.
"""

import json
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexikin.operators.ordering import add_row_numbers, add_running_totals
from lexikin.sources.scratch import materialize, new_scratch_path, scratch_scope
from lexikin.sources.tables import write_and_reload


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` in it, based on ``length``.

    Sequences are filled contiguously up to ``capacity``. All other columns are shuffled with their
    row and used as tie-breakers to make the result deterministic, so drop large ones first.
    Duplicate rows are placed separately, and existing ``sequence_id`` and ``offset`` columns are
    overwritten. Rows whose length is null, below 1 or above the capacity cannot be placed and get
    nulls. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    state = materialize(
        pieces.selectExpr(
            "struct(*) AS piece",
            f"int(if(length BETWEEN 1 AND {capacity}, length, null)) AS size",
            "bigint(null) AS sequence_id",
            "bigint(null) AS offset",
        )
    )
    result_dfs = [state.filter("size IS NULL")]
    n_sequences = 0
    while True:
        unplaced = state.filter("offset IS NULL AND size > 0")
        n_pending, n_gaps = _count_by_size(unplaced, capacity)
        if not n_pending.any():
            break
        n_new = _min_sequences_needed(n_pending, n_gaps)
        n_gaps[capacity] += n_new
        new_sequences = spark.range(n_sequences, n_sequences + n_new)
        n_sequences += n_new
        pieces_and_gaps = unplaced.drop("offset").union(
            new_sequences.selectExpr("null", str(capacity), "id")
        )
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            state = write_and_reload(
                _fill_gaps(
                    _match_pieces_to_gaps(pieces_and_gaps, n_pending, n_gaps), capacity
                ),
                path,
            )
        result_dfs.append(state.filter("offset IS NOT NULL"))
    placed_piece = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    placed_piece = placed_piece.withField("offset", F.col("offset"))
    return (
        reduce(DataFrame.union, result_dfs)
        .select(placed_piece.alias("piece"))
        .select("piece.*")
    )


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces`` into training sequences.

    Returns one row per ``sequence_id`` with its concatenated ``ids``. Four parallel arrays describe
    its pieces in order: ``doc_ids``, ``pieces`` (the piece number within the document), ``offsets``
    (within the sequence) and ``copies`` (which numbers duplicate rows from 1). The packing
    iterations shuffle only hashes of the token ids; the ids are joined back after placement.
    """
    key_cols = [
        F.xxhash64("ids").alias("hash"),
        F.monotonically_increasing_id().alias("row"),
    ]
    keyed = pieces.select("doc_id", "piece", "length", "ids", *key_cols)
    materialized = materialize(keyed, compression="zstd")
    if not materialized.filter(F.col("length") > capacity).isEmpty():
        raise ValueError(f"A piece is longer than the capacity of {capacity}")
    metadata = materialized.selectExpr(
        "struct(doc_id, piece, hash) AS origin", "length", "row"
    )
    numbered = add_running_totals(metadata, ["origin"], ["row"], {"copy": F.lit(1)})
    return (
        pack_pieces(numbered.select("copy", *metadata.columns), capacity)
        .join(materialized.select("row", "ids"), "row")
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, origin.*, copy, ids))) AS held"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(held.ids, X'', (joined, own) -> joined || own) AS ids",
            "held.doc_id AS doc_ids",
            "held.piece AS pieces",
            "held.offset AS offsets",
            "held.copy AS copies",
        )
    )


def _count_by_size(pieces_and_gaps: DataFrame, capacity: int) -> np.ndarray:
    """Return the size histograms of the pending pieces and of the gaps."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, n in (
        pieces_and_gaps.groupBy(F.isnotnull("sequence_id"), "size").count().collect()
    ):
        counts[int(is_gap), size] = n
    return counts


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _min_sequences_needed(n_pending: np.ndarray, n_gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    For each size, the pieces at least that large must fit both by total volume and by count.
    """
    sizes = np.arange(len(n_pending))
    capacity = sizes[-1]
    excess_volume = _reverse_cumsum((n_pending - n_gaps) * sizes)
    cumulative_pieces = _reverse_cumsum(n_pending)
    cumulative_gaps = _reverse_cumsum(n_gaps)
    lower_bound = 0
    for size in np.flatnonzero(n_pending):
        excess_count = cumulative_pieces[size] - cumulative_gaps[size::size].sum()
        lower_bound = max(
            lower_bound,
            -(-excess_volume[size] // capacity),
            -(-excess_count // (capacity // size)),
        )
    return int(lower_bound)


def _plan_slots(
    n_pending: np.ndarray, n_gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number and size of the extra slots to split off a gap, for each gap size.

    Slots are sized for the largest fitting piece that smaller gaps leave unmatched, and their
    number is capped at what the remaining pieces can fill.
    """
    n_extra_slots, slot_sizes = np.zeros((2, len(n_gaps)), np.int64)
    n_remaining = n_pending.copy()
    for size in np.flatnonzero(n_gaps):
        n_fitting = n_remaining[: size + 1]
        if n_fitting.any():
            slot_sizes[size] = np.flatnonzero(n_fitting)[-1]
            n_extra_slots[size] = min(
                size // slot_sizes[size] - 1, (n_fitting.sum() - 1) // n_gaps[size]
            )
            n_unmatched = _reverse_cumsum(n_fitting) - n_gaps[size] * (
                n_extra_slots[size] + 1
            )
            n_fitting[:] = n_unmatched.clip(0, n_fitting)
    return n_extra_slots, slot_sizes


def _match_pieces_to_gaps(
    pieces_and_gaps: DataFrame, n_pending: np.ndarray, n_gaps: np.ndarray
) -> DataFrame:
    """Return each piece with its matched gap, if any, plus the gaps that can still fit a piece."""
    n_extra_slots, slot_sizes = _plan_slots(n_pending, n_gaps)
    min_piece_size = int(np.flatnonzero(n_pending)[0])
    n_slots = np.zeros_like(n_gaps)
    np.add.at(n_slots, np.arange(len(n_gaps)) - n_extra_slots * slot_sizes, n_gaps)
    np.add.at(n_slots, slot_sizes, n_gaps * n_extra_slots)
    slots = (
        pieces_and_gaps.filter(f"sequence_id IS NOT NULL AND size >= {min_piece_size}")
        .withColumns(
            {
                "n_further": _lookup_by_size(n_extra_slots),
                "unit": _lookup_by_size(slot_sizes),
            }
        )
        .withColumn("slot", F.expr("explode(sequence(0, n_further))"))
        .selectExpr(
            "piece",
            "int(if(slot = 0, size - n_further * unit, unit)) AS size",
            "sequence_id",
            "size AS room",
            "slot",
        )
    )
    slots_and_pieces = slots.unionByName(
        pieces_and_gaps.filter("sequence_id IS NULL"), allowMissingColumns=True
    )
    sort_order = [F.desc("size"), F.asc_nulls_last("slot"), "sequence_id", "piece"]
    is_piece = F.col("slot").isNull()
    rank = F.col("rank")
    depth = F.when(
        is_piece, 2 * _lookup_by_size(_reverse_cumsum(n_slots)) - rank + 1
    ).otherwise(rank - 2 * _lookup_by_size(_reverse_cumsum(n_pending) - n_pending))
    depth_window = Window.partitionBy("depth").orderBy("rank")
    matched_gap_cols = {
        name: F.when(is_piece, F.lag(name).over(depth_window)).otherwise(F.col(name))
        for name in ("sequence_id", "room")
    }
    ranked = add_row_numbers(slots_and_pieces, sort_order, "rank").withColumn(
        "depth", depth
    )
    return ranked.withColumns(matched_gap_cols).filter(is_piece | (F.col("slot") == 0))


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to the matched pieces and subtract their sizes from the gaps."""
    is_piece = F.col("slot").isNull()
    sequence_window = Window.partitionBy(F.coalesce("sequence_id", -F.col("rank")))
    used_space = F.sum(F.when(is_piece, F.col("size")).otherwise(0))
    free_space = F.col("room") - used_space.over(
        sequence_window.orderBy(~is_piece, "rank")
    )
    return matched.select(
        "piece",
        F.when(is_piece, F.col("size")).otherwise(free_space).cast("int").alias("size"),
        "sequence_id",
        F.when(is_piece, capacity - free_space - F.col("size")).alias("offset"),
    )


def _lookup_by_size(values: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<long>")[F.col("size")]
