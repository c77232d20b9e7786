"""Sparse vector tables, and joins that align the two vectors of a pair by feature.

A *vectors* table has one row per ``lexeme`` and ``feature`` and any number of value columns, so
no row or task has to hold a whole vector. A *pairs* table has distinct rows of ``l1, l2``.
Both are scanned more than once here and should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.operators.gold import PAIR_KEY, vocabulary
from lexikin.operators.joins import TILE_ROWS
from lexikin.operators.ordering import add_running_totals
from lexikin.session import get_shuffle_partitions
from lexikin.sources.scratch import materialize
from lexikin.sources.tables import COMPACT_CODEC

MAX_FEATURES_PER_SEGMENT = 4096

# Upper bound on the average number of features per hash segment when joining two vectors.
HASHED_SEGMENT_FEATURES = 512

_ROLES = ["shorter", "longer"]
_ORIENTED_COLUMNS = ["swapped", *_ROLES]
_ROUTING_COLUMNS = [*_ORIENTED_COLUMNS, "shorter_segment", "longer_segment"]


def value_columns(vectors: DataFrame) -> list[str]:
    """Return the names of the value columns."""
    return [name for name in vectors.columns if name not in ("lexeme", "feature")]


def compute_vector_sizes(vectors: DataFrame) -> DataFrame:
    """Return a materialized table of ``n_features`` per lexeme."""
    return materialize(vectors.groupBy("lexeme").agg(F.count("*").alias("n_features")))


def filter_vectors_by_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Keep only the vectors of lexemes that appear in the pairs."""
    return vectors.join(materialize(vocabulary(pairs)), "lexeme", "left_semi")


def join_pair_sides(
    pairs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up both lexemes of each pair. Added columns get the suffix 1 for l1 and 2 for l2."""
    pair_cols = pairs.columns
    values = value_columns(lookup_df)
    for side in (1, 2):
        aliased_cols = [f"{name} AS {name}{side}" for name in values]
        pairs = pairs.join(
            lookup_df.selectExpr(f"lexeme AS l{side}", *aliased_cols), f"l{side}", how
        )
    return pairs.selectExpr(
        *pair_cols, *[f"{name}{side}" for side in (1, 2) for name in values]
    )


def join_shared_features(
    pairs: DataFrame, vectors: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return one row per pair and shared feature, with the values of sides 1 and 2.

    The shorter vector's features are looked up in the longer one, so the cost of a pair scales with
    its shorter side. Its rows stay co-located, so per-pair sums are mostly aggregated map-side.
    """
    vector_join = _SegmentedVectorJoin(
        pairs.select(*PAIR_KEY), vectors, sizes, every_segment=False
    )
    probed = vector_join.probed().filter("size(array_intersect(hashes, probes)) > 0")
    aligned = vector_join.lined_up(
        probed, "array_intersect(found.feature, entries.feature)"
    )
    return _to_side_columns(aligned, value_columns(vectors), "{}").drop("has1", "has2")


def align_features(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return one row per pair and feature present on either side. These rows are never shuffled.

    ``has1`` and ``has2`` flag which sides have the feature; values on a missing side are 0.
    """
    sizes = compute_vector_sizes(vectors)
    vector_join = _SegmentedVectorJoin(
        pairs.select(*PAIR_KEY).distinct(), vectors, sizes, every_segment=True
    )
    probed = vector_join.probed()
    unmatched_longer = (
        probed.select(
            *_ORIENTED_COLUMNS, "probes", F.explode("entries").alias("of_longer")
        )
        .filter("NOT array_contains(probes, hash(of_longer.feature))")
        .select(*_ORIENTED_COLUMNS, "of_longer.feature", "of_longer")
    )
    shorter_features = "filter(entries.feature, f -> pmod(hash(f), longer.n_segments) = longer_segment)"
    probed_features = vector_join.lined_up(
        probed, f"array_union({shorter_features}, found.feature)"
    )
    aligned = probed_features.unionByName(unmatched_longer, allowMissingColumns=True)
    return _to_side_columns(aligned, value_columns(vectors), "coalesce({}, 0)")


def pack_vectors(
    vectors: DataFrame, segment_size: int = MAX_FEATURES_PER_SEGMENT
) -> DataFrame:
    """Collect each lexeme's vector into ``entries``, an array sorted by feature.

    To bound the row size, a vector with more than ``segment_size`` features is split across rows,
    with ``first_feature_no`` marking where each starts. Only these vectors need their features
    numbered first; all others are collected in a single shuffle.
    """
    materialized = materialize(vectors, compression=COMPACT_CODEC)
    sizes = compute_vector_sizes(materialized)
    fits_segment = F.col("n_features") <= segment_size
    entry = F.struct("feature", *value_columns(vectors))
    entries = F.sort_array(F.collect_list(entry)).alias("entries")
    short_vectors = (
        materialized.join(sizes.filter(fits_segment), "lexeme")
        .groupBy("lexeme", "n_features")
        .agg(entries)
        .selectExpr("lexeme", "1L AS first_feature_no", "n_features", "entries")
    )
    if sizes.filter(~fits_segment).isEmpty():
        return short_vectors
    long_vectors = materialized.join(
        materialize(sizes.filter(~fits_segment)), "lexeme", "left_semi"
    )
    numbered = add_running_totals(
        long_vectors, ["lexeme"], ["feature"], {"feature_no": F.lit(1)}
    )
    return short_vectors.unionByName(
        numbered.groupBy(
            "lexeme", F.expr(f"(feature_no - 1) div {segment_size} AS segment")
        )
        .agg(
            F.min("feature_no").alias("first_feature_no"),
            F.max("feature_no_total").alias("n_features"),
            entries,
        )
        .drop("segment")
    )


def unpack_vectors(packed: DataFrame) -> DataFrame:
    """Restore the input rows of ``pack_vectors``, adding ``feature_no`` and ``n_features``."""
    values = packed.schema["entries"].dataType.elementType.names[1:]
    return packed.select(
        "*", F.posexplode("entries").alias("position", "entry")
    ).selectExpr(
        "lexeme",
        "entry.feature",
        "first_feature_no + position AS feature_no",
        "n_features",
        *[f"entry.{name}" for name in values],
    )


class _SegmentedVectorJoin:
    """Joins the two vectors of each pair without replicating either vector per pair.

    Each vector is hash-partitioned by feature into a power-of-two number of *segments*, so a
    segment of the longer vector matches only one segment of the shorter. The shorter side's hashes
    are used as ``probes``, and the longer side's matching entries are returned in ``found``. Hashes
    can collide, so matches are confirmed by comparing the features themselves.

    To handle skew, a lexeme's pairs in each role (shorter or longer) are salted into *bands*, each
    with its own replica of the segments. The band count keeps lookups per replica near
    ``TILE_ROWS``. Unless ``every_segment`` is set, a short vector probes only a few segments of a
    long one, so replication scales with the number of probes, and not with a general term's pair
    count times its feature count.
    """

    def __init__(
        self,
        pairs: DataFrame,
        vectors: DataFrame,
        sizes: DataFrame,
        every_segment: bool,
    ):
        self._every_segment = every_segment
        oriented_pairs = _orient_pairs_by_size(pairs, sizes)
        probed_fraction = (
            "1D" if every_segment else "least(n_probes / longer.n_segments, 1D)"
        )
        lookups_sql = f"stack(2, shorter, 1D, 0D, longer, 0D, {probed_fraction}) AS (side, shorter, longer)"
        band_cols = {role: f"{role}_bands" for role in _ROLES}
        layouts = materialize(
            oriented_pairs.selectExpr(lookups_sql)
            .groupBy("side.lexeme", "side.n_segments")
            .agg(
                *[
                    F.expr(f"int(ceil(sum({role}) / {TILE_ROWS})) AS {name}")
                    for role, name in band_cols.items()
                ]
            )
        )
        segment = F.expr("pmod(hash(feature), n_segments) AS segment")
        self._segments = materialize(
            vectors.join(layouts, "lexeme")
            .groupBy("lexeme", *band_cols.values(), segment)
            .agg(
                F.collect_list(F.struct("feature", *value_columns(vectors))).alias(
                    "entries"
                )
            ),
            compression=COMPACT_CODEC,
        ).withColumn("hashes", F.expr("transform(entries.feature, f -> hash(f))"))
        self._pairs = oriented_pairs
        for role, n_bands in band_cols.items():
            band = F.expr(
                f"coalesce(pmod(hash(shorter.lexeme, longer.lexeme), {n_bands}), 0)"
            )
            self._pairs = (
                self._pairs.withColumn("lexeme", F.col(f"{role}.lexeme"))
                .join(
                    layouts.filter(f"{n_bands} > 1").select("lexeme", n_bands),
                    "lexeme",
                    "left",
                )
                .withColumn(role, F.col(role).withField("band", band))
                .select(*_ORIENTED_COLUMNS)
            )

    def probed(self) -> DataFrame:
        """Join each pair to its longer side's probed segments, or to all with ``every_segment``."""
        shorter_segments = self._pairs.withColumn(
            "shorter_segment", F.expr("explode(sequence(0, shorter.n_segments - 1))")
        )
        target_segments_sql = (
            "sequence(shorter_segment, longer.n_segments - 1, shorter.n_segments)"
            if self._every_segment
            else "array_distinct(transform(hashes, h -> pmod(h, longer.n_segments)))"
        )
        probes_sql = (
            "filter(hashes, h -> pmod(h, longer.n_segments) = longer_segment) AS probes"
        )
        probe_df = (
            self._with_segment(shorter_segments, "shorter", "hashes")
            .withColumn("longer_segment", F.explode(F.expr(target_segments_sql)))
            .selectExpr(*_ROUTING_COLUMNS, probes_sql)
        )
        return self._with_segment(probe_df, "longer", "hashes", "entries")

    def lined_up(self, probed: DataFrame, features: str) -> DataFrame:
        """Explode the ``features`` SQL expression and add each side's entry, or null if absent."""
        found_sql = """
            if(
                size(array_distinct(hashes)) = size(hashes),
                transform(
                    array_intersect(hashes, probes),
                    h -> entries[int(array_position(hashes, h)) - 1]
                ),
                filter(entries, entry -> array_contains(probes, hash(entry.feature)))
            ) AS found
        """
        return (
            self._with_segment(
                probed.selectExpr(*_ROUTING_COLUMNS, found_sql), "shorter", "entries"
            )
            .selectExpr(
                "*",
                "entries.feature AS own_features",
                "found.feature AS found_features",
            )
            .withColumn("feature", F.explode(F.expr(features)))
            .selectExpr(
                *_ORIENTED_COLUMNS,
                "feature",
                "get(entries, int(array_position(own_features, feature)) - 1) AS of_shorter",
                "get(found, int(array_position(found_features, feature)) - 1) AS of_longer",
            )
        )

    def _with_segment(self, df: DataFrame, role: str, *array_cols: str) -> DataFrame:
        """Add the given array columns of one side's segment. They are empty if it has no features."""
        join_keys = ["lexeme", "segment", "band"]
        n_partitions = get_shuffle_partitions(df.sparkSession)
        keyed_df = df.selectExpr(
            "*", f"{role}.lexeme", f"{role}_segment AS segment", f"{role}.band"
        )
        replicas = (
            self._segments.selectExpr(
                "lexeme", "segment", f"{role}_bands AS n_bands", *array_cols
            )
            .filter("n_bands > 0")
            .selectExpr(
                "lexeme",
                "segment",
                "explode(sequence(0, n_bands - 1)) AS band",
                *array_cols,
            )
        )
        # Array processing dominates the cost, so prevent partition coalescing and broadcast joins.
        joined = keyed_df.repartition(n_partitions, *join_keys).join(
            replicas.repartition(n_partitions, *join_keys).hint("merge"),
            join_keys,
            "left",
        )
        return joined.select(
            *df.columns, *[F.coalesce(c, F.array()).alias(c) for c in array_cols]
        )


def _orient_pairs_by_size(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Materialize each pair's ``shorter`` and ``longer`` side, along with its ``n_probes``."""
    log2_segments = (
        f"int(ceil(log2(greatest(n_features{{}} / {HASHED_SEGMENT_FEATURES}, 1))))"
    )
    side1, side2 = (
        f"struct(l{side} AS lexeme, shiftleft(1, {log2_segments.format(side)}) AS n_segments)"
        for side in (1, 2)
    )
    return materialize(
        join_pair_sides(pairs, sizes.select("lexeme", "n_features")).selectExpr(
            "coalesce(n_features1, 0) > coalesce(n_features2, 0) AS swapped",
            f"if(swapped, {side2}, {side1}) AS shorter",
            f"if(swapped, {side1}, {side2}) AS longer",
            "coalesce(if(swapped, n_features2, n_features1), 0) AS n_probes",
        )
    )


def _to_side_columns(
    aligned: DataFrame, values: list[str], value_template: str
) -> DataFrame:
    """Map the entries of the shorter and longer vectors back to columns for sides 1 and 2."""
    roles = {1: ("longer", "shorter"), 2: ("shorter", "longer")}

    def build_side_expr(side: int, template: str) -> str:
        return f"if(swapped, {', '.join(map(template.format, roles[side]))})"

    return aligned.selectExpr(
        *[f"{build_side_expr(side, '{}.lexeme')} AS l{side}" for side in roles],
        "feature",
        *[
            f"{build_side_expr(side, 'of_{} IS NOT NULL')} AS has{side}"
            for side in roles
        ],
        *[
            f"{value_template.format(build_side_expr(side, 'of_{}.' + value))} AS {value}{side}"
            for side in roles
            for value in values
        ],
    )
