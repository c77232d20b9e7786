"""Extract the dependency paths that connect pairs of lexemes within corpus lines.

A path goes up from the first token to the lowest common ancestor, then down to the second token.
It is encoded as its steps and the intermediate lexemes: "<nsubj like >dobj". An upward step uses
the dependency label of its source token, and a downward step uses that of its target token.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.functions.columns import checked_sum, evaluate_once
from lexikin.operators import arcs
from lexikin.operators.bloom import BloomFilter
from lexikin.operators.gold import PAIR_KEY, explode_pair_sides
from lexikin.operators.joins import tiled_join
from lexikin.operators.vectors import join_pair_sides
from lexikin.sources.scratch import materialize

# Lines with more candidate lexemes than this are not exploded into all pairwise combinations.
MAX_PAIRED_LEXEMES = 32

# Token indices from a token up to its root. Ends in 0 unless there is a cycle or out-of-range head.
_ANCESTOR_CHAIN_SQL = """
    aggregate(heads, array(token), (chain, unused) -> if(
        element_at(chain, -1) BETWEEN 1 AND size(heads),
        array_append(chain, element_at(heads, element_at(chain, -1))),
        chain
    ))
"""
_LABEL_SQL = "substring(features[token - 1], length(lexemes[token - 1]) + 2)"

# Each step of the path, followed by its target lexeme.
_PATH_STEPS_SQL = f"""
    flatten(concat(
        transform(
            array_except(chain1, chain2),
            token -> array('<' || {_LABEL_SQL}, lexemes[heads[token - 1] - 1])
        ),
        transform(
            reverse(array_except(chain2, chain1)),
            token -> array('>' || {_LABEL_SQL}, lexemes[token - 1])
        )
    ))
"""


def count_paths(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``n_occurrences`` and ``count_path`` for each pair and ``path``.

    ``pairs`` should be materialized. An occurrence is two tokens of a valid line that share a root.
    Only the lexemes from ``get_candidate_trees`` are joined to the pairs; full trees are fetched
    and paths are computed just for the matches.
    """
    pair_counts = materialize(
        explode_pair_sides(pairs).groupBy("lexeme").agg(F.count("*").alias("n_pairs"))
    )
    trees = materialize(
        get_candidate_trees(lines, BloomFilter.of(pair_counts.select("lexeme")))
    )
    tokens_sql = "filter(sequence(1, size(heads)), n -> lexemes[n - 1] = l{})"
    chains = [
        F.expr(f"transform({tokens_sql.format(side)}, token -> {_ANCESTOR_CHAIN_SQL})")
        for side in (1, 2)
    ]
    has_same_root = (
        "element_at(chain1, -1) = 0 AND slice(chain1, -2, 2) = slice(chain2, -2, 2)"
    )
    return (
        materialize(_match_pairs_to_trees(pairs, pair_counts, trees))
        .join(trees, "tree")
        .withColumn("chains2", evaluate_once(chains[1]))
        .withColumn("chain1", F.explode(chains[0]))
        .withColumn("chain2", F.explode("chains2"))
        .filter("chain1[0] != chain2[0]")
        .withColumn(
            "steps",
            evaluate_once(F.expr(f"if({has_same_root}, {_PATH_STEPS_SQL}, null)")),
        )
        .filter("steps IS NOT NULL")
        .withColumn("path", F.expr("array_join(slice(steps, 1, size(steps) - 1), ' ')"))
        .groupBy(*pairs.columns, "path")
        .agg(
            F.sum("n_lines").alias("n_occurrences"),
            checked_sum("weight").alias("count_path"),
        )
    )


def get_candidate_trees(lines: DataFrame, lexeme_filter: BloomFilter) -> DataFrame:
    """Return the distinct parse trees with at least two tokens that pass the Bloom filter.

    ``held`` lists the lexemes of those tokens. All other lines are dropped before the shuffle.
    """
    return (
        arcs.parse_lines(lines.select("line"))
        .withColumn(
            "held", evaluate_once(F.filter("lexemes", lexeme_filter.might_hold))
        )
        .filter("size(held) > 1")
        .groupBy("lexemes", "heads", "features", F.array_distinct("held").alias("held"))
        .agg(F.count("*").alias("n_lines"), checked_sum("total_count").alias("weight"))
        .withColumn(
            "tree", F.expr("unhex(md5(to_json(struct(lexemes, heads, features))))")
        )
    )


def _match_pairs_to_trees(
    pairs: DataFrame, pair_counts: DataFrame, trees: DataFrame
) -> DataFrame:
    """Return one row per pair and ``tree`` that contains both of the pair's lexemes.

    Small trees are exploded into all lexeme combinations and joined to the pairs. Large trees are
    first joined on each pair's more selective lexeme (the one in fewer pairs), so their cost scales
    with the number of pairs instead of quadratically with tree size.
    """
    is_large = F.size("held") > MAX_PAIRED_LEXEMES
    small_tree_matches = (
        trees.filter(~is_large)
        .selectExpr("tree", "held", "explode(held) AS l1")
        .selectExpr("tree", "l1", "explode(held) AS l2")
        .join(pairs, PAIR_KEY)
    )
    large_tree_lexemes = trees.filter(is_large).selectExpr(
        "tree", "explode(held) AS lexeme"
    )
    if large_tree_lexemes.isEmpty():
        return small_tree_matches
    keyed_pairs = join_pair_sides(pairs, pair_counts).selectExpr(
        *pairs.columns,
        "if(n_pairs1 <= n_pairs2, l1, l2) AS lexeme",
        "if(n_pairs1 <= n_pairs2, l2, l1) AS other",
    )
    candidates = tiled_join(
        large_tree_lexemes, keyed_pairs, "lexeme", ["tree"], ["other"]
    )
    large_tree_matches = candidates.join(
        large_tree_lexemes.toDF("tree", "other"), ["tree", "other"]
    )
    return small_tree_matches.unionByName(large_tree_matches.drop("lexeme", "other"))
