WITH seen AS (
    SELECT head AS lexeme, 'dependent' AS direction, feature, total_count FROM tokens WHERE kept
    UNION ALL
    SELECT lexeme, 'head', head || '-' || label, total_count FROM tokens WHERE kept AND lexeme != ''
), counted AS (
    SELECT lexeme, direction, feature, sum(total_count)::DOUBLE AS freq FROM seen GROUP BY ALL
), expected AS (
    SELECT *,
        freq / count_all_l AS joint,
        (count_l::DOUBLE / count_all_l)
            * (sum(freq) OVER (PARTITION BY direction, feature) / sum(freq) OVER ()) AS chance
    FROM counted
    JOIN lexeme_counts USING (lexeme)
)
SELECT lexeme, direction, feature, freq,
    freq / count_l AS prob,
    log2(joint / chance) AS pmi,
    (joint - chance) / sqrt(chance) AS ttest
FROM expected
