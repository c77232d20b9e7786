SELECT root,
    count(*) AS n_lines,
    sum(len(lexemes))::BIGINT AS n_tokens,
    sum(total_count)::BIGINT AS total_count,
    count(*) / sum(count(*)) OVER () AS line_share
FROM reformat_arcs
GROUP BY root
