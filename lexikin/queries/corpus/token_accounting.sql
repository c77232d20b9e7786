SELECT file_id,
    CASE
        WHEN head_index = 0 THEN 'root'
        WHEN head IS NULL THEN 'past_end'
        WHEN kept THEN 'kept'
        ELSE 'dropped'
    END AS fate,
    count(*) AS n_tokens,
    sum(total_count)::BIGINT AS weight
FROM tokens
JOIN corpus USING (line_id)
GROUP BY file_id, fate
