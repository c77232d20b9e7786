-- The well-formed "year,count" fields of the lines.
SELECT line_id, left(entry, 4)::INTEGER AS year, substring(entry, 6)::BIGINT AS n
FROM (
    SELECT line_id,
        unnest([f FOR f IN fields[4:] IF regexp_full_match(f, '[0-9]{4},[0-9]{1,12}')]) AS entry
    FROM checked_lines
)
