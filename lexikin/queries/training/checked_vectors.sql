-- Each vector line with content, split into its stems and values.
SELECT vector_id, file_name, part.l1, part.l2,
    string_split(part.listed, ', ') AS texts,
    len(texts) = 24 AND list_bool_and([
        regexp_full_match(t, 'NaN|-?Infinity|-?[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?') FOR t IN texts
    ]) AS well_formed
FROM (
    SELECT *,
        regexp_extract(line, '^<([^,\t]+),([^,\t]+)>\t\[(.*)\]$', ['l1', 'l2', 'listed']) AS part
    FROM vector_lines
    WHERE line != '' AND file_name != '_SUCCESS'
)
