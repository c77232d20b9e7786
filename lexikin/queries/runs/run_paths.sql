-- The distinct paths of each run, with the file that each names and whether all of them name one.
SELECT run_name, path, file_id,
    bool_and(file_id IS NOT NULL) OVER (PARTITION BY run_name) AS runnable
FROM (SELECT DISTINCT run_name, unnest(string_split(input_paths, ',')) AS path FROM run_configs)
LEFT JOIN corpus_files USING (path)
WHERE path != ''
