-- The vectors to compare.
SELECT * FROM run_associations
