SELECT * FROM run_associations WHERE count_f >= 50
