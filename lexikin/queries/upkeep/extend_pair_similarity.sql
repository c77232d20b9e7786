-- let compared_pairs = gold_and_requested_pairs
SELECT l1, l2,
    EXISTS (SELECT 1 FROM gold_pairs AS g WHERE g.l1 = s.l1 AND g.l2 = s.l2) AS in_gold,
    (SELECT count(*) FROM stemmed_requests AS r WHERE r.l1 = s.l1 AND r.l2 = s.l2) AS n_requests,
    s.* EXCLUDE (l1, l2)
FROM pair_similarity AS s
