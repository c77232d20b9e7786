SELECT l1, l2, association, kl1, kl2 FROM run_measures
