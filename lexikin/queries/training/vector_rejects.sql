SELECT vector_id, file_name,
    if(well_formed, 'unlabelled', 'malformed') AS reason,
    if(well_formed, l1, NULL) AS l1,
    if(well_formed, l2, NULL) AS l2
FROM checked_vectors
WHERE vector_id NOT IN (SELECT vector_id FROM label_pairs)
