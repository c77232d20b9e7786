-- The logged predictions that have a label and a probability.
SELECT *,
    p_true > 0.5 AS predicted,
    if(predicted = related, 'T', 'F') || if(predicted, 'P', 'N') AS outcome
FROM prediction_log
WHERE related IS NOT NULL AND NOT isnan(p_true) AND p_true BETWEEN 0 AND 1
