SELECT model_name, outcome,
    (row_number() OVER (
        PARTITION BY model_name, outcome ORDER BY if(predicted, -p_true, p_true), prediction_id
    ))::INTEGER AS rank_no,
    prediction_id, word1, word2, p_true
FROM usable_predictions
QUALIFY rank_no <= 3
