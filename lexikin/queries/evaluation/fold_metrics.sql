SELECT model_name, fold,
    count(outcome) AS instances,
    count(*) FILTER (outcome = 'TN') AS tn,
    count(*) FILTER (outcome = 'FP') AS fp,
    count(*) FILTER (outcome = 'FN') AS fn,
    count(*) FILTER (outcome = 'TP') AS tp,
    100 * (tp + tn)::DOUBLE / instances AS accuracy_pct,
    tp::DOUBLE / (tp + fp) AS precision_true,
    tp::DOUBLE / (tp + fn) AS recall_true,
    2 * precision_true * recall_true / (precision_true + recall_true) AS f1
FROM (SELECT DISTINCT model_name, fold FROM prediction_log)
LEFT JOIN usable_predictions USING (model_name, fold)
GROUP BY model_name, fold
