WITH errors AS (
    SELECT model_name,
        avg(related::DOUBLE) AS q,
        avg(abs(p_true - related::DOUBLE)) AS absolute_error,
        sqrt(avg(pow(p_true - related::DOUBLE, 2))) AS root_error
    FROM usable_predictions
    GROUP BY model_name
)
SELECT model_name, instances,
    2 * (tp * tn - fp * fn)::DOUBLE / ((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)) AS kappa,
    coalesce(absolute_error, 'NaN'::DOUBLE) AS mae,
    coalesce(root_error, 'NaN'::DOUBLE) AS rmse,
    coalesce(100 * mae / (2 * q * (1 - q)), 'NaN'::DOUBLE) AS rae_pct,
    coalesce(100 * rmse / sqrt(q * (1 - q)), 'NaN'::DOUBLE) AS rrse_pct
FROM classification_metrics
LEFT JOIN errors USING (model_name)
