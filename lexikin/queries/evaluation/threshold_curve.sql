WITH cuts AS (
    SELECT DISTINCT model_name,
        abs(p_true) AS threshold,
        count(*) FILTER (related) OVER above AS tp,
        count(*) FILTER (NOT related) OVER above AS fp,
        count(*) FILTER (related) OVER (PARTITION BY model_name) AS r
    FROM usable_predictions
    WINDOW above AS (PARTITION BY model_name ORDER BY p_true DESC)
)
SELECT model_name, threshold, tp, fp,
    tp::DOUBLE / (tp + fp) AS precision_true,
    tp::DOUBLE / r AS recall_true,
    2 * tp::DOUBLE / (tp + fp + r) AS f1,
    row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM cuts
