SELECT model_name,
    least(floor(p_true * 10), 9)::INTEGER AS bin_no,
    count(*) AS n_rows,
    avg(p_true) AS mean_p_true,
    avg(related::DOUBLE) AS related_share
FROM usable_predictions
GROUP BY model_name, bin_no
