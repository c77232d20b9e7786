SELECT measure_name,
    count(*) FILTER (isfinite(value)) AS n_finite,
    count(*) FILTER (isnan(value)) AS n_nan,
    count(*) FILTER (isinf(value)) AS n_infinite,
    coalesce(avg(value) FILTER (isfinite(value)), 'NaN'::DOUBLE) AS mean_value
FROM measure_names
LEFT JOIN vector_values USING (measure_name)
GROUP BY measure_name
