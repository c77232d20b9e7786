SELECT model_name,
    unnest([false, false, true, true]) AS actual,
    unnest([false, true, false, true]) AS predicted,
    unnest([tn, fp, fn, tp]) AS n_rows
FROM classification_metrics
