"""The relatedness classifier: training data, folds, models, validation and metrics."""
