"""DataFrame operators: corpus preparation, features, splits, models, metrics and profiles."""
