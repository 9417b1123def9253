"""DataFrame operators: dedup, validation, history, reports, metrics, models."""
