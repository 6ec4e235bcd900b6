"""Machine learning models for scoring and forecasting."""
