"""Market data jobs composed from operators, models and sources."""
