"""Data quality checks. Each returns per-league results; `results.enforce_checks` handles failures."""
