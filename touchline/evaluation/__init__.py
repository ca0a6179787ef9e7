"""Evaluation and hyperparameter tuning for the forecast models and the sentiment scorer."""
