"""Ratings, fitted match models and text scorers."""
