"""Reporting tables for a site or dashboard, computed for all clubs and weeks at once. Sort order is stored in a column."""
