"""Jobs that read from the warehouse, compose operators and write the results. Every job is safe to rerun."""
