"""Row-level functions that take column names or SQL expressions and return a `Column` or a SQL expression."""
