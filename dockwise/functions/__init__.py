"""Row-level expressions. Each takes columns or column names and uses only built-in functions."""
