"""Column expressions using only Spark built-in functions. None triggers a job or starts a Python worker."""
