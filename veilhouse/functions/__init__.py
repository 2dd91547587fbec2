"""Column expressions and SQL fragments that use only Spark built-in functions (no UDFs)."""
