"""Column expressions that Spark does not provide, composed from built-in functions."""
