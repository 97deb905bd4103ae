"""Column expressions that use only built-in Spark functions, so rows are never serialized to Python."""
