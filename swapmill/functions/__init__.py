"""Column expressions for ids, amounts, timestamps and JSON, using only built-in Spark functions."""
