"""Column expressions for parsing, month arithmetic, text handling and error metrics."""
