"""Column expressions for strings, money and dates, using only built-in Spark functions."""
