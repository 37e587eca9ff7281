"""Whole jobs over a folder of stored tables; each takes ``(spark, base)`` and returns a DataFrame."""
