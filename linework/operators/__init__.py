"""Reusable DataFrame operators.

Each takes a DataFrame plus column names and returns a DataFrame, so the same
operator runs on loaded text and on Parquet tables alike.
"""
