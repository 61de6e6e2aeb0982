"""Structured Streaming versions of the running aggregates.

Streams read a folder of Parquet files of line rows (new files are new
input) and keep a result table current after every micro-batch. State and
progress live in the query's checkpoint folder, so a stopped query restarts
where it left off, neither losing nor double-counting a line.
"""
