"""Ready-made queries over the line tables.

Every query is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the Parquet tables (``<root>/<table>.parquet``). Jobs that
write text folders also take their output folder.
"""
