"""Leave out listed documents without moving the texts of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most listed rows that are sent to every task, about 50 MB at two numbers a row.
MAX_BROADCAST_ROWS = 1_000_000


def without(docs: DataFrame, listed: DataFrame, same: Column, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``docs`` that match no row of ``listed``, a stored table of one or two numbers a row.

    Up to ``max_rows`` the list goes to where the documents are read; a longer one is
    joined by a shuffle of both sides.
    """
    if listed.count() <= max_rows:
        listed = F.broadcast(listed)
    return docs.join(listed, same, "left_anti")
