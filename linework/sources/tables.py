"""Parquet line tables.

Line tables hold one row per line of an input file: ``line_id``, ``path``,
``byte_offset`` and ``line`` (the corpus table adds ``written_at`` and
``arrived_at``). The corpus may deliver a line more than once; the copies
share their ``line_id`` and all other values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources.fs import stored_bytes

#: Stored bytes of a table of which one task takes the rows when they are dealt out by id.
TASK_BYTES = 8 << 20


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def tasks_for(spark: SparkSession, path: str) -> int | None:
    """Tasks that the large table at ``path`` needs so that each takes a bounded share of it; None leaves it to Spark.

    Spark's own number does not follow the size of the table, so the words of one task's
    lines, which are counted in memory, would grow with the corpus.
    """
    tasks = -(-stored_bytes(spark, path) // TASK_BYTES)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def dealt_by(df: DataFrame, column: str | Sequence[str], tasks: int | None = None) -> DataFrame:
    """The rows of ``df``, equal values of ``column`` (one or several) in the same one of ``tasks`` tasks."""
    columns = [column] if isinstance(column, str) else column
    return df.repartition(tasks, *columns) if tasks else df.repartition(*columns)


def unique_by_id(df: DataFrame, id_col: str = "line_id", *, skip_null: str | None = None,
                 tasks: int | None = None) -> DataFrame:
    """Keep one row per ``id_col``.

    Copies of a row share the id and every other value, so keeping one row
    per id is the same as keeping distinct rows of the selected columns.
    Rows are hash-partitioned on the id alone (copies are rare and far
    apart, so a map-side combine would only build hash tables), and the
    distinct rows are then found inside each partition with a hash
    aggregation, where a per-id ``first()`` of a text column would need
    sorting. When ``skip_null`` names a column, rows where it is null are
    dropped first, which lets the filter reach the scan and shrinks the
    shuffle.
    """
    if id_col not in df.columns:
        raise ValueError(f"{id_col} is not a column")
    if skip_null is not None:
        df = df.filter(F.col(skip_null).isNotNull())
    return dealt_by(df, id_col, tasks).distinct()
