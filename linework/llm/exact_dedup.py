"""Exact copies found by progressive refinement.

Rows are first grouped by text length, then by a hash of the text's start;
only texts that still share a group are hashed in full. The grouping keys are
aggregated before they are shuffled and texts never move, so one text held by a
third of all rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.drop_rows import without
from linework.session import materialize

PREFIX_CHARS = 256
#: Most repeated (length, prefix) keys that are sent to every task, about 30 MB.
MAX_BROADCAST_KEYS = 1_000_000


def _text_keys(text: Column) -> tuple[Column, Column]:
    return F.octet_length(text).alias("_bytes"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("_start")


def mark_copies(docs: DataFrame, carry: Sequence[Column] = (), max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """One row per document: ``[doc_id, <carry>, full_hash, keep_id, group_size, kept]``.

    Texts are equal when identical; null counts as empty. Of equal texts the row
    with the largest ``doc_id`` stays. ``full_hash`` is the text's SHA-256, null
    where length and start already tell the text apart from all others. ``carry``
    holds further expressions over the document's columns.

    Rows that repeat a ``doc_id`` together with its text count in ``group_size``
    and are all marked as kept; a group without any ``doc_id`` has a null
    ``keep_id``. Other columns of ``docs`` are ignored. An empty table gives an
    empty result.

    The repeated (length, start) keys go to every task up to ``max_keys`` of them.
    Beyond that every text is hashed in full where it is read, which moves no text
    and finds the same groups.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = docs.select(*_text_keys(text))
    repeated = materialize(
        keys.groupBy("_bytes", "_start").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"), "repeated-keys"
    )
    rows = docs.select("doc_id", *carry, *_text_keys(text), text.alias("_text"))
    full = F.sha2("_text", 256)
    if repeated.count() <= max_keys:
        shared = F.broadcast(repeated.withColumn("_shared", F.lit(True)))
        rows = rows.join(shared, ["_bytes", "_start"], "left")
        full = F.when(F.col("_shared"), full)
    rows = materialize(rows.withColumn("full_hash", full).drop("_bytes", "_start", "_text", "_shared"), "text-hashes")
    groups = (
        rows.filter(F.col("full_hash").isNotNull())
        .groupBy("full_hash")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    # Stored, so that Spark can split the rows of one frequent text over tasks when it joins.
    groups = materialize(groups, "text-groups")
    alone = rows.filter(F.col("full_hash").isNull()).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    marked = rows.filter(F.col("full_hash").isNotNull()).join(groups, "full_hash").unionByName(alone)
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, all columns as they were.

    The row with the largest ``doc_id`` stays; of rows that repeat both
    ``doc_id`` and text, any one.
    """
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    carried = F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash")
    marked = mark_copies(docs, carry=[carried]).filter("group_size > 1")
    # A row is told by its id together with its text, as ids may repeat.
    marked = marked.groupBy(F.col("doc_id").alias("_id"), "_hash", "kept").agg(F.count(F.lit(1)).alias("_n"))
    marked = materialize(marked.filter("not kept or _n > 1"), "marked-copies")
    listed = marked.select("_id", "_hash")
    same = docs["doc_id"].eqNullSafe(listed["_id"]) & (text_hash == listed["_hash"])
    left = without(docs, listed, same)
    delivered_again = marked.filter("kept").select("_id", "_hash")
    if delivered_again.isEmpty():
        return left
    again = docs["doc_id"].eqNullSafe(delivered_again["_id"]) & (text_hash == delivered_again["_hash"])
    return left.unionByName(docs.join(delivered_again, again, "left_semi").dropDuplicates(["doc_id", "text"]))
