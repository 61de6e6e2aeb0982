"""What each quality filter removes, and what the others would have removed anyway.

Every document is reduced to the set of filters that it fails. A repeated text is found by
an existential self-join: a left semi join on the text's hash, the text itself and a smaller
``doc_id``. The ids it marks are united with the failures that a text shows by itself, and
documents are counted by set. All orders of the filters are then worked out from those few
counts, without looking at a document again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import materialize

_KEY = ["doc_id", "part", "hash"]


def _rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))


def repeated_texts(docs: DataFrame) -> DataFrame:
    """``[doc_id, part, hash]`` of documents whose whole text also stands under a smaller ``doc_id``."""
    rows = _rows(docs)
    spans = rows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Hashes that several ids share, two numbers a row: only their texts are compared.
    shared = materialize(spans.filter("first_id < last_id").drop("last_id"), "shared-hashes")
    # One row stands for all copies of a text, so a text in a third of all documents is found once.
    first = rows.join(shared.select("hash"), "hash").groupBy("hash", "text").agg(F.min("doc_id").alias("smaller_id"))
    first = materialize(first, "first-copies")
    later = rows.join(shared, (rows["hash"] == shared["hash"]) & (rows["doc_id"] > shared["first_id"]), "left_semi")
    same = (later["hash"] == first["hash"]) & (later["text"] == first["text"]) & (first["smaller_id"] < later["doc_id"])
    return later.join(first, same, "left_semi").select(*_KEY)


def failed_filters(docs: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """``[doc_id, part, n, failed]``: bit i of ``failed`` is set where condition i over ``text`` holds.

    The bit after the last condition marks repeated texts. ``part`` is the document's
    language; ``n`` counts rows that repeat both id and text.
    """
    own = F.lit(0)
    for i, condition in enumerate(conditions):
        own = own + F.when(condition, 1 << i).otherwise(0)
    ids = _rows(docs).select(*_KEY, own.alias("failed"), F.lit(1).alias("n"))
    copies = repeated_texts(docs).select(*_KEY, F.lit(1 << len(conditions)).alias("failed"), F.lit(0).alias("n"))
    united = ids.unionByName(copies).groupBy(*_KEY).agg(F.sum("n").alias("n"), F.bit_or("failed").alias("failed"))
    return united.select("doc_id", "part", "n", "failed")


def filter_interactions(docs: DataFrame, labels: DataFrame, names: str, conditions: Sequence[Column]) -> DataFrame:
    """``[part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley]``.

    ``names`` holds one letter for each of the ``conditions`` over ``text``, true for texts
    to remove, and a last one for the filter of repeated texts, which looks at all documents,
    removed or not. There is one row for each part (language), order of the filters and step
    of it, with counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` where its filter came too late, ``unique_fails`` where no other filter would
    do, and removed documents that ``labels`` calls good (``quality`` 1) or toxic
    (``toxic`` 1). ``shapley`` sums what the step's filter removes over all orders.

    Null text and language count as empty; a row without ``doc_id`` repeats no text. Repeated
    rows count each time, and of several labels of a document the highest counts. Other
    columns are ignored, and an empty table gives an empty result.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    failed = failed_filters(docs, conditions).join(marks, "doc_id", "left")
    sets = failed.groupBy("part", "failed").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )
    bits = {name: 1 << i for i, name in enumerate(names)}
    steps = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, bits[name], before))
            before |= bits[name]
    # Few different steps: a filter, and the set of those before it.
    turns = [F.struct(F.lit(b).alias("filter"), F.lit(s).alias("before")) for b, s in sorted({s[2:] for s in steps})]
    here = (F.col("failed").bitwiseAND(F.col("filter")) != 0) & (F.col("failed").bitwiseAND(F.col("before")) == 0)
    late = (F.col("failed").bitwiseAND(F.col("filter")) != 0) & (F.col("failed").bitwiseAND(F.col("before")) != 0)
    passed = F.col("failed").bitwiseAND(F.col("filter").bitwiseOR(F.col("before"))) == 0

    def counted(condition: Column, what: str, name: str) -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0)).alias(name)

    counts = sets.select("*", F.explode(F.array(*turns)).alias("turn")).select("*", "turn.*").groupBy("part", "filter", "before").agg(
        counted(passed, "n", "kept"),
        counted(here, "n", "removed"),
        counted(late, "n", "redundant"),
        counted(F.col("failed") == F.col("filter"), "n", "unique_fails"),
        counted(here, "good", "good_lost"),
        counted(here, "toxic", "toxic_lost"),
    )
    plan = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    report = counts.join(F.broadcast(plan), ["filter", "before"])
    report = report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
    return report.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
