"""Mix document sources to target weights.

Every document gets a hash-random key. Within a source the keys are cut into
ranges, word counts are summed per range, and running sums over the ranges find
the one range where the source's budget ends; only that range is sorted to find
the exact document. A source is thus described by how often it is repeated
whole and by the key at which its last pass stops, and documents are chosen
where they are read, without moving their texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import materialize

#: Documents in one key range of a source, on average.
RANGE_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycle_weights(weights: Sequence[float]) -> Callable[[list[str | None]], list[float]]:
    """Weigh sources, ordered by code point with null last, by repeating ``weights``."""

    def weigh(sources: list[str | None]) -> list[float]:
        order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
        out = [0.0] * len(sources)
        for rank, i in enumerate(order):
            out[i] = float(weights[rank % len(weights)])
        return out

    return weigh


def share_out(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Divide the sum of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a full source cannot take is shared among the others by weight, until
    none is above its limit. Sources of weight 0 get nothing.
    """
    limits = [float(max_repeats * n) for n in sizes]
    targets = [0.0] * len(sizes)
    open_, left = {i for i, w in enumerate(weights) if w > 0}, float(sum(sizes))
    while open_ and left > 0:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > limits[i]}
        for i in full or open_:
            targets[i] = limits[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(limits[i] for i in full)
        open_ -= full
    return targets


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def _cuts(rows: DataFrame, weigh: Callable, max_repeats: float) -> DataFrame:
    """Per source: its size, target, whole passes, and where the last pass ends."""
    spark = rows.sparkSession
    # One row per source: a mix names its sources, so this list is small by nature.
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes = [r["size"] for r in sources]
    targets = share_out(sizes, weigh([r["source"] for r in sources]), max_repeats)
    plan = [
        (r["source"], r["size"], t, *(divmod(round(t), r["size"]) if r["size"] else (0, 0)))
        for r, t in zip(sources, targets, strict=True)
    ]
    plan = F.broadcast(
        spark.createDataFrame(plan, "source string, source_size long, target double, passes long, rest long")
    )
    bits = max(0, math.ceil(math.log2(max(1, sum(r["n"] for r in sources)) / RANGE_ROWS)))
    ranged = rows.withColumn("range", F.shiftright("draw", 64 - bits) if bits else F.lit(0).cast("long"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .filter("rest > start and rest <= start + words")
        .select("_s", F.col("range").alias("_r"), "start", "rest")
    )
    # Equal draws are the same document delivered again; they share what is left.
    step = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        ranged.join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_r")))
        .groupBy("source", "draw", "start", "rest").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        .withColumn("start", F.col("start") + F.coalesce(F.sum("words").over(step), F.lit(0)))
        .filter("rest > start and rest <= start + words")
        .select(F.col("source").alias("_s"), F.col("draw").alias("cut"), F.expr("(rest - start) div n").alias("part"))
    )
    return plan.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "rest")


def _joined(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    cuts = cuts.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(cuts), rows["source"].eqNullSafe(cuts["_source"])).drop("_source")


def mix_sources(docs: DataFrame, weigh: Callable, max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """``[doc_id, size, source_size, target, taken]``, one row per document.

    The mix holds as many words as ``docs``, shared over sources by the weights
    that ``weigh`` gives the list of source names; no source is repeated more than
    ``max_repeats`` times. ``taken`` counts the document's words in the mix over
    all passes; the document at the cut gives only the words still missing, so
    each source meets its target to the word (rows repeated in full share the cut
    and may miss it by their number). The same rows and seed give the same mix.

    A null source is a source of its own; null and blank texts have size 0 and
    take nothing. Other columns are ignored; an empty table gives an empty result.
    """
    rows = materialize(
        docs.select("doc_id", "source", _draw(seed).alias("draw"), word_count(F.col("text")).alias("size")), "draws"
    )
    taken = F.expr("size * passes + case when draw < cut then size when draw = cut then part else 0 end")
    return _joined(rows, materialize(_cuts(rows, weigh, max_repeats), "cuts")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )


def mixed_documents(docs: DataFrame, weigh: Callable, max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as its source is passed over.

    The document at a source's cut is taken whole, so a source may exceed its
    target by less than one document. Documents without words add nothing and go.
    """
    rows = materialize(docs.select("source", _draw(seed).alias("draw"), word_count(F.col("text")).alias("size")), "draws")
    cuts = materialize(_cuts(rows, weigh, max_repeats), "cuts").select(
        F.col("source").alias("_source"), F.col("passes").alias("_passes"), F.col("cut").alias("_cut")
    )
    times = F.expr("cast(_passes + if(_draw <= _cut, 1, 0) as int)")
    return (
        docs.withColumn("_draw", _draw(seed)).filter(word_count(F.col("text")) > 0)
        .join(F.broadcast(cuts), docs["source"].eqNullSafe(F.col("_source")))
        .withColumn("_times", F.coalesce(times, F.col("_passes").cast("int")))
        .withColumn("_pass", F.explode(F.array_repeat(F.lit(0), F.col("_times"))))
        .select(*[docs[c] for c in docs.columns])
    )
