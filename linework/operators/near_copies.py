"""Near copies among files: an exact join of similar sets.

A file is the set of its word shingles (runs of ``width`` adjacent words in a line), and two
files are as similar as their sets: common shingles over all shingles of both (Jaccard).
Files with equal sets are told by one digest each and stand behind the first of them.

Shingles are ordered from rare to common. All shingles that two similar files share come at
or after the first one they share, so that one still has enough of either file's shingles
after it. Only the shingles for which this holds are joined, mostly rare ones, and a match
becomes a candidate only if enough could follow in both files. Candidates are then counted
in full. No pair is lost, and a passage that most files repeat pairs none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.text import has_word, words
from linework.session import materialize

#: Room for rounding where sizes are compared with shares of sizes.
SLACK = 1e-6


def shingles(lines: DataFrame, doc: str = "doc", text: str = "line", width: int = 5) -> DataFrame:
    """``[doc, shingle]``: each run of ``width`` words in a line (shorter lines whole).

    The runs come from zipping the word array with itself shifted by
    1..width-1, so each line's words are split a fixed number of times,
    however long the line.
    """
    w = F.col("_w")
    n = F.size(w)
    shifted = [w.alias("a0")] + [F.slice(w, k + 1, F.greatest(n, F.lit(1))).alias(f"a{k}") for k in range(1, width)]
    full = F.filter(F.arrays_zip(*shifted), lambda t: t[f"a{width - 1}"].isNotNull())
    grams = F.transform(full, lambda t: F.concat_ws(" ", *[t[f"a{k}"] for k in range(width)]))
    whole = F.array(F.array_join(w, " "))
    split = lines.filter(has_word(text)).select(F.col(doc).alias("doc"), words(text).alias("_w"))
    return split.select("doc", F.explode(F.when(n >= width, grams).otherwise(whole)).alias("shingle"))


def _equal_sets(items: DataFrame) -> DataFrame:
    """``[doc, n, first]``: each file's number of shingles and the first file with the same ones."""
    digest = ["n", "mixed", "mixed_again"]
    sets = items.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor("item").alias("mixed"),
        F.bit_xor(F.xxhash64("item")).alias("mixed_again"),
    )
    sets = materialize(sets, "shingle-sets")
    first = sets.groupBy(*digest).agg(F.min("doc").alias("first"))
    return materialize(sets.join(first, digest).select("doc", "n", "first"), "equal-sets")


def _candidates(shared: DataFrame, min_similarity: float) -> DataFrame:
    """``[doc, copy_of]``: pairs that can be similar, from ``[doc, n, item, files, slot]``."""
    slots = shared.groupBy("doc", "n", "files", "slot").agg(F.count(F.lit(1)).alias("here"))
    from_here = Window.partitionBy("doc").orderBy(F.desc("files"), F.desc("slot"))
    slots = slots.withColumn("left", F.sum("here").over(from_here))
    early = slots.filter(F.col("left") >= min_similarity * F.col("n") - SLACK).select("doc", "files", "slot", "left")
    early = shared.join(early, ["doc", "files", "slot"]).select("doc", "n", "item", "left")
    others = early.select("item", *[F.col(c).alias(f"other_{c}") for c in ("doc", "n", "left")])
    needed = min_similarity / (1 + min_similarity) * (F.col("n") + F.col("other_n")) - SLACK
    enough = (F.col("doc") > F.col("other_doc")) & (F.least("left", "other_left") >= needed)
    return early.join(others, "item").filter(enough).select("doc", F.col("other_doc").alias("copy_of")).distinct()


def near_copies(sh: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``[doc, copy_of, similarity]``: all pairs of files at least ``min_similarity`` alike.

    ``sh`` holds ``[doc, shingle]``; repeated rows change nothing. A file with the same
    shingles as earlier ones (by name) is paired with the first of them only, at 1.0, and that one
    stands for them all in the other pairs, so many equal files stay as many rows. In each
    pair ``copy_of`` is the earlier name. Shingles are compared by 64-bit hashes. An empty
    table gives an empty result.
    """
    items = materialize(sh.select("doc", F.xxhash64("shingle").alias("item")).distinct(), "file-shingles")
    sets = _equal_sets(items)
    same = sets.filter("doc != first").select("doc", F.col("first").alias("copy_of"), F.lit(1.0).alias("similarity"))

    common = items.groupBy("item").agg(F.count(F.lit(1)).alias("files")).filter("files > 1")
    held = items.join(common, "item").join(sets.filter("doc = first").select("doc", "n"), "doc")
    # Equally common shingles are told apart by the top bits of their hash, the same in all files.
    shared = materialize(held.withColumn("slot", F.shiftrightunsigned("item", 58)), "shared-shingles")
    pairs = materialize(_candidates(shared, min_similarity), "candidate-pairs")

    theirs = shared.select(F.col("doc").alias("copy_of"), "item", F.col("n").alias("other_n"))
    both = pairs.join(shared.select("doc", "item", "n"), "doc").join(theirs, ["copy_of", "item"])
    both = both.groupBy("doc", "copy_of", "n", "other_n").agg(F.count(F.lit(1)).alias("both"))
    alike = both.select("doc", "copy_of", (F.col("both") / (F.col("n") + F.col("other_n") - F.col("both"))).alias("similarity"))
    return same.unionByName(alike.filter(F.col("similarity") >= min_similarity))
