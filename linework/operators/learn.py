"""Learning over sparse word-count vectors kept as long tables.

A document is a set of rows ``[doc, word, tf]``; models are tables too
(``[label, word, weight]``), so training is aggregation and scoring is a join
on ``word`` followed by a sum per document: every step partitions by word or
by document, and no vector is gathered into one place.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import materialize, materialize_by

#: Most rows of a share of the vectors, which holds all rows of its words.
SHARE_ROWS = 4_000_000


# ------------------------------------------------------------------ nearest centroid

def centroid_train(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Unit-length label centroids from unit vectors: ``[label, word, cw]``."""
    sums = vectors.join(labels, "doc").groupBy("label", "word").agg(F.sum("w").alias("w"))
    lengths = sums.groupBy("label").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("len"))
    return sums.join(F.broadcast(lengths), "label").select("label", "word", (F.col("w") / F.col("len")).alias("cw"))


def centroid_predict(vectors: DataFrame, centroids: DataFrame, fallback: str) -> DataFrame:
    """The label whose centroid is most similar (cosine): ``[doc, label]``.

    A document sharing no word with any centroid gets ``fallback``. Ties go
    to the larger label.
    """
    dots = vectors.join(centroids, "word").groupBy("doc", "label").agg(F.sum(F.col("w") * F.col("cw")).alias("s"))
    best = dots.groupBy("doc").agg(F.max_by("label", F.struct("s", "label")).alias("label"))
    docs = vectors.select("doc").distinct()
    return docs.join(best, "doc", "left").select("doc", F.coalesce("label", F.lit(fallback)).alias("label"))


# ------------------------------------------------------------------ wrong labels

def telling_words(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Unit vectors in which a word weighs the less, the more evenly labels use it: ``[doc, word, w]``.

    Only documents of ``labels`` (``[doc, label]``) are returned. Words that all labels use
    alike, such as the common ones of a language, weigh nothing.
    """
    n_labels = labels.select("label").distinct().count()
    known = vectors.join(labels, "doc")
    used = known.groupBy("word", "label").agg(F.sum("w").alias("s")).groupBy("word").agg(
        (F.log(F.sum("s")) - F.sum(F.col("s") * F.log("s")) / F.sum("s")).alias("entropy")
    )
    evenness = F.least(F.col("entropy") / F.log(F.lit(float(max(n_labels, 2)))), F.lit(1.0))
    weighted = known.join(used, "word").select("doc", "word", (F.col("w") * F.sqrt(1 - evenness)).alias("w"))
    lengths = weighted.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("len")).filter("len > 0")
    return weighted.filter("w > 0").join(lengths, "doc").select("doc", "word", (F.col("w") / F.col("len")).alias("w"))


def doubtful_labels(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents more like those of another label than like the others of their own: ``[doc, label, likely]``.

    Each document is taken out of its label's centroid before it is compared with it. The
    only document of a label has nothing to be compared with and is never doubted.
    """
    vec = materialize(telling_words(vectors.filter("w > 0"), labels), "telling-words")
    sums = materialize(vec.join(labels, "doc").groupBy("label", "word").agg(F.sum("w").alias("s")), "label-words")
    squares = sums.groupBy("label").agg(F.sum(F.col("s") * F.col("s")).alias("square"))
    dots = vec.join(sums, "word").groupBy("doc", "label").agg(F.sum(F.col("w") * F.col("s")).alias("dot"))
    shared = labels.groupBy("label").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1")
    own = labels.join(shared, "label").select("doc", F.col("label").alias("given"))
    scored = dots.join(squares, "label").join(own, "doc")
    self_dot = F.when(F.col("label") == F.col("given"), 1.0).otherwise(0.0)
    length = F.sqrt(F.greatest(F.col("square") - 2 * self_dot * F.col("dot") + self_dot, F.lit(1e-9)))
    scored = scored.withColumn("score", (F.col("dot") - self_dot) / length)
    is_own = F.col("label") == F.col("given")
    judged = scored.groupBy("doc", "given").agg(
        F.max(F.when(is_own, F.col("score"))).alias("own"), F.max(F.when(~is_own, F.struct("score", "label"))).alias("other")
    )
    doubted = judged.filter(F.col("other.score") > F.greatest(F.coalesce("own", F.lit(0.0)), F.lit(1e-9)))
    return doubted.select("doc", F.col("given").alias("label"), F.col("other.label").alias("likely"))


# ------------------------------------------------------------------ spherical k-means

def unit_vectors(tf: DataFrame, idf: bool = True, log_tf: bool = True) -> DataFrame:
    """TF-IDF weights scaled to unit length per document: ``[doc, word, w]``.

    With ``log_tf`` the term weight is ``ln(1 + tf)``, so a word repeated in
    one file does not outweigh many different words. A word of every file still
    weighs a little, so a file that has no other keeps a vector.
    """
    term = F.log1p(F.col("tf")) if log_tf else F.col("tf").cast("double")
    if idf:
        n_docs = tf.select("doc").distinct().count()
        df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
        weighted = tf.join(df, "word").withColumn(
            "w", term * F.log(F.lit(float(n_docs + 2)) / (F.col("df") + F.lit(1.0)))
        )
    else:
        weighted = tf.withColumn("w", term)
    norms = weighted.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, "doc").filter(F.col("norm") > 0).select(
        "doc", "word", (F.col("w") / F.col("norm")).alias("w")
    )


def kmeans(vectors: DataFrame, k: int, max_rounds: int = 200, seed: int = 7) -> DataFrame:
    """Spherical k-means on unit vectors ``[doc, word, w]``: ``[doc, cluster]``.

    Start: farthest-point seeds (the first is the document with the smallest
    seeded hash; each next one is the document least similar to the seeds
    so far). Each round joins documents to centroids on ``word``, gives each
    document the centroid with the largest dot product, and averages each
    cluster's vectors into the new centroid (scaled to unit length). Rounds go on until
    no document moves; should some still move after ``max_rounds``, a warning says so.
    Each round's assignment is written out. Documents sharing no word with any centroid
    go to cluster 0.

    The vectors are stored by word once. Rounds read them there, so they shuffle one number
    for each document, cluster and share of the words, but neither vectors nor centroids.
    """
    vec = materialize(vectors, "kmeans-weights")
    shares = max(vec.sparkSession.sparkContext.defaultParallelism, -(-vec.count() // SHARE_ROWS))
    vec, table = materialize_by(vec, "kmeans-vectors", "word", shares)
    try:
        return _kmeans_rounds(vec, k, max_rounds, seed)
    finally:
        vec.sparkSession.sql(f"DROP TABLE {table}")


def _kmeans_rounds(vec: DataFrame, k: int, max_rounds: int, seed: int) -> DataFrame:
    docs = vec.select("doc").distinct()
    centroids = _farthest_seeds(vec, docs, k, seed)
    assign = None
    for _ in range(max_rounds):
        dots = vec.join(centroids.withColumnRenamed("w", "cw"), "word").groupBy("doc", "cluster").agg(
            F.sum(F.col("w") * F.col("cw")).alias("dot")
        )
        best = dots.groupBy("doc").agg(F.min_by("cluster", F.struct(-F.col("dot"), F.col("cluster"))).alias("cluster"))
        new_assign = docs.join(best, "doc", "left").select("doc", F.coalesce("cluster", F.lit(0)).alias("cluster"))
        new_assign = materialize(new_assign, "kmeans-assign")
        if assign is not None:
            moved = new_assign.join(assign.withColumnRenamed("cluster", "old"), "doc").filter(
                F.col("cluster") != F.col("old")
            )
            if moved.isEmpty():
                assign = new_assign
                break
        assign = new_assign
        sums = vec.join(assign, "doc").groupBy("cluster", "word").agg(F.sum("w").alias("w"))
        lengths = sums.groupBy("cluster").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("len"))
        centroids = sums.join(F.broadcast(lengths), "cluster").select(
            "cluster", "word", (F.col("w") / F.col("len")).alias("w")
        )
    else:
        warnings.warn(f"some documents still change clusters after {max_rounds} rounds", stacklevel=2)
    return assign


def _farthest_seeds(vec: DataFrame, docs: DataFrame, k: int, seed: int) -> DataFrame:
    """``k`` seed centroids ``[cluster, word, w]``, each a document's own vector.

    Each round compares every document with the newest seed only and keeps
    its largest similarity to any seed so far, written once per round.
    """
    spark = vec.sparkSession
    closest = materialize(docs.select("doc", F.xxhash64("doc", F.lit(seed)).alias("h"), F.lit(-1.0).alias("dot")),
                          "kmeans-docs")
    first = closest.orderBy("h", "doc").first()
    if first is None:
        return spark.createDataFrame([], "cluster int, word string, w double")
    chosen = [first["doc"]]
    while len(chosen) < k:
        newest = vec.filter(F.col("doc") == chosen[-1]).select("word", F.col("w").alias("sw"))
        sims = vec.join(newest, "word").groupBy("doc").agg(F.sum(F.col("w") * F.col("sw")).alias("new"))
        closest = materialize(
            closest.join(sims, "doc", "left").select(
                "doc", "h", F.greatest("dot", F.coalesce("new", F.lit(0.0))).alias("dot")
            ),
            "kmeans-closest",
        )
        far = closest.filter(~F.col("doc").isin(chosen)).orderBy("dot", "h", "doc").first()
        if far is None:
            break
        chosen.append(far["doc"])
    pick = spark.createDataFrame([(d, i) for i, d in enumerate(chosen)], "doc string, cluster int")
    return vec.join(F.broadcast(pick), "doc").select("cluster", "word", "w")
