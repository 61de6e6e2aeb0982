"""Topic learning over the corpus files: supervised and unsupervised.

A file is described only by the words of its lines (each line_id once,
exact bytes), as long-form term frequencies ``[doc, word, tf]`` with the
file's path as ``doc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import learn, near_copies, similarity, text
from linework.plans.corpus import TERM_FREQUENCY_SQL, corpus_files, term_frequency, unique_lines
from linework.plans.corpus import corpus_lines as corpus_lines_all
from linework.session import checkpoint_root, materialize


def file_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``[doc, word, tf]`` per path, frozen once because training and scoring both read it."""
    checkpoint_root(spark)
    lines = unique_lines(spark, root, ("line_id", "path", "line")).withColumnRenamed("path", "doc")
    return materialize(text.term_frequency(lines, "doc", "line"), "file-tf")


def file_topic_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A predicted topic for every unlabelled file with words: ``[path, topic]``.

    Nearest centroid on unit TF-IDF vectors with log term weights; a file
    sharing no word with any topic gets the most common training topic.
    """
    files = corpus_files(spark, root)
    vectors = materialize(learn.unit_vectors(file_term_frequency(spark, root)), "file-vectors")
    labels = files.filter(F.col("topic").isNotNull()).select(F.col("path").alias("doc"), F.col("topic").alias("label"))
    labels = labels.join(vectors.select("doc").distinct(), "doc")
    top = labels.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()
    if top is None:
        return spark.createDataFrame([], "path string, topic string")
    centroids = learn.centroid_train(vectors, labels)
    unlabelled = files.filter(F.col("topic").isNull()).select(F.col("path").alias("doc"))
    todo = vectors.join(unlabelled, "doc", "left_semi")
    pred = learn.centroid_predict(todo, centroids, top["label"])
    return pred.select(F.col("doc").alias("path"), F.col("label").alias("topic"))


def mislabelled_files(spark: SparkSession, root: str) -> DataFrame:
    """Labelled files whose words speak for another topic: ``[path, topic, likely_topic]``."""
    vectors = materialize(learn.unit_vectors(file_term_frequency(spark, root)), "file-vectors")
    labels = corpus_files(spark, root).filter("topic is not null").select(F.col("path").alias("doc"), F.col("topic").alias("label"))
    labels = labels.join(vectors, "doc", "left_semi").distinct()
    doubted = learn.doubtful_labels(vectors, labels)
    return doubted.select(F.col("doc").alias("path"), F.col("label").alias("topic"), F.col("likely").alias("likely_topic"))


def file_clusters(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Files grouped by vocabulary with spherical k-means on TF-IDF: ``[path, cluster]``."""
    tf = file_term_frequency(spark, root)
    assign = learn.kmeans(learn.unit_vectors(tf), k)
    return assign.select(F.col("doc").alias("path"), F.col("cluster").cast("int").alias("cluster"))


def near_duplicate_files(spark: SparkSession, root: str, width: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of files that are near copies: ``[doc, copy_of, similarity]`` (paths).

    Similarity is the share of common runs of ``width`` words. Files with equal runs are
    paired with the first of them only. Copies of a line add no run, so no per-id step is needed.
    """
    checkpoint_root(spark)
    lines = corpus_lines_all(spark, root)
    return near_copies.near_copies(near_copies.shingles(lines, "path", "line", width), min_similarity)


def file_similarity(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` files most like each file by cosine of word counts: ``[doc, rank, other_doc, cosine]``."""
    return similarity.most_similar(term_frequency(spark, root), k)


FILE_SIMILARITY_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}), size AS (SELECT doc, sqrt(sum(tf * tf)) AS norm FROM tf GROUP BY doc),
     dots AS (SELECT a.doc, b.doc AS other_doc, sum(a.tf * b.tf) AS dot FROM tf a JOIN tf b USING (word) WHERE a.doc <> b.doc GROUP BY ALL)
SELECT doc, CAST(rank AS INT) AS rank, other_doc, cosine
FROM (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY cosine DESC, other_doc) AS rank
      FROM (SELECT doc, other_doc, dot / (a.norm * b.norm) AS cosine
            FROM dots JOIN size a USING (doc) JOIN size b ON b.doc = other_doc))
WHERE rank <= 3
"""
