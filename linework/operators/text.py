"""Word-level operators: tokenizing, counting, indexing and ranking.

All counting is a ``groupBy`` of the exploded words; Spark aggregates each
task's words before the exchange, so frequent words cost one partial row per
task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.text import words


def tokenize_lines(df: DataFrame, text: str = "line", keep: Sequence[str] = (), with_pos: bool = False) -> DataFrame:
    """One row per word occurrence: ``[*keep, (pos), word]``.

    ``pos`` counts words from 1 within the text. Null, empty and blank texts
    give no rows.
    """
    arr = words(text)
    if with_pos:
        return df.select(*keep, F.posexplode(arr).alias("pos", "word")).select(
            *keep, (F.col("pos") + 1).cast("int").alias("pos"), "word"
        )
    return df.select(*keep, F.explode(arr).alias("word"))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each word: ``[word, n]``."""
    return tokenize_lines(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(df: DataFrame, keys: Sequence[str], text: str = "line") -> DataFrame:
    """Occurrences of each word per group of ``keys`` columns: ``[*keys, word, n]``."""
    exploded = df.select(*keys, F.explode(words(text)).alias("word"))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def term_frequency(df: DataFrame, doc: str = "doc", text: str = "line") -> DataFrame:
    """Occurrences of each word per document, long form: ``[word, doc, tf]``."""
    return (
        df.select(F.col(doc).alias("doc"), F.explode(words(text)).alias("word"))
        .groupBy("word", "doc")
        .agg(F.count(F.lit(1)).alias("tf"))
        .select("word", "doc", "tf")
    )


def postings_from_tf(tf: DataFrame, as_text: bool = False) -> DataFrame:
    """Collect long-form ``[word, doc, tf]`` into one posting list per word.

    The list is sorted by document bytes. As text, each posting renders as
    ``doc:tf;`` and the postings are concatenated in that order.
    """
    index = tf.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct(F.col("doc"), F.col("tf")))).alias("postings")
    )
    if as_text:
        rendered = F.array_join(
            F.transform("postings", lambda p: F.concat(p["doc"], F.lit(":"), p["tf"].cast("string"), F.lit(";"))),
            "",
        )
        index = index.select("word", rendered.alias("postings"))
    return index


def inverted_index(df: DataFrame, doc: str = "doc", text: str = "line", as_text: bool = False) -> DataFrame:
    """For each word, its documents and in-document counts: ``[word, postings]``.

    Two aggregations: counts per (word, doc), then one sorted list per word.
    """
    return postings_from_tf(term_frequency(df, doc, text), as_text=as_text)


def document_frequency(tf: DataFrame) -> DataFrame:
    """Documents holding each word, from long-form term frequencies: ``[word, df]``."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def tfidf(tf: DataFrame, n_docs: int | None = None) -> DataFrame:
    """Term frequency times inverse document frequency: ``[word, doc, tf, df, tfidf]``.

    ``n_docs`` is ``N``, the number of documents with at least one word
    (counted from ``tf`` when not given); ``idf`` is the natural log of
    ``N / df``. ``N`` is one number used as a literal; ``df`` is aggregated
    per word and joined back on word.
    """
    if n_docs is None:
        n_docs = tf.select("doc").distinct().count()
    dfreq = document_frequency(tf)
    weight = F.col("tf") * F.log(F.lit(float(max(n_docs, 1))) / F.col("df"))
    return tf.join(dfreq, "word").select("word", "doc", "tf", "df", weight.cast("double").alias("tfidf"))


def top_k(counts: DataFrame, k: int, count: str = "n", key: str = "word") -> DataFrame:
    """The ``k`` rows with the largest ``count``, ties by ``key`` bytes: ``[rank, key, count]``.

    Spark plans ``orderBy().limit()`` as a per-task top-k merged once, so only
    ``k`` rows per task move.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count)


def top_k_per_group(counts: DataFrame, group: str, k: int, count: str = "n", key: str = "word") -> DataFrame:
    """The ``k`` largest rows of each group: ``[group, rank, key, count]``.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a partial
    group limit before the exchange, so a hot group sends at most ``k`` rows
    per task.
    """
    w = Window.partitionBy(group).orderBy(F.col(count).desc(), F.col(key).asc())
    ranked = counts.select(group, key, count, F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select(group, F.col("rank").cast("int").alias("rank"), key, count)


def bigrams(df: DataFrame, text: str = "line") -> DataFrame:
    """Adjacent word pairs within each text: ``[first, second, n]``."""
    arr = words(text)
    nxt = F.slice(arr, 2, F.greatest(F.size(arr), F.lit(1)))
    pairs = F.filter(
        F.zip_with(arr, nxt, lambda a, b: F.struct(a.alias("first"), b.alias("second"))),
        lambda p: p["second"].isNotNull(),
    )
    return (
        df.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def search_all(tf: DataFrame, query_words: Sequence[str]) -> DataFrame:
    """Documents holding every query word, with their total hits: ``[doc, hits]``.

    Repeated query words count once. The query is a short list, so it is
    matched as an ``isin`` filter that runs inside the scan's stage.
    """
    q = sorted(set(query_words))
    if not q:
        raise ValueError("the query needs at least one word")
    hits = tf.filter(F.col("word").isin(q)).groupBy("doc").agg(
        F.count(F.lit(1)).alias("matched"), F.sum("tf").alias("hits")
    )
    return hits.filter(F.col("matched") == len(q)).select("doc", F.col("hits").cast("bigint").alias("hits"))
