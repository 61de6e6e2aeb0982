"""Queries over the corpus: ``corpus_lines`` and ``corpus_files``.

The corpus may deliver a line more than once; copies share their
``line_id``. Queries that count lines or words keep one row per
``line_id`` first (one hash exchange on the id). Filters that the result
allows, such as dropping null lines, run before that exchange so they reach
the Parquet scan and shrink the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions.dates import utc_day
from linework.functions.text import doc_name, has_word, words
from linework.operators import ordering, sketches, text
from linework.sources.tables import dealt_by, read_table, table_path, tasks_for, unique_by_id
from linework.session import checkpoint_root, materialize

#: Bytes of a file in which the lines begin that one task takes together.
NEAR_BYTES = 1 << 18


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines")


def corpus_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_files")


def unique_lines(spark: SparkSession, root: str, columns: Sequence[str] = ("line_id", "line"),
                 skip_null_lines: bool = True) -> DataFrame:
    """One row per ``line_id`` with ``columns``; null lines dropped unless asked."""
    cols = list(dict.fromkeys(["line_id", *columns]))
    df = corpus_lines(spark, root)
    tasks = tasks_for(spark, table_path(root, "corpus_lines"))
    if tasks and "path" in cols:
        # Lines that stand together in a file share many words, which are then counted before they are shuffled.
        kept = df.filter("line is not null") if skip_null_lines else df
        near = kept.select(*cols, F.floor(F.col("byte_offset") / NEAR_BYTES).alias("_near"))
        return dealt_by(near, ["path", "_near"], tasks).distinct().drop("_near")
    return unique_by_id(df.select(*cols), "line_id", skip_null="line" if skip_null_lines else None, tasks=tasks)


def lines_to_index(spark: SparkSession, root: str, columns: Sequence[str] = ()) -> DataFrame:
    """``[line_id, path, line, *columns]`` with the copies of a line side by side in the same task."""
    lines = corpus_lines(spark, root).select("line_id", "path", "line", *columns)
    return dealt_by(lines, "line_id", tasks_for(spark, table_path(root, "corpus_lines")))


def _doc_lines(spark: SparkSession, root: str) -> DataFrame:
    return unique_lines(spark, root, ("line_id", "path", "line")).select(doc_name("path").alias("doc"), "line")


# ------------------------------------------------------------------ words

def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence with its position: ``[line_id, pos, word]``."""
    lines = unique_lines(spark, root).filter(has_word("line"))
    return text.tokenize_lines(lines, "line", keep=("line_id",), with_pos=True)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word over the corpus: ``[word, n]``."""
    return text.word_count(unique_lines(spark, root))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word per file (by base name): ``[word, doc, tf]``."""
    return text.term_frequency(_doc_lines(spark, root), "doc", "line")


def inverted_index(spark: SparkSession, root: str, as_text: bool = False) -> DataFrame:
    """Per word, the files holding it with counts, sorted by name: ``[word, postings]``."""
    return text.postings_from_tf(term_frequency(spark, root), as_text=as_text)


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per word, the number of distinct paths whose lines hold it: ``[word, df]``."""
    lines = unique_lines(spark, root, ("line_id", "path", "line"))
    tf = text.term_frequency(lines.withColumnRenamed("path", "doc"), "doc", "line")
    return text.document_frequency(tf)


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    """``tf * ln(N / df)`` per word and file: ``[word, doc, tf, df, tfidf]``."""
    # Documents with a word: copies share their path, so no per-id step is needed.
    n_docs = (
        corpus_lines(spark, root).filter(has_word("line")).select(doc_name("path").alias("doc")).distinct().count()
    )
    return text.tfidf(term_frequency(spark, root), n_docs)


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word bytes: ``[rank, word, n]``."""
    return text.top_k(word_count(spark, root), k, count="n", key="word")


def top_words_per_file(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each file: ``[doc, rank, word, tf]``."""
    return text.top_k_per_group(term_frequency(spark, root), "doc", k, count="tf", key="word")


def word_search_all(spark: SparkSession, root: str, query: Sequence[str] | None = None) -> DataFrame:
    """Files holding every word of ``query``, with total hits: ``[doc, hits]``.

    Without a query, the two most frequent words of the corpus are used.
    """
    if query is None:
        query = [r["word"] for r in top_words(spark, root, 2).collect()]
    if not query:
        return spark.createDataFrame([], "doc string, hits bigint")
    return text.search_all(term_frequency(spark, root), query)


def word_count_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per UTC calendar day of writing and word: ``[day, word, n]``."""
    lines = unique_lines(spark, root, ("line_id", "line", "written_at"))
    exploded = lines.select(utc_day("written_at").alias("day"), F.explode(words("line")).alias("word"))
    return exploded.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


def bigram_count(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent word pairs within lines: ``[first, second, n]``."""
    return text.bigrams(unique_lines(spark, root))


def line_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each file by length band: ``[path, min_bytes, lines]``.

    Bands start at 0, 1, 2, 4, 8, ... bytes. Very short or very long bands point to
    truncated or binary files.
    """
    size = F.octet_length("line")
    band = F.when(size == 0, F.lit(0)).otherwise(F.call_function("shiftleft", F.lit(1), F.length(F.bin(size)) - 1)).cast("bigint")
    # Only the band moves to where copies of a line meet, not the text.
    lines = corpus_lines(spark, root).filter("line is not null").select("line_id", "path", band.alias("min_bytes"))
    return unique_by_id(lines).groupBy("path", "min_bytes").agg(F.count(F.lit(1)).alias("lines"))


def words_per_lang(spark: SparkSession, root: str) -> DataFrame:
    """Per language code: files, word occurrences and distinct words."""
    files = corpus_files(spark, root).select("path", "lang")
    lines = unique_lines(spark, root, ("line_id", "path", "line"))
    tokens = lines.join(files, "path").select("lang", F.explode(words("line")).alias("word"))
    per_word = tokens.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    stats = per_word.groupBy("lang").agg(
        F.sum("n").cast("bigint").alias("words"), F.count(F.lit(1)).alias("distinct_words")
    )
    n_files = files.groupBy("lang").agg(F.count(F.lit(1)).alias("files"))
    return n_files.join(stats, "lang", "left").select(
        "lang", "files",
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def topic_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each labelled topic: ``[topic, rank, word, n]``."""
    files = corpus_files(spark, root).filter(F.col("topic").isNotNull()).select("path", "topic")
    lines = unique_lines(spark, root, ("line_id", "path", "line"))
    counts = text.word_count_by(lines.join(files, "path"), ["topic"], "line")
    return text.top_k_per_group(counts, "topic", k, count="n", key="word")


# ------------------------------------------------------------------ lines

def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-null line once: ``[line]``."""
    return corpus_lines(spark, root).filter(F.col("line").isNotNull()).select("line").distinct()


def line_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct line: distinct line ids holding it and distinct paths: ``[line, n, files]``."""
    lines = unique_lines(spark, root, ("line_id", "path", "line"))
    per_path = lines.groupBy("line", "path").agg(F.count(F.lit(1)).alias("k"))
    return per_path.groupBy("line").agg(
        F.sum("k").cast("bigint").alias("n"), F.count(F.lit(1)).alias("files")
    )


def sort_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines in UTF-8 byte order, numbered by position: ``[pos, line]``."""
    lines = unique_lines(spark, root).select("line")
    return ordering.sort_and_number(lines, "line", out="pos")


def file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, null and blank lines, words and UTF-8 bytes."""
    lines = unique_lines(spark, root, ("line_id", "path", "line"), skip_null_lines=False)
    n_words = F.when(F.col("line").isNull(), 0).otherwise(F.size(words("line")))
    stats = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").isNull(), 1)).alias("null_lines"),
        F.count(F.when(F.col("line").isNotNull() & (n_words == 0), 1)).alias("blank_lines"),
        F.sum(n_words).cast("bigint").alias("words"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("bigint").alias("bytes"),
    )
    files = corpus_files(spark, root).select("path")
    out = files.join(stats, "path", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "path",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ("lines", "null_lines", "blank_lines", "words", "bytes")],
    )


def late_arrivals(spark: SparkSession, root: str, hours: float = 1.0) -> DataFrame:
    """Per file, lines arriving more than ``hours`` after writing, and the worst delay.

    Copies share all values, so the lateness filter runs before keeping one
    row per ``line_id`` and only late rows reach the exchange.
    """
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("written_at")
    late = (
        corpus_lines(spark, root)
        .select("line_id", "path", delay_us.alias("delay_us"))
        .filter(F.col("delay_us") > int(hours * 3600 * 1_000_000))
        .distinct()
    )
    return late.groupBy("path").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max(F.expr("delay_us div 1000000")).cast("bigint").alias("max_delay_seconds"),
    )


# ------------------------------------------------------------------ sketches

def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words: one row ``[words]``.

    Copies of a line add no new words, so no per-line-id step is needed.
    """
    tokens = corpus_lines(spark, root).select(F.explode(words("line")).alias("word"))
    return sketches.approx_distinct(tokens, "word", "words", rsd)


def approx_distinct_lines(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct line values: one row ``[lines]``."""
    return sketches.approx_distinct(corpus_lines(spark, root).select("line"), "line", "lines", rsd)


def heavy_words(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences: ``[word, n]``."""
    checkpoint_root(spark)
    return sketches.heavy_hitters(word_count(spark, root), "word", "n", share)


def line_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A uniform sample of distinct non-null lines: ``[line_id, path, line]``.

    Sampling by a hash of ``line_id`` runs before the per-id step, so copies
    are kept or dropped together and only the sample is shuffled.
    """
    lines = corpus_lines(spark, root).select("line_id", "path", "line").filter(F.col("line").isNotNull())
    return sketches.bernoulli_by_key(lines, "line_id", fraction, seed).distinct()


def word_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Words by language, topic and day of writing, with all subtotals.

    ``[lang, topic, day, all_langs, all_topics, all_days, words, distinct_words]``. Each word
    is counted once per language, topic and day before the subtotals are formed, so they add
    up counts, not word occurrences.
    """
    lines = unique_lines(spark, root, ("path", "line", "written_at"))
    about = lines.join(corpus_files(spark, root).select("path", "lang", "topic"), "path", "left")
    by = ["lang", "topic", "day"]
    counts = about.select("lang", "topic", utc_day("written_at").alias("day"), F.explode(words("line")).alias("word"))
    counts = counts.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
    sets = [[*(c for i, c in enumerate(by) if chosen >> i & 1), "word"] for chosen in range(1 << len(by))]
    whole = {"lang": "all_langs", "topic": "all_topics", "day": "all_days"}
    totals = counts.groupingSets(sets, *by, "word").agg(F.sum("n").alias("n"), *[(F.grouping(c) == 1).alias(a) for c, a in whole.items()])
    return totals.groupBy(*by, *whole.values()).agg(F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct_words"))


def rising_words(spark: SparkSession, root: str, min_strength: float = 10.83) -> DataFrame:
    """Words used more in a week than in all weeks before: ``[week, word, n, before, strength]``.

    ``strength`` is the log-likelihood ratio of the two shares of the word; chance alone
    exceeds 10.83 less than once in a thousand words. Weeks start on Monday, in UTC.
    """
    lines = unique_lines(spark, root, ("line", "written_at")).filter("written_at is not null")
    weekly = lines.select(F.trunc(utc_day("written_at"), "week").alias("week"), F.explode(words("line")).alias("word"))
    weekly = materialize(weekly.groupBy("week", "word").agg(F.count(F.lit(1)).alias("n")), "weekly-words")
    earlier = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weekly.groupBy("week").agg(F.sum("n").alias("all_n")).withColumn("all_before", F.sum("all_n").over(earlier))
    of_word = Window.partitionBy("word").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    counts = weekly.withColumn("before", F.coalesce(F.sum("n").over(of_word), F.lit(0)))
    counts = counts.join(F.broadcast(weeks.filter("all_before > 0")), "week")  # one row per week
    share = (F.col("n") + F.col("before")) / (F.col("all_n") + F.col("all_before"))
    now = F.col("n") * F.log(F.col("n") / (F.col("all_n") * share))
    then = F.when(F.col("before") > 0, F.col("before") * F.log(F.col("before") / (F.col("all_before") * share))).otherwise(0.0)
    rising = counts.filter(F.col("n") / F.col("all_n") > F.col("before") / F.col("all_before"))
    return rising.select("week", "word", "n", "before", (2 * (now + then)).alias("strength")).filter(F.col("strength") >= min_strength)


# ------------------------------------------------------------------ DuckDB statements of the results
# Each states, over views named like the tables, what a query above returns.

UNIQUE_LINES_SQL = "(SELECT DISTINCT line_id, path, byte_offset, line, written_at FROM corpus_lines WHERE line IS NOT NULL)"
WORD_SQL = r"'[^ \t\n\r\f]+'"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, {WORD_SQL})) AS word FROM {UNIQUE_LINES_SQL})
GROUP BY word
"""

TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(unnest(generate_series(1, len(w))) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(line, {WORD_SQL}) AS w FROM {UNIQUE_LINES_SQL})
WHERE len(w) > 0
"""

TERM_FREQUENCY_SQL = f"""
SELECT word, doc, count(*) AS tf
FROM (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(line, {WORD_SQL})) AS word
      FROM {UNIQUE_LINES_SQL})
GROUP BY word, doc
"""

INVERTED_INDEX_TEXT_SQL = f"""
SELECT word, string_agg(doc || ':' || tf || ';', '' ORDER BY doc) AS postings
FROM ({TERM_FREQUENCY_SQL}) GROUP BY word
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT path) AS df
FROM (SELECT path, unnest(regexp_extract_all(line, {WORD_SQL})) AS word FROM {UNIQUE_LINES_SQL})
GROUP BY word
"""

TFIDF_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}),
     d AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
     n AS (SELECT count(DISTINCT doc) AS n FROM tf)
SELECT tf.word, tf.doc, tf.tf, d.df, tf.tf * ln(n.n / d.df) AS tfidf
FROM tf JOIN d USING (word), n
"""

LINE_LENGTH_HISTOGRAM_SQL = f"""
SELECT path, CASE WHEN b = 0 THEN 0 ELSE CAST(2 ** floor(log2(b)) AS BIGINT) END AS min_bytes, count(*) AS lines
FROM (SELECT path, octet_length(encode(line)) AS b FROM {UNIQUE_LINES_SQL}) GROUP BY ALL
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT doc, rank, word, tf FROM (
  SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY tf DESC, word) AS INTEGER) AS rank, word, tf
  FROM ({TERM_FREQUENCY_SQL})) WHERE rank <= 5
"""

WORD_SEARCH_ALL_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}),
     q AS (SELECT word FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 2)
SELECT doc, sum(tf) AS hits FROM tf WHERE word IN (SELECT word FROM q)
GROUP BY doc HAVING count(*) = (SELECT count(*) FROM q)
"""

WORD_COUNT_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word, count(*) AS n
FROM (SELECT written_at, unnest(regexp_extract_all(line, {WORD_SQL})) AS word FROM {UNIQUE_LINES_SQL})
GROUP BY day, word
"""

RISING_WORDS_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('week', day) AS DATE) AS week, word, sum(n) AS b
           FROM ({WORD_COUNT_BY_DAY_SQL}) WHERE day IS NOT NULL GROUP BY ALL),
     t AS (SELECT week, sum(b) AS bb, sum(sum(b)) OVER (ORDER BY week) - sum(b) AS aa FROM c GROUP BY week),
     x AS (SELECT *, sum(b) OVER (PARTITION BY word ORDER BY week) - b AS a FROM c JOIN t USING (week))
SELECT week, word, CAST(b AS BIGINT) AS n, CAST(a AS BIGINT) AS before, strength
FROM (SELECT *, 2 * (CASE WHEN a = 0 THEN 0 ELSE a * ln(a * (aa + bb) / (aa * (a + b))) END + b * ln(b * (aa + bb) / (bb * (a + b)))) AS strength
      FROM x WHERE aa > 0 AND b * aa > a * bb)
WHERE strength >= 10.83
"""

BIGRAM_COUNT_SQL = f"""
SELECT w[i] AS first, w[i + 1] AS second, count(*) AS n
FROM (SELECT w, unnest(generate_series(1, len(w) - 1)) AS i
      FROM (SELECT regexp_extract_all(line, {WORD_SQL}) AS w FROM {UNIQUE_LINES_SQL}) WHERE len(w) >= 2)
GROUP BY first, second
"""

WORDS_PER_LANG_SQL = f"""
WITH t AS (SELECT f.lang, unnest(regexp_extract_all(u.line, {WORD_SQL})) AS word
           FROM {UNIQUE_LINES_SQL} u JOIN corpus_files f USING (path)),
     s AS (SELECT lang, count(*) AS words, count(DISTINCT word) AS distinct_words FROM t GROUP BY lang)
SELECT f.lang, count(*) AS files, coalesce(max(s.words), 0) AS words,
       coalesce(max(s.distinct_words), 0) AS distinct_words
FROM corpus_files f LEFT JOIN s USING (lang) GROUP BY f.lang
"""

TOPIC_KEYWORDS_SQL = f"""
WITH c AS (SELECT f.topic, word, count(*) AS n
           FROM (SELECT path, unnest(regexp_extract_all(line, {WORD_SQL})) AS word FROM {UNIQUE_LINES_SQL}) u
           JOIN corpus_files f USING (path) WHERE f.topic IS NOT NULL GROUP BY f.topic, word)
SELECT topic, rank, word, n FROM (
  SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM c) WHERE rank <= 10
"""

DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM corpus_lines WHERE line IS NOT NULL"

LINE_OCCURRENCES_SQL = f"""
SELECT line, count(*) AS n, count(DISTINCT path) AS files FROM {UNIQUE_LINES_SQL} GROUP BY line
"""

SORT_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY line) AS pos, line FROM {UNIQUE_LINES_SQL}
"""

FILE_SUMMARY_SQL = r"""
WITH u AS (SELECT DISTINCT line_id, path, line FROM corpus_lines),
     s AS (SELECT path, count(*) AS lines,
                  count(*) FILTER (WHERE line IS NULL) AS null_lines,
                  count(*) FILTER (WHERE line IS NOT NULL AND NOT regexp_matches(line, '[^ \t\n\r\f]')) AS blank_lines,
                  coalesce(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))), 0) AS words,
                  coalesce(sum(octet_length(encode(line))), 0) AS bytes
           FROM u GROUP BY path)
SELECT coalesce(f.path, s.path) AS path,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(null_lines, 0) AS BIGINT) AS null_lines,
       CAST(coalesce(blank_lines, 0) AS BIGINT) AS blank_lines, CAST(coalesce(words, 0) AS BIGINT) AS words,
       CAST(coalesce(bytes, 0) AS BIGINT) AS bytes
FROM (SELECT path FROM corpus_files) f FULL JOIN s ON f.path = s.path
"""

LATE_ARRIVALS_SQL = """
SELECT path, count(*) AS late_lines,
       max((epoch_us(arrived_at) - epoch_us(written_at)) // 1000000) AS max_delay_seconds
FROM (SELECT DISTINCT line_id, path, written_at, arrived_at FROM corpus_lines)
WHERE written_at IS NOT NULL AND epoch_us(arrived_at) - epoch_us(written_at) > 3600000000
GROUP BY path
"""

HEAVY_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, n FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

WORD_SUBTOTALS_SQL = f"""
SELECT lang, topic, day, grouping(lang) = 1 AS all_langs, grouping(topic) = 1 AS all_topics, grouping(day) = 1 AS all_days,
       count(*) AS words, count(DISTINCT word) AS distinct_words
FROM (SELECT lang, topic, CAST(timezone('UTC', written_at) AS DATE) AS day, unnest(regexp_extract_all(line, {WORD_SQL})) AS word
      FROM {UNIQUE_LINES_SQL} LEFT JOIN corpus_files USING (path))
GROUP BY CUBE (lang, topic, day)
"""
