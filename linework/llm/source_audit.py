"""How far the vocabulary of each source departs from the other sources of its language.

Documents are read once. Each task counts terms in memory until a block is full, then
hands on its postings as one run, sorted by term. Spark deals the runs out by language and
term and merges them into frequencies. Two sources are compared over all terms of their
language without pairing them term by term: what terms that both sources lack add is the
same for each, so a base value is multiplied, and only the terms that one or both sources
hold stream past and correct it.

Shares are whole billionths and every sum is one of integers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import materialize

#: Postings that a task holds before it hands on a run, some 60 MB.
BLOCK_POSTINGS = 400_000
#: Documents unpacked, rows handed on and pairs compared at once.
SLICE, RUN_ROWS, PAIRS = 5000, 50_000, 1_000_000
_POSTING = ["lang", "term", "source", "n", "docs"]

#: Bytes of terms: ASCII letters in lower case and all of other signs; the rest parts terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _terms(texts: pa.Array) -> pa.Array:
    """The terms of each text, among empty ones where a text starts or ends with other signs."""
    valid, offsets, signs = texts.buffers()
    signs = pa.py_buffer(signs.to_pybytes().translate(_TERM_BYTES) if signs else b"")
    return pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, signs], offset=texts.offset))


def _counted(docs: pa.RecordBatch) -> pa.Table:
    """The postings of some documents by language, term and source; an empty term names each source seen."""
    lists = _terms(docs["text"])
    terms = lists.flatten().dictionary_encode()
    order = pc.sort_indices(terms.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    langs, sources = (docs[c].dictionary_encode() for c in ("lang", "source"))
    lang, source = (d.indices.to_numpy().astype(np.int64) for d in (langs, sources))
    of_lang, of_source = len(order) + 1, len(sources.dictionary)  # term 0 is the empty one

    in_doc, n = np.unique(pc.list_parent_indices(lists).to_numpy() * of_lang + place[terms.indices.to_numpy()] + 1, return_counts=True)
    doc, term = np.divmod(in_doc, of_lang)
    keys = np.concatenate([(lang[doc] * of_lang + term) * of_source + source[doc], lang * of_lang * of_source + source])
    keys, at = np.unique(keys, return_inverse=True)
    places, held_by = np.bincount(at[: len(n)], n, len(keys)).astype(np.int64), np.bincount(at[: len(n)], minlength=len(keys))
    names = pa.concat_arrays([pa.array([""], terms.dictionary.type), terms.dictionary.take(pa.array(order))])
    term = keys // of_source % of_lang
    columns = [
        langs.dictionary.take(pa.array(keys // of_source // of_lang)), names.take(pa.array(term)),
        sources.dictionary.take(pa.array(keys % of_source)), pa.array(places), pa.array(held_by),
    ]
    found = pa.table(columns, _POSTING)
    # Between two signs that part terms there is an empty one without meaning.
    empty = len(order) and terms.dictionary[int(order[0])].as_py() == ""
    return found.filter(pa.array(term != 1)) if empty else found


def _merged(runs: list[pa.Table]) -> pa.Table:
    if len(runs) == 1:
        return runs[0]
    merged = pa.concat_tables(runs).group_by(_POSTING[:3]).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.rename_columns(_POSTING).sort_by([(c, "ascending") for c in _POSTING[:3]])


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            held.append(_counted(batch.slice(at, SLICE)))
            if sum(map(len, held)) >= BLOCK_POSTINGS:
                held = [_merged(held)]
                if len(held[0]) >= BLOCK_POSTINGS // 2:
                    yield from held.pop().combine_chunks().to_batches(RUN_ROWS)
    if held:
        yield from _merged(held).combine_chunks().to_batches(RUN_ROWS)


def term_frequencies(docs: DataFrame, min_docs: int) -> DataFrame:
    """``[lang, term, source, n, lang_n]`` of terms in at least ``min_docs`` documents of their language.

    ``n`` counts the term's places in the source, ``lang_n`` those in the language. An empty
    term with no places stands for each source of a language, also one without terms.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    runs = named.mapInArrow(_postings, "lang string, term string, source string, n long, docs long")
    shards = runs.repartition("lang", "term")
    merged = shards.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    totals = merged.withColumns({"lang_n": F.sum("n").over(term), "lang_docs": F.sum("docs").over(term)})
    return totals.filter((F.col("term") == "") | (F.col("lang_docs") >= min_docs)).drop("docs", "lang_docs")


def _share(n: str, total: str) -> Column:
    """Billionths of the words, every term with two places more than it has; null for an empty vocabulary."""
    return F.expr(f"if(terms > 0, 1 + (cast(1000000000 as decimal(18, 0)) * ({n} + 2)) div ({total} + 2 * terms), null)")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _pair_gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _common_terms(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Corrections of source pairs for the terms that both hold; ``rows`` holds whole terms, sorted."""
    n = len(rows)
    new = np.ones(n, bool)
    new[1:] = np.logical_or(*[
        pc.not_equal(rows[c].slice(1), rows[c].slice(0, n - 1)).to_numpy(zero_copy_only=False) for c in ("lang", "term")
    ])
    starts = np.flatnonzero(new)
    ends = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    followers = ends - np.arange(n) - 1  # each row is paired with the term's later rows
    upto = np.cumsum(followers)
    langs, sources = (rows[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    lang, source = (d.indices.to_numpy().astype(np.int64) for d in (langs, sources))
    p, base = rows["p"].to_numpy(), rows["base"].to_numpy()
    kinds, at = len(sources.dictionary), 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS, side="right")))
        counts = followers[at:end]
        a = np.repeat(np.arange(at, end), counts)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = end
        if not len(a):
            continue
        more = _pair_gaps(p[a], p[b]) - _pair_gaps(p[a], base[b]) - _pair_gaps(base[a], p[b]) + _pair_gaps(base[a], base[b])
        pairs, which = np.unique((lang[a] * kinds + source[a]) * kinds + source[b], return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, which, more)
        columns = [
            langs.dictionary.take(pa.array(pairs // kinds // kinds)),
            sources.dictionary.take(pa.array(pairs // kinds % kinds)),
            sources.dictionary.take(pa.array(pairs % kinds)),
            pa.array(sums),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])


def _stream_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rest = None
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if rest or batch else None
        if not rows:
            continue
        whole = len(rows)
        if batch is not None:  # the last term may go on in the next batch
            lang, term = rows["lang"][-1], rows["term"][-1]
            last = pc.and_(pc.equal(rows["lang"], lang), pc.equal(rows["term"], term))
            whole = pc.index(last, True).as_py()
            rest = rows.slice(whole).combine_chunks().to_batches()[0]
        if whole:
            yield from _common_terms(rows.slice(0, whole))


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``[lang, source, part, item, value, rank]``: what sets each source of a language apart.

    A term's share p in a source, or in the whole language, is
    ``1 + floor(10^9 (n + 2) / (N + 2 V))``: n places of the term among N of all V terms that
    stand in at least ``min_docs`` documents of the language. Two shares are
    ``floor((p - q)^2 / (p + q))`` apart. Part ``pair`` ranks the language's other sources by
    the sum over all V terms, part ``term`` the ``top_terms`` terms that the source uses more
    than its language does. Ranks start at 1, the largest value first, ties by item.

    A term is a run of ASCII letters and non-ASCII signs; only A to Z are lower-cased. Null
    text, language and source count as empty. Repeated rows count each time, other columns
    are ignored, and an empty table gives an empty result. A language without common terms
    has all its sources 0 apart.
    """
    found = materialize(term_frequencies(docs, min_docs), "term-frequencies")
    real = found.filter("term != ''")
    vocabulary = real.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_words")
    )
    sizes = found.groupBy("lang", "source").agg(F.sum("n").alias("words")).join(vocabulary, "lang", "left")
    sizes = sizes.fillna(0, ["terms", "lang_words"]).withColumn("base", _share("0", "words"))
    sizes = materialize(sizes, "source-sizes")
    shares = real.join(sizes, ["lang", "source"]).select(
        "lang", "term", "source", "base", _share("n", "words").alias("p"), _share("lang_n", "lang_words").alias("q")
    )
    shares = materialize(shares, "term-shares")

    others = sizes.select("lang", F.col("source").alias("item"), F.col("base").alias("other"))
    different = F.col("source") != F.col("item")
    neither = sizes.join(others, "lang").filter(different).select(
        "lang", "source", "item", F.coalesce(F.col("terms") * _gap("base", "other"), F.lit(0)).alias("value")
    )
    # Terms with the same share in a source are the same distance from every source that lacks them.
    alike = shares.groupBy("lang", "source", "base", "p").agg(F.count(F.lit(1)).alias("n"))
    one = alike.join(others, "lang").filter(different).select(
        "lang", "source", "item", (F.col("n") * (_gap("p", "other") - _gap("base", "other"))).alias("value")
    )
    streamed = shares.select("lang", "term", "source", "p", "base").repartition("lang", "term")
    streamed = streamed.sortWithinPartitions("lang", "term", "source")
    both = streamed.mapInArrow(_stream_corrections, "lang string, source string, item string, value long")
    corrections = one.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).unionByName(both)
    corrections = materialize(corrections, "pair-corrections")
    turned = corrections.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = neither.unionByName(corrections).unionByName(turned).groupBy("lang", "source", "item")
    pairs = pairs.agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    terms = shares.filter("p > q").select(
        "lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value"), F.lit("term").alias("part")
    )

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    )
    return ranked.select("lang", "source", "part", "item", "value", "rank")
