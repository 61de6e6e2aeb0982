"""Exact token totals for every context limit from a histogram of encoded lengths.

Documents are counted by encoded length, which leaves one row per different length.
Running sums from the longest length down then answer, for each length taken as a
context limit, how many documents fit, how many tokens they hold, and what cutting
the others at the limit keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.session import materialize

#: Lengths summed in one group; the groups' own totals are then few.
BLOCK = 4096


def length_histogram(docs: DataFrame, lengths) -> DataFrame:
    """``[tokens, n_docs]``: documents of each encoded length, stored so that texts are encoded once."""
    counted = docs.select(lengths.alias("tokens")).groupBy("tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    return materialize(counted, "length-histogram")


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each encoded length means as a context limit, one row per length.

    ``[context_limit, n_docs, docs_within, docs_over, share_within, tokens_within,
    tokens_kept, tokens_cut]``: documents of exactly, at most and over that length,
    the share of documents within it (the length is that quantile), the tokens of the
    documents within it, and the tokens kept and lost if every document is cut at the
    limit. Limits between two lengths follow from the next lower row: each of its
    ``docs_over`` documents keeps one token more per step. An empty histogram gives an
    empty result.
    """
    own = histogram.select("tokens", "n_docs", (F.col("tokens") * F.col("n_docs")).alias("sum"), F.expr(f"tokens div {BLOCK}").alias("block"))
    down = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = own.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("sum").alias("block_sum"))
    # One row per 4096 lengths: the longest document bounds it, not the number of documents.
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(down), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_sum").over(down), F.lit(0)).alias("sum_above"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = own.join(blocks, "block").select(
        "tokens",
        "n_docs",
        (F.col("docs_above") + F.coalesce(F.sum("n_docs").over(within), F.lit(0))).alias("docs_over"),
        (F.col("sum_above") + F.coalesce(F.sum("sum").over(within), F.lit(0))).alias("tokens_over"),
    )
    total = histogram.agg(F.sum("n_docs").alias("all_docs"), F.sum(F.col("tokens") * F.col("n_docs")).alias("all_tokens"))
    return over.join(F.broadcast(total)).select(
        F.col("tokens").alias("context_limit"),
        "n_docs",
        (F.col("all_docs") - F.col("docs_over")).alias("docs_within"),
        "docs_over",
        ((F.col("all_docs") - F.col("docs_over")) / F.col("all_docs")).alias("share_within"),
        (F.col("all_tokens") - F.col("tokens_over")).alias("tokens_within"),
        (F.col("all_tokens") - F.col("tokens_over") + F.col("tokens") * F.col("docs_over")).alias("tokens_kept"),
        (F.col("tokens_over") - F.col("tokens") * F.col("docs_over")).alias("tokens_cut"),
    )
