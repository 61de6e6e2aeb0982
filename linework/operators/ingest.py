"""Text-to-table loaders for the line formats of the classic jobs.

Each ``classify_*`` function adds typed fields and a ``reason`` column (null
for a good line) in one pass of built-in expressions; ``load_*`` keeps the
good rows and either fails on the first malformed line (``on_error='fail'``,
the classic behaviour) or leaves malformed lines out (``on_error='drop'``).
Quarantine tables come from the same classification, so the good rows and
the rejects always split the input exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.parse import INT32_FORM, int32_reason, int32_value, is_digit_leading
from linework.functions.text import words


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _enforce(df: DataFrame, text: str, on_error: str) -> DataFrame:
    if on_error == "drop":
        return df.filter(F.col("reason").isNull())
    if on_error == "fail":
        # The check sits in a filter so that it cannot be pruned away.
        boom = F.raise_error(F.concat(F.lit("malformed line ("), F.col("reason"), F.lit("): "),
                                      F.coalesce(F.col(text), F.lit("<null>"))))
        return df.filter(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(boom.cast("boolean")))
    raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")


# ---------------------------------------------------------------- integers

def classify_integer_lines(df: DataFrame, text: str = "line") -> DataFrame:
    """Adds ``value`` (int or null) and ``reason``: null, 'null', 'empty', 'format' or 'range'."""
    return df.withColumns({"value": int32_value(text), "reason": int32_reason(text)})


def load_integers(df: DataFrame, text: str = "line", keep: Sequence[str] = (), on_error: str = "fail") -> DataFrame:
    """Lines that are whole 32-bit integers: ``[*keep, value]``."""
    classified = _enforce(classify_integer_lines(df, text), text, on_error)
    return classified.select(*keep, "value")


# ---------------------------------------------------------------- scores

def classify_score_lines(df: DataFrame, text: str = "line") -> DataFrame:
    """Adds ``name``, ``score`` and ``reason`` to ``name score [more words]`` lines.

    The exactly empty line is skipped (``skipped`` is true, ``reason`` null).
    Otherwise ``reason`` is 'blank' (no word), 'one_word', 'format' (the second
    word is not a signed ASCII-digit integer) or 'range' (outside 32 bits).
    """
    w = words(text)
    second = F.get(w, 1)
    n = F.size(w)
    reason = (
        F.when(_col(text) == "", F.lit(None).cast("string"))
        .when(n == 0, F.lit("blank"))
        .when(n == 1, F.lit("one_word"))
        .when(~second.rlike(INT32_FORM), F.lit("format"))
        .when(second.try_cast("int").isNull(), F.lit("range"))
    )
    return df.withColumns({
        "name": F.get(w, 0),
        "score": int32_value(second),
        "reason": reason,
        "skipped": _col(text) == "",
    })


def load_scores(df: DataFrame, text: str = "line", keep: Sequence[str] = (), on_error: str = "fail") -> DataFrame:
    """Name-score lines: ``[*keep, name, score]``; trailing words are ignored."""
    classified = _enforce(classify_score_lines(df, text).filter(~F.col("skipped")), text, on_error)
    return classified.select(*keep, "name", "score")


def valid_scores(df: DataFrame, text: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Only the lines that give a name and a score: ``[*keep, name, score]``."""
    return classify_score_lines(df, text).filter(F.col("score").isNotNull()).select(*keep, "name", "score")


# ---------------------------------------------------------------- edges

def classify_edge_lines(df: DataFrame, text: str = "line", header: str = "child") -> DataFrame:
    """Adds ``kind`` ('header', 'edge' or 'reject'), ``child``, ``parent`` and ``reason``.

    A header's first word is ``header`` and it has at most two words. Other
    lines need exactly two words; the rest are rejects with reason 'blank',
    'one_word' or 'many_words'.
    """
    w = words(text)
    n = F.size(w)
    is_header = (F.get(w, 0) == header) & (n <= 2)
    kind = F.when(is_header, F.lit("header")).when(n == 2, F.lit("edge")).otherwise(F.lit("reject"))
    reason = (
        F.when(is_header | (n == 2), F.lit(None).cast("string"))
        .when(n == 0, F.lit("blank"))
        .when(n == 1, F.lit("one_word"))
        .otherwise(F.lit("many_words"))
    )
    edge = ~is_header & (n == 2)
    return df.withColumns({
        "kind": kind,
        "child": F.when(edge, F.get(w, 0)),
        "parent": F.when(edge, F.get(w, 1)),
        "reason": reason,
    })


def load_edges(df: DataFrame, text: str = "line", keep: Sequence[str] = (), on_error: str = "fail") -> DataFrame:
    """Two-word ``child parent`` lines, headers dropped: ``[*keep, child, parent]``."""
    classified = classify_edge_lines(df, text).filter(F.col("kind") != "header")
    return _enforce(classified, text, on_error).select(*keep, "child", "parent")


def edges_of(df: DataFrame, text: str = "line", header: str = "child") -> DataFrame:
    """Only the edge lines (headers and malformed lines left out): ``[child, parent]``.

    A line whose first word is ``header`` is never an edge.
    """
    w = words(text)
    first = F.get(w, 0)
    return df.filter((F.size(w) == 2) & (first != header)).select(
        first.alias("child"), F.get(w, 1).alias("parent")
    )


# ---------------------------------------------------------------- headers

def drop_header_rows(df: DataFrame, text: str = "line", first_token: str | None = None,
                     contains: Sequence[str] = ()) -> DataFrame:
    """Drop lines whose first word is ``first_token`` or that contain any of ``contains``."""
    cond = F.lit(False)
    if first_token is not None:
        cond = cond | F.coalesce(F.get(words(text), 0) == first_token, F.lit(False))
    for marker in contains:
        cond = cond | F.coalesce(_col(text).contains(marker), F.lit(False))
    return df.filter(~cond)


# ---------------------------------------------------------------- mixed relations

SITE_HEADER_MARKERS = ("factoryname", "addressed")


def split_relations(df: DataFrame, text: str = "line", keep: Sequence[str] = (),
                    left: str = "factory", right: str = "address",
                    header_markers: Sequence[str] = SITE_HEADER_MARKERS) -> DataFrame:
    """Route mixed ``name… id`` / ``id name…`` lines: ``[*keep, side, key, name]``.

    A key word starts with an ASCII digit; the key is the last one. The name
    is every other word in order, joined by single spaces. The line is
    ``left`` when a non-key word comes before the key, else ``right``. Lines
    with a header marker or without a key word give no row. All of it is
    array functions evaluated in the scan's stage.
    """
    src = drop_header_rows(df, text, contains=header_markers) if header_markers else df
    w = words(text)
    flags = F.transform(w, lambda x: is_digit_leading(x))
    last_from_end = F.array_position(F.reverse(flags), F.lit(True))
    key_pos = F.size(w) - last_from_end + 1
    first_plain = F.array_position(flags, F.lit(False))
    side = F.when((first_plain > 0) & (first_plain < key_pos), F.lit(left)).otherwise(F.lit(right))
    name = F.array_join(F.filter(w, lambda x: ~is_digit_leading(x)), " ")
    staged = src.select(*keep, w.alias("_w"), last_from_end.alias("_lfe"), key_pos.alias("_kp"),
                        side.alias("side"), name.alias("name"))
    return staged.filter(F.col("_lfe") > 0).select(
        *keep, "side", F.element_at("_w", F.col("_kp").cast("int")).alias("key"), "name"
    )
