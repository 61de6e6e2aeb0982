"""Word splitting and document naming.

A word is a maximal run of characters other than the five whitespace
separators of the classic line tokenizer: space, tab, LF, CR and form feed.
Vertical tab, no-break space and zero-width space are word characters, and
words keep their exact bytes (no case folding or Unicode normalization).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator characters: space, tab, line feed, carriage return, form feed.
SEPARATORS = " \t\n\r\f"

# Java regular expressions for one word (a run of non-separator characters)
# and for one run of separators.
WORD_PATTERN = r"[^ \t\n\r\f]+"
SEPARATOR_RUN = r"[ \t\n\r\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Array of the words of ``text`` in order; null text gives null (no words).

    Splitting at separator runs leaves empty strings only where the text
    starts or ends with a separator, and those are removed; this is the same
    array as extracting every match of ``WORD_PATTERN``, in less time.
    """
    return F.array_remove(F.split(_col(text), SEPARATOR_RUN), "")


def has_word(text) -> Column:
    """True when ``text`` holds at least one word."""
    return _col(text).rlike(WORD_PATTERN)


def word_count_of(text) -> Column:
    """Number of words in ``text`` (0 for null)."""
    return F.coalesce(F.size(words(text)), F.lit(0)).cast("bigint")


def doc_name(path) -> Column:
    """The part of a path after its last '/', exactly as stored."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
