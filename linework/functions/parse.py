"""Strict 32-bit integer parsing.

A valid integer is an optional '+' or '-' followed by one or more ASCII
digits, with nothing around it, whose value lies in the signed 32-bit range.
Leading zeros are allowed. Spark's own cast trims spaces, so the form is
checked first and the cast (``try_cast``, null on overflow) only gives the
value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text form of a decimal integer; \A and \z anchor at the very ends
# (unlike ^ and $, which also match before a trailing line terminator).
INT32_FORM = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_value(text) -> Column:
    """The 32-bit value of ``text``, or null when it is not a valid integer."""
    t = _col(text)
    return F.when(t.rlike(INT32_FORM), t.try_cast("int"))


def int32_reason(text, empty_reason: str = "empty", null_reason: str = "null") -> Column:
    """Why ``text`` is not a valid integer, or null when it is one.

    'null' for null text, 'empty' for '', 'range' for the right form outside
    32 bits and 'format' for anything else.
    """
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(null_reason))
        .when(t == "", F.lit(empty_reason))
        .when(~t.rlike(INT32_FORM), F.lit("format"))
        .when(t.try_cast("int").isNull(), F.lit("range"))
    )


def is_digit_leading(word) -> Column:
    """True when the word starts with an ASCII digit 0-9."""
    return _col(word).rlike(r"\A[0-9]")
