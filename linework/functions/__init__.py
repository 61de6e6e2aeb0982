"""Column expressions shared by the operators."""

from linework.functions.text import (
    SEPARATORS,
    WORD_PATTERN,
    doc_name,
    has_word,
    word_count_of,
    words,
)
from linework.functions.parse import (
    INT32_FORM,
    int32_reason,
    int32_value,
    is_digit_leading,
)

__all__ = [
    "SEPARATORS",
    "WORD_PATTERN",
    "INT32_FORM",
    "doc_name",
    "has_word",
    "int32_reason",
    "int32_value",
    "is_digit_leading",
    "word_count_of",
    "words",
]
