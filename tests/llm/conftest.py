import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text, source, lang)`` rows, with columns whose names the operators also use."""

    def make(rows, repeat=1):
        full = [(i, t, k, s, None if t is None else len(t), 1, "x") for i, t, s, k in rows] * repeat
        return spark.createDataFrame(full, COLUMNS + ", size long, kept string")

    return make


#: Nulls, empty and blank texts, a repeated row, ties and one long text; made up for the tests.
ODD = [
    (1, "one two three four", "a", "en"),
    (2, "one two three four", "a", None),
    (2, "one two three four", "a", None),
    (3, None, None, None),
    (4, "", "b", "en"),
    (5, " \n\t", None, "en"),
    (None, "no id at all", "b", "en"),
    (6, "long " * 50_000, "b", "en"),
    (7, "naïve ЖЖ 日本語 \U0001f600 Ünicode", "c", "fr"),
]


@pytest.fixture(scope="session")
def odd(make_docs):
    return make_docs(ODD)


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
