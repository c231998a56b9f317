"""Rows with nulls, empty and odd texts, ties and columns with clashing names."""

import pytest


@pytest.fixture
def odd_docs(spark):
    """Every column may be null; rows repeat; extra columns carry names that jobs use themselves."""
    rows = [
        (1, None, "a", 1, "x"), (2, "", "a", 2, None), (3, " \n\t ", None, 3, "x"), (4, "one", "b", 4, "x"),
        (5, "one", "b", 5, "x"), (5, "one", "b", 5, "x"), (6, "é" * 3000, "c", 6, "x"),
        (7, "word " * 30000, "c", 7, "x"), (None, "no id here at all", None, None, None), (8, "x" * 200000, "c", 8, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, component string")
