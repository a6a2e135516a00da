import pytest

# Texts made up for the tests, with what corpora really hold: nulls, empty texts, copies
# that differ in white space, other scripts, control strings and one very long word.
ODD = [None, "", " \n\t", "a  b", "a b", "a\tb ", "Don't  we'll!?  \n 12é x", "ß" * 3000, "日本語 text 🙂", "<|end|> '’s", "a b"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under keys that repeat or are null, beside columns with clashing names."""
    rows = [(None if i == 3 else i - i // 10, t, None if i % 3 == 0 else f"s{i % 2}", "x", i, 1.0) for i, t in enumerate(ODD)]
    kind = "doc_id long, text string, source string, row string, kept int, `a.b` double"
    return spark.createDataFrame(rows, kind)
