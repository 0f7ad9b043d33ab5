import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Texts made up for the tests: null, empty, blank, repeated, very long, odd characters, near copies.
TEXTS = [
    None, "", " \n\t ", "one", "two words", "One TWO three", "one two three", "one two three",
    " ".join(f"word{i % 97}x{i}" for i in range(3000)), "same " * 5000, "é́ 日本語 🎉 <|endoftext|> </s> ▁▁ a b",
    "line one.\nline two.\nline one.\n" * 5, "x" * 20000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with null ids, repeated ids, repeated rows and a column whose name operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, "a row without id", None, None, None), (5, "another text under id five", "de", "s1", 3)]
    return spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 AS kept", "'x' AS start").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
