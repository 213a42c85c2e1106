import pytest

# Texts made up for the tests: no text, blanks, one word, repeats, control characters.
ODD_TEXTS = [None, "", " \n\t ", "word", "a b", "a b c " * 40, "x" * 200_000, "one two\r\nthree  four \x0b five",
             "é漢😀 ▁▁ b", "\0", "<|endoftext|> a", "a   b \n \n c "]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls in every column but doc_id, a repeated row, and columns that clash with made ones."""
    rows = [(i, t, None if i % 3 else "s", i, "own") for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, ids string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
