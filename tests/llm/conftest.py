import pytest

COLUMNS = "doc_id long, text string, lang string, words string, keep_bits int, n_words string, host string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, very long and repeated texts, null and repeated ids, and columns with names that the
    operators use themselves. Every text is made up for the tests."""
    text = "One two three four five six seven eight nine ten\nand a second line of plain words"
    rows = [(0, text), (1, None), (2, ""), (3, " \t\n\n "), (4, "word " * 60_000), (5, text), (5, text), (None, text), (None, None), (6, "Été, ΑΣ 한국 <|endoftext|> x")]
    return spark.createDataFrame([(i, t, None, "w", 1, "n", None) for i, t in rows], COLUMNS)
