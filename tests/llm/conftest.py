import pytest

#: Columns that clash with names the operators use themselves.
EXTRA = "block long, _id string, rank int, text2 string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents(doc_id, text, lang, source, n_chars) from texts, with odd extra columns."""

    def build(texts, ids=None, sources=None):
        ids = list(range(len(texts))) if ids is None else ids
        sources = sources or ["a"] * len(texts)
        rows = [
            (i, t, None, s, None if t is None else len(t), 1, "x", 2, None) for i, t, s in zip(ids, texts, sources)
        ]
        schema = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"
        return spark.createDataFrame(rows, schema)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: missing, empty, blank, repeated, one very long word, other scripts and long runs."""
    return [None, "", " \t\n", "one", "one", "x" * 70_000, "ça ﬁ 一二 🧿", "a  b   c \n\n d ", "the cat sat " * 3000]


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
