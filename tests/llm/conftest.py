import pytest

# Odd texts made up for the tests: empty, blank, repeated, very long, marks of chat templates, rare characters.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  blanks  ",
    "same text",
    "Same TEXT",
    "É É é",
    "tab\tand\nline\r\n\n\n end ",
    "a▁b ▁ c▁",
    "½ Ⅷ ٣ x² 中文字符 ​zero \x00 nul ﬁ",
    "it's we'll 12345 !!! ... <|endoftext|> </s><s>",
    "x" * 50_000,
    "word " * 20_000,
    " " * 3_000 + "end",
    "🙂🙂 é",
]


@pytest.fixture
def odd_docs(spark):
    """``ODD_TEXTS`` with a null id, a repeated row, and extra columns named like columns that operators use."""
    rows = [(i, t, "en", i) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, 0), (4, "same text", "en", 4)]
    columns = "doc_id long, text string, lang string, n long, ids string, key string, bucket int, part int, n_tokens int"
    return spark.createDataFrame([(*r, "x", "y", 1, 2, 3) for r in rows], columns)


@pytest.fixture(scope="session")
def small_docs(spark, data_root):
    """All documents of the smallest tables."""
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


def pairs(df):
    """``(doc_id, text)`` of all rows."""
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
