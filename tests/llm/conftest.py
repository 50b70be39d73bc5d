import pytest

from contrail.llm.queries import load_tokenizer

DOCUMENT = "doc_id bigint, text string, lang string, source string"

# Rows made up for the tests: null and empty texts, ties, repeated rows, a long text.
ODD_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n ", "en", None),
    (4, "Same words here in both copies of this text.", "en", "a"),
    (5, "same WORDS here in both copies of this text.", None, "b"),
    (6, "same WORDS here in both copies of this text.", None, "b"),
    (6, "same WORDS here in both copies of this text.", None, "b"),
    (7, "É" * 30 + "\nline that others share\nlast", "fr", "é"),
    (8, "  LINE that others share\t\nline that others share\nfirst", "fr", "é"),
    (9, "word " * 20_000, "en", "b"),
    (None, "a row without an id", "en", "c"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd rows, with extra columns named like those the operators use inside."""
    docs = spark.createDataFrame(ODD_ROWS, DOCUMENT)
    for name in ("id", "content", "document", "part", "size", "target", "turns", "node", "row", "spans", "keep_id"):
        docs = docs.selectExpr("*", f"'x' AS {name}")
    return docs.repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="session")
def byte_bpe():
    return load_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    """(doc_id, text, lang, source) of the small corpus, as Python rows."""
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    return rows.select("doc_id", "text", "lang", "source").collect()
