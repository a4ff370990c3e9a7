import pytest

# Made-up texts: odd characters, missing and empty texts, copies, near copies and a passage that two documents share.
PASSAGE = " ".join(f"shared{i}" for i in range(70))
NEAR = [f"word{i}" for i in range(80)]
TEXTS = [
    (1, "The quick brown fox.\nIt jumps over the lazy dog."), (2, "The quick  brown fox.\nIt jumps over the lazy dog."),
    (3, None), (4, ""), (5, " \n\t"), (6, "one two"), (7, "ONE two"), (8, "start " + PASSAGE + " end"),
    (9, "other words first " + PASSAGE), (10, " ".join(NEAR)), (11, " ".join(NEAR[:-2] + ["x", "y"])),
    (12, " ".join(["to"] * 400)), (13, " ".join(["to"] * 130)), (14, "naïve 東京 😀 <|endoftext|> it's 12.5%"),
    (15, " ".join(f"long{i % 977}" for i in range(30_000))), (16, "The quick brown fox.\nIt jumps over the lazy dog."),
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def docs(spark):
    """The texts with further columns, some named like those that the operators return."""
    rows = [(i, t, "en" if i % 2 else None, i, "kept") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, kept string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("doc_id < 0")


@pytest.fixture(scope="session")
def with_null_id(spark, docs):
    return docs.unionAll(spark.createDataFrame([(None, "a row without id", None, None, None)], docs.schema))
