import pytest

#: Made-up rows with the cases that real tables rarely show: nulls, empty and
#: white-space texts, repeats, ties, one long text, and a clashing extra column.
ODD = [
    (1, None, None), (2, "", "a"), (3, " \t\n", "a"), (4, "one two  three", "a"), (5, "one two three", None),
    (6, "one\ntwo\tthree", "b"), (7, "Ünïcode – “quotes”\u00a0and\u3000spaces 🙂", "b"), (8, "x" * 40_000, "é"),
    (9, "word " * 9_000 + "end", "b"), (10, "| a | b |\n| a | b |\n\n  \nlast", "a"), (11, "a\x00b \x1c c\x85d", "a"),
    (12, " ".join(f"w{i}" for i in range(60)), "b"), (13, "start " + " ".join(f"w{i}" for i in range(60)), "b"),
    (14, " ".join(f"w{i}" for i in range(60)), "a"), (15, "end'll it's  'S 12ab", "a"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, source, "ids", f"t{i}") for i, text, source in ODD]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, ids string, _text string")


@pytest.fixture(scope="session")
def small_docs(spark, small_dir, odd_docs):
    """The stored sample and the odd rows as one table."""
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source")
    moved = odd_docs.selectExpr("doc_id + 1000000 as doc_id", "text", "source")
    return stored.unionByName(moved).cache()
