"""Small document rows for the tests; every text is made up."""

DOCUMENTS = "doc_id long, text string, source string"


def documents(spark, texts, sources=None):
    """A documents table with ids from 0, or from (id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    sources = sources or [f"s{i % 2}" for i in range(len(rows))]
    return spark.createDataFrame([(i, t, s) for (i, t), s in zip(rows, sources)], DOCUMENTS)
