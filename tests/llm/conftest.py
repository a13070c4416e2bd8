import pytest

ODD_COLUMNS = ("score", "shard", "virtual_slot", "benchmark_hits", "toxicity", "words", "fingerprint", "mix_pass", "place", "row")


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with columns named like the operators' own."""
    def build(rows, sources=None):
        sources = sources or ["web"] * len(rows)
        schema = "doc_id bigint, text string, source string, " + ", ".join(f"{c} string" for c in ODD_COLUMNS)
        return spark.createDataFrame([(i, t, s, *ODD_COLUMNS) for (i, t), s in zip(rows, sources)], schema)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Made-up rows: null ids and texts, empty and very long texts, repeated rows and ties."""
    return documents([(1, "one two three four"), (1, "one two three four"), (2, None), (3, ""), (None, "five six"), (None, None),
                      (4, "word " * 60_000), (5, "ONE two\tthree\nfour"), (6, " \n ")],
                     ["a", "a", None, "b", "b", None, "c", "a", "b"])
