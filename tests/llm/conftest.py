import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Rows made up for the tests: nulls, empty and white-space texts, repeated rows, ties and a long text.
ODD_TEXTS = [None, "", " \n\t", "One two three.", "One two three.", "é" * 70, "word " * 3000]


@pytest.fixture(scope="session")
def table(spark):
    """Build a documents table from (doc_id, text) rows, with extra columns of clashing names."""
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("source", StringType()),
                         StructField("size", StringType()), StructField("part", StringType()), StructField("copy", StringType()),
                         StructField("fingerprint", StringType()), StructField("range", StringType())])

    def build(rows, source=lambda i: f"s{i % 3}"):
        return spark.createDataFrame([(i, t, source(i or 0), "x", None, "y", "z", "w") for i, t in rows], schema)

    return build


@pytest.fixture(scope="session")
def odd(table):
    return table([*enumerate(ODD_TEXTS), (3, "One two three."), (None, "no id here")])
