"""Small document tables that the tests build themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, kept string, shard string, row string, text_key string, spans string"


@pytest.fixture(scope="session")
def documents(spark, odd):
    """The documents with nulls and repeated rows, and columns named like the operators' own."""
    rows = spark.read.parquet(f"{odd}/documents.parquet")
    return rows.select("doc_id", "text", "lang", *[F.lit("mine").alias(c) for c in ("kept", "shard", "row", "text_key", "spans")]).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def table_of(spark):
    """Turns (doc_id, text) pairs into a document table."""
    return lambda pairs: spark.createDataFrame([(i, t, "en", *["mine"] * 5) for i, t in pairs], SCHEMA)
