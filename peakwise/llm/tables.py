"""Written intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwise.session import output_path


#: Settings while a table is written: delete its shuffle files at the end, and
#: hand whole texts to Python in small batches.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    This cuts the lineage: a lost executor re-reads the table instead of
    repeating the work before it, and later joins know its real size. As the
    written table replaces them, the shuffle files behind it are deleted.
    """
    spark = df.sparkSession
    path = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Have a written table of a few numbers per row sent to all executors if
    its row count, read from the file footers, is within the bound; a larger
    one is left to a shuffle join."""
    return F.broadcast(df) if df.count() <= most_rows else df


def document_key() -> Column:
    """Tells documents apart by id and text."""
    return F.xxhash64("doc_id", "text").alias("doc_key")
