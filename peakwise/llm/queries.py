"""The operators applied to whole tables of a data folder.

Each function takes ``(spark, folder)`` and returns one row per document, page
or result. ``folder`` holds ``documents``, ``pages`` and ``embeddings`` as
Parquet. Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwise.llm import languages, nearest, packing, page_text, personal_data, pieces, quality, repeated_spans, secret_scan, sharding, similar_texts
from peakwise.llm.spans import listed, of_kind

SHARDS = 40


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def counted(spans: str, kinds: list[str]) -> list:
    """The number of spans of each kind, as ``n_<kind>``."""
    return [F.size(of_kind(spans, k)).cast("long").alias(f"n_{k}") for k in kinds]


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts of the strict kinds."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *counted("base", list(personal_data.BASE)), personal_data.digest(F.col("base")).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each page."""
    return page_text.extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokenizer fit and verdict of each document."""
    return quality.document_quality(table(spark, folder, "documents"), tokenizer("byte_bpe_multi_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector id."""
    return nearest.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = pieces.encode_documents(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in a shuffle over 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(rows, SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                                    F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts of the base kinds."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    return found.select("doc_id", *counted("base", list(secret_scan.BASE)), personal_data.digest(F.col("base")).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under near-duplicate links."""
    return similar_texts.similar_documents(table(spark, folder, "documents")).drop("doc_key", "group")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that earlier documents hold."""
    return repeated_spans.remove_repeats(table(spark, folder, "documents")).select("doc_id", "text", "n_removed")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = languages.learn_languages(docs.where(~held_out))
    found = languages.label_languages(docs, known)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), F.col("share").alias("score"))
