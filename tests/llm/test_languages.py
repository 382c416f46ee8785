"""Language labels on held-out and on mixed texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from peakwise.llm import languages


def learned(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    return docs, languages.learn_languages(docs.where("doc_id % 4 <> 2"))


def test_held_out_documents_and_mixed_texts(spark, odd):
    docs, known = learned(spark, odd)
    assert known.languages == ["de", "en", "es", "fr"]
    rows = docs.where("doc_id % 4 = 2 and lang is not null and text rlike '[a-z]'").select("doc_id", "text", F.col("lang").alias("truth"))
    found = languages.label_languages(rows, known).join(rows, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("truth")).cast("int"))).first()[0] > 0.98

    pick = lambda lang: rows.where(F.col("truth") == lang).orderBy(F.abs(F.length("text") - 600), "doc_id").first()["text"]
    english, german = pick("en"), pick("de")
    mixed = languages.label_languages(spark.createDataFrame([(1, f"{english}\n{german}\n{english}")], "doc_id int, text string"), known).first()
    spans = mixed["spans"]
    assert [s["lang"] for s in spans] == ["en", "de", "en"] and mixed["lang"] == "en" and 0.5 < mixed["share"] < 0.8
    # The borders may be off by a word or two.
    assert abs(spans[1]["start"] - len(english)) < 25 and abs(spans[1]["end"] - len(english) - len(german)) < 25


def test_scripts_narrow_the_candidates(spark):
    rows = [("el", "αυτό είναι ένα κείμενο"), ("ru", "это просто текст"), ("en", "this is a plain text")] * 5
    known = languages.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    texts = [(1, "άγνωστη λέξη"), (2, "неизвестно"), (3, "zzz"), (4, "漢字"), (5, "12 + 34"), (6, None), (7, ""), (7, "")]
    found = languages.label_languages(spark.createDataFrame(texts, "doc_id int, text string"), known).collect()
    labels = sorted((r["doc_id"], r["lang"]) for r in found)
    assert labels[:3] == [(1, "el"), (2, "ru"), (3, "en")] and labels[3][1] in known.languages
    assert labels[4:] == [(5, "und"), (6, "und"), (7, "und"), (7, "und")]
    assert all(r["share"] == 0 and r["spans"] == [] for r in found if r["lang"] == "und")


def test_odd_tables(spark, documents, nothing):
    known = languages.learn_languages(documents)
    assert languages.label_languages(documents, known).count() == documents.count()
    assert languages.label_languages(nothing, known).count() == 0
    unknown = languages.learn_languages(nothing)
    assert {r["lang"] for r in languages.label_languages(documents, unknown).collect()} == {"und"}


def test_long_texts_take_part_whole(spark, odd):
    docs, known = learned(spark, odd)
    text = docs.where("lang = 'fr' and length(text) > 2000").orderBy("doc_id").first()["text"] * 300
    row = languages.label_languages(spark.createDataFrame([(1, text)], "doc_id int, text string"), known).first()
    assert row["lang"] == "fr" and row["spans"][-1]["end"] > len(text) - 50
