"""The corpus pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline
from peakwise.llm.tables import written


def test_stages_keep_their_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = written(stage(spark, docs, odd), "test")
        assert after.columns == docs.columns, name
        docs = after
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.3 * counts[0]
    places = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert {r.doc_id for r in places.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
