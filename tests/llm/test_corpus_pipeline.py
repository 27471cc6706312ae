"""The stages after each other on a sample collection."""

from __future__ import annotations

import corpus_pipeline
from fundscope.llm.common import read_documents


def test_stages(spark, small_root):
    docs = read_documents(spark, small_root)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, small_root), name)
        after = docs.count()
        assert 0.5 * before < after <= before, name
        assert name == "bpe" or docs.columns == columns
        before = after
    assert docs.select("doc_id").distinct().count() == before
