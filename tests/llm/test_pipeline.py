"""The corpus pipeline over the smallest tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from encore.llm import near_duplicates
from encore.llm.tables import read, saved
from tests.conftest import data_dir


def test_stages_follow_each_other(spark):
    location = data_dir("sf0.001")
    documents = read(spark, location, "documents")
    docs, ids = documents, {r.doc_id for r in documents.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, saved(stage(spark, docs, location), "stage")
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(left) == len(set(left)) and 0 < len(left) and set(left) <= ids
        ids = set(left)
        if name != "encoding":
            assert docs.schema.names == documents.schema.names
        if name == "near-duplicates":
            groups = near_duplicates.near_duplicates(before, corpus_pipeline.COPY_PERCENT)
            assert ids == {r.component_id for r in groups.collect()}
    assert docs.where("n_tokens > 0").count() > 0.9 * len(ids)
