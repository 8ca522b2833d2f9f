"""Stages of the pipeline on small tables made up for the test."""

from __future__ import annotations

import corpus_pipeline
from llm.conftest import save_documents

from siteward.llm import shingle_join


def test_copies_with_a_replaced_passage(spark):
    words = [f"w{i}" for i in range(500)]
    changed = words[:200] + [f"new{i}" for i in range(45)] + words[245:]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, "another text of its own")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.component_id for r in shingle_join.similar_documents(documents).collect()} == {1, 2, 3}
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, "a clean text without an id"), (None, f"some {passage} more"), (7, "the same text twice"),
            (7, "the same text twice"), (7, "but this one differs from it"), (9, "the same text twice"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    save_documents(spark.createDataFrame([(1, passage)], "item_id bigint, text string"), tmp_path, "benchmark")
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    want = [rows[i] for i in (0, 1, 2, 4, 6)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
    clean = corpus_pipeline.drop_benchmark_copies(spark, kept, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((r for r in want if r != rows[1]), key=str)
