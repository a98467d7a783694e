"""All stages of the corpus pipeline over the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_the_stages_keep(spark, tiny_dir):
    packed = corpus_pipeline.run(spark, tiny_dir)
    documents = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    assert packed.count() > 0
    assert packed.select("doc_id").distinct().join(documents, "doc_id", "left_anti").count() == 0


def test_every_stage_but_the_last_keeps_the_columns(spark, odd_dir):
    docs = documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == documents.columns and docs.count() > 0
