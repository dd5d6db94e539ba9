"""The corpus pipeline on real tables, and its stages on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_shards(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    out = corpus_pipeline.run(spark, odd_dir)
    assert out.columns == [*docs.columns, "shard_bytes", "shard", "text_bytes"]
    ids = out.select("doc_id").distinct()
    assert 0 < ids.count() < docs.count()
    assert ids.join(docs, "doc_id", "left_anti").isEmpty()


def test_every_stage_takes_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
