"""The corpus pipeline from documents to the mix."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_documents_whole(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumnRenamed("lang", "row")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
    mixed = corpus_pipeline.mix(spark, docs, small_dir)
    assert mixed.columns[:len(columns)] == columns and mixed.count() > 0


def test_stages_on_odd_and_empty_tables(spark, docs, no_docs, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, small_dir).count() == 0
        stage(spark, docs, small_dir).count()


def test_one_near_copy_stays_of_each_group(spark):
    one, other, third = (" ".join(f"{word}{i}" for i in range(40)) for word in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, other), (None, other), (3, third), (1, third), (5, None)]
    found = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, one), (None, other), (1, third), (5, None)], key=str)
