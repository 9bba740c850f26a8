"""The corpus pipeline over the small tables."""

import os

import corpus_pipeline
from veld.llm.staging import stage


def test_every_stage_acts_and_keeps_the_columns(spark, tables_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(tables_root, folder)
        docs = spark.read.parquet(f"{tables}/documents.parquet")
        columns, counts = docs.dtypes, [docs.count()]
        for name, function in corpus_pipeline.STAGES[:-1]:
            docs = stage(function(spark, docs, tables), "test")
            assert docs.dtypes == columns, name
            counts.append(docs.count())
        assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > counts[0] / 2
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
