import os

import corpus_pipeline


def test_pipeline_runs_and_keeps_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, root).count() > 100


def test_stages_take_empty_and_odd_documents(spark, data_dir, documents, empty):
    root = os.path.join(data_dir, "sf0.001")
    for table in (documents, empty):
        for _, stage in corpus_pipeline.STAGES:
            assert (stage(spark, table, root).count() > 0) == (table is documents)
