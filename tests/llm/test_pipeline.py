"""The corpus pipeline keeps the table's columns and what each stage promises."""

import os

import corpus_pipeline as pipeline


def test_stages_hand_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, count = docs.schema, docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in schema], name
        assert 0.5 * count < docs.count() <= count
    mixed = pipeline.run(spark, folder).collect()
    assert mixed and all(1 <= r.copies <= 3 for r in mixed)
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in docs.collect()}
