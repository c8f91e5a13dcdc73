"""The pipeline's stages on landed tables with missing and repeated rows."""

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, odd).checkpoint()
        assert after.columns == docs.columns and 0 < after.count() <= before.count(), name
        assert after.exceptAll(before).count() == 0, name
        before = after
    pieces = corpus_pipeline.packing(spark, before, odd)
    assert pieces.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
