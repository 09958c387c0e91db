import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = corpus_pipeline.stored(stage(spark, now, small_dir), "test")
        assert new.columns == docs.columns, name
        assert 0 < new.count() and not new.select("doc_id", "text").exceptAll(now.select("doc_id", "text").distinct()).join(now, "doc_id", "left_anti").count()
        now = new
    out = corpus_pipeline.STAGES[-1][1](spark, now, small_dir)
    assert out.count() == now.count()
