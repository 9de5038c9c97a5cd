import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf0001)
        assert after.columns == docs.columns
        assert {r[0] for r in after.select("doc_id").collect()} <= {r[0] for r in kept.select("doc_id").collect()}
        kept = after
    assert corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().count() == kept.count()
