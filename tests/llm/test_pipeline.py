import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[0] / 2
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() <= counts[2]
