import numpy as np

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0)], docs.schema)
    docs = docs.union(odd)
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, spark.createDataFrame(stage(spark, kept, sf001).toPandas().astype(object).where(lambda d: d.notna(), None), docs.schema)
        assert kept.join(before, "doc_id", "left_anti").count() == 0
    pieces = corpus_pipeline.pack_sequences(spark, kept, sf001).toPandas()
    assert set(pieces.doc_id) == {r.doc_id for r in kept.collect()}
    assert sum(len(np.frombuffer(b, "<u4")) for b in pieces.token_bytes) == pieces.drop_duplicates("doc_id").doc_tokens.sum()
