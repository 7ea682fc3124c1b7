"""The stages of the corpus pipeline on small made-up texts."""

import corpus_pipeline


def test_near_duplicates_keep_unlike_documents_under_one_id(spark):
    long = "a text with quite a few words that stands here to be copied by others"
    rows = [(5, long), (5, "something else altogether, told in other words than those above"), (9, long), (9, long), (None, None), (42, "a third text, again of other words"), (None, "")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in rows})
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_whole_pipeline(spark, tmp_path):
    rows = [(i, f"text number {i} of " + ("a rotten scoundrel" if i % 4 == 0 else "a kind neighbour and the cat") + f" with {i * 7} things", "en") for i in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert not any(i % 4 == 0 for i in packed.doc_id) and packed.doc_id.nunique() > 40
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
