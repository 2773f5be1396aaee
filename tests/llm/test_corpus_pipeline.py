import os

import corpus_pipeline


def test_each_stage_keeps_columns_and_only_given_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert 0 < kept.count() <= before, name
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        before, docs = kept.count(), kept
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert docs.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def test_documents_without_any_language_stay(spark):
    rows = [(1, "some words", None), (2, "quelques mots", None), (3, "漢字", None), (4, "12 !", None), (5, None, None), (6, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect())) == rows[:3]
