"""The corpus pipeline over the smallest documents and over no documents."""

import os

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_no_unknown_document(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.materialize(stage(spark, docs, source))
        now = {r.doc_id for r in kept.select("doc_id").collect()}
        assert now <= ids and len(now) > 0.8 * len(ids), name
        assert kept.columns[:5] == docs.columns[:5], name
        docs, ids = kept, now
    assert docs.columns[5:] == ["mix_pass", "mix_place"]


def test_no_documents(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "plain words"), (2, "版权所有"), (3, None), (4, "12 - 34"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for unlabelled in (docs, docs.selectExpr("*", "cast(null as string) lang")):
        kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
        assert kept.columns == unlabelled.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_short_benchmark_items_drop_only_documents_made_of_them(spark, scratch):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "Paris"), (2, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, "We went to Paris in spring."), (2, "paris!"), (3, f"{'word ' * 40}{passage}"), (4, "nothing"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()) == [1, 4, 5]


def test_documents_without_a_length_column(spark):
    rows = [(i, f"Text {i} is about nothing.\nPage {i} of the daily report", "en", "web") for i in range(6)] + [(6, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    cut = corpus_pipeline.drop_recurring_lines(spark, docs, "")
    assert cut.columns == docs.columns and cut.count() == 7
