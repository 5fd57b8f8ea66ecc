"""Language and quality models on documents that they never learned from."""

from pyspark.sql import functions as F

from qualivault.llm.language import identify_language
from qualivault.llm.quality import good_documents, score_quality


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_language_of_held_out_documents(spark, sf001):
    docs = read(spark, sf001, "documents")
    got = identify_language(docs.withColumn("score", F.lit("x")))
    assert got.count() == docs.count()
    right = got.where("held_out").join(docs, "doc_id").where("lang is not null and text rlike '[a-z]'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_of_odd_texts(spark):
    rows = [(i, "the cat and the dog " * 3, "en") for i in range(40)] + [(100 + i, "le chat et le chien " * 3, "fr") for i in range(40)]
    rows += [(900, None, "en"), (901, "", None), (902, "123 !?", "fr"), (None, "le chien et le chat", None), (903, "LE CHIEN", None), (904, "Ж", None)]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[900].score == 0
    assert got[None].lang_pred == got[903].lang_pred == "fr"
    assert got[904].lang_pred in ("en", "fr")
    none = identify_language(spark.createDataFrame([(1, "a cat", None)], "doc_id long, text string, lang string")).first()
    assert (none.lang_pred, none.accepted) == ("und", False)
    assert identify_language(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = read(spark, sf001, "documents"), read(spark, sf001, "labels")
    got = score_quality(docs.withColumn("words", F.lit(1)), labels)
    assert got.count() == docs.count()
    hits = got.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted").alias("p"), F.avg("score").alias("s")).collect()
    by = {r.quality: r for r in hits}
    assert by[1].p > 0.97 and by[0].p < 0.2 and by[1].s > by[0].s + 0.7
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in got.where("predicted = 1").select("doc_id").collect()}


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(docs.limit(0), none).collect() == []
    one = score_quality(docs, spark.createDataFrame([(1, 1), (2, 0), (2, None)], "doc_id long, quality int")).collect()
    assert len(one) == 4 and all(0 <= r.score <= 1 for r in one)
