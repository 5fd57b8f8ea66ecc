"""The corpus pipeline from raw documents to packed sequences."""

from pyspark.sql import functions as F

import corpus_pipeline
from qualivault.llm.packing import encoder
from qualivault.llm.queries import vocabulary


def test_stages_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept
        kept = stage(spark, before, sf0001).cache()
        assert kept.schema.names == docs.schema.names, name
        assert kept.join(before, "doc_id", "left_anti").isEmpty(), name
    assert 0 < kept.count() < docs.count()
    assert kept.where("text rlike 'AKIA[A-Z0-9]{12}'").isEmpty()
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
    ids = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert {doc: encoder(vocabulary()).decode(x[:-1]) for doc, x in ids.items()} == {r.doc_id: r.text for r in kept.collect()}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


def test_one_row_of_each_group_of_near_duplicates_stays(spark, sf0001):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(60)) for w in ("ab", "cd", "ef", "gh"))  # made-up texts
    rows = [(5, one), (3, one), (3, one), (None, one), (None, two), (None, two), (7, three), (7, four), (6, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, one), (None, two), (6, three), (7, four)], key=str)


def test_extra_columns_pass_through(spark, sf0001):
    text = " ".join(f"ab{i}" for i in range(60)) + " password=abcdefgh1"  # made up
    rows = [(1, text, 0, 7, 8, {"a": 1}, "m"), (2, None, None, None, 9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, row_id int, row_number int, tags map<string, int>, masked string")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, kept, sf0001)
        assert kept.schema.names == docs.schema.names
    masked = text.replace("password=abcdefgh1", "[secret]")
    assert sorted(map(tuple, kept.collect())) == [(1, masked, len(masked), *rows[0][3:]), rows[1]]


def test_stages_on_an_empty_table(spark, sf0001):
    kept = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, sf0001)
        assert kept.isEmpty()
