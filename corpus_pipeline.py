"""Prepares a corpus for training, from raw documents to packed sequences.

``STAGES`` are the steps in order.  Each takes ``(spark, docs, source_dir)``, where
``docs`` is what the step before it kept, and ``source_dir`` has the tables of
labels and benchmark items.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualivault.llm.decontaminate import clean_documents
from qualivault.llm.packing import pack
from qualivault.llm.quality import good_documents
from qualivault.llm.queries import table, vocabulary
from qualivault.llm.secrets import find_secrets, masked
from qualivault.llm.simhash import near_duplicates
from qualivault.session import shared_folder


def new_folder(spark: SparkSession) -> str:
    """A folder of its own below the cluster's shared one."""
    return f"{shared_folder(spark)}/corpus-pipeline/{uuid4().hex}"


def new_column(docs: DataFrame) -> str:
    """A column name that the documents don't have."""
    name = "row_number"
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id.

    Rows are told apart by a number stored with them, as ids may repeat or be
    missing.  A row without an id is kept only if no other of its group has one.
    """
    path, number = f"{new_folder(spark)}/numbered", new_column(docs)
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows, number).select(F.col("doc_id").alias(number), "component_id")
    order = F.struct(F.isnull("doc_id"), "doc_id", number)
    first = rows.select(number, "doc_id").join(groups, number).groupBy("component_id").agg(F.min(order).alias("kept"))
    return rows.join(first.select(f"kept.{number}"), number, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    return clean_documents(docs, table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mask and ``n_chars`` counted anew."""
    masked_text = new_column(docs)
    found = find_secrets(docs, carried=docs.columns).select("carried.*", masked(F.col("carried.text"), F.col("spans")).alias(masked_text))
    return found.withColumns({"text": F.col(masked_text), "n_chars": F.length(masked_text).cast("long")}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of the documents as token ids, and their places in training sequences."""
    return pack(docs, vocabulary(), with_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``source_dir``.

    Each stage's rows are written below the cluster's shared folder, and the next
    one reads them from there.
    """
    folder = new_folder(spark)
    docs = table(spark, source_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
