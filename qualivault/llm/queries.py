"""Each operator applied to its whole table, with the settings used in production.

Every function takes ``(spark, source_dir)``; ``source_dir`` holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualivault.llm.codebooks import compress_vectors, digest, with_label_error
from qualivault.llm.decontaminate import find_benchmark_text
from qualivault.llm.language import identify_language
from qualivault.llm.licenses import find_licenses
from qualivault.llm.mixing import mix_sources
from qualivault.llm.packing import pack
from qualivault.llm.quality import score_quality
from qualivault.llm.ranking import search
from qualivault.llm.repeats import remove_repeats
from qualivault.llm.secrets import find_secrets, listed
from qualivault.llm.simhash import near_duplicates
from qualivault.llm.urls import judge_pages
from qualivault.llm.vectors import near_duplicate_vectors


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words left in each document once passages of 35 words that occur elsewhere are gone."""
    return remove_repeats(table(spark, source_dir, "documents"), digest=True)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token ids, packed into sequences of 2,048."""
    return pack(table(spark, source_dir, "documents"), vocabulary())


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of vectors with one label and a cosine of 0.98 or more."""
    return near_duplicate_vectors(table(spark, source_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    return find_benchmark_text(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_language(table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprints, and components of documents within three bits."""
    return near_duplicates(table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return score_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in documents, with their places."""
    return find_licenses(table(spark, source_dir, "documents"))


#: Host, beginning of the path, and what the rule says.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by its address and those it is also known under."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_pages(table(spark, source_dir, "pages"), rules)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts of each kind, and all places."""
    found = find_secrets(table(spark, source_dir, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector as four bytes, and what the codes lose."""
    coded, books = compress_vectors(table(spark, source_dir, "embeddings"))
    code = F.array_join(F.transform("entry", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return with_label_error(coded).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mix_sources(table(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
