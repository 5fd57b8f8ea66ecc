"""Land delivered feed files as typed raw tables, quarantining rows that fail.

Text values ``NULL``, ``null``, ``N/A`` and the empty string (after trimming)
become null; other text is kept as delivered.  A row is rejected when its
record id is null or blank, or when a number, date or timestamp value cannot
be read as its type; rejected rows keep their delivered values (as JSON text)
and the reasons.  Each feed is landed by one job that writes both outcomes
(partitioned by ``LANDING``).

Files are known by name and content.  One that was landed before is skipped; any
other lands whole, whatever its rows say about their origin.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualivault.functions.columns import count_where
from qualivault.sources import fs
from qualivault.sources.feeds import LOAD_COLUMNS, FeedSpec

NULL_TOKENS = ["NULL", "null", "N/A", ""]

# Values of load columns a delivered file does not carry: the load time, the
# file the row came from, and no source hash (the backfill job fills it).
LOAD_COLUMN_DEFAULTS = {
    "_RAW_LOAD_TS": lambda: F.localtimestamp(),
    "_SOURCE_FILE": lambda: F.col(FILE),
    "_ROW_HASH": lambda: F.lit(None).cast("string"),
}
LOADED, REJECTED = "loaded", "rejected"
FILE = "_DELIVERED_FILE"


class Landed(NamedTuple):
    """Files left out; rows of the others; those of them loaded, rejected, and loaded with load columns filled in."""

    skipped: int
    read: int
    loaded: int
    rejected: int
    defaulted: int


def with_file(part: DataFrame) -> DataFrame:
    """Delivered rows with the name of their file."""
    return part.withColumn(FILE, F.element_at(F.split(F.input_file_name(), "/"), -1))


def file_contents(parts: Sequence[DataFrame]) -> DataFrame:
    """FILE_NAME, FILE_ROWS and CONTENT of each delivered file: a sum over its rows, in any order."""
    def of(part: DataFrame) -> DataFrame:
        values = [c for c in part.columns if c != FILE]
        row = F.xxhash64(*values, *[F.isnull(c) for c in values]).cast("decimal(19,0)")
        return part.groupBy(F.col(FILE).alias("FILE_NAME")).agg(F.count(F.lit(1)).alias("FILE_ROWS"), F.sum(row).cast("decimal(38,0)").alias("CONTENT"))

    return reduce(DataFrame.unionByName, map(of, parts))


def normalise_text(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(col).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def typed_landing(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed columns plus LANDING (loaded/rejected), REJECT_REASON and, for rejected
    rows, the delivered values as JSON."""
    df = df if FILE in df.columns else with_file(df)
    source_types = dict((f.name, f.dataType) for f in df.schema.fields if f.name != FILE)
    cols, problems = [], []
    for field in spec.schema.fields:
        name, target = field.name, field.dataType
        if name in LOAD_COLUMNS and name not in source_types:
            cols.append(LOAD_COLUMN_DEFAULTS[name]().cast(target).alias(name))
            continue
        if name not in source_types:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        src = source_types[name]
        value = normalise_text(name) if isinstance(src, T.StringType) else F.col(name)
        if isinstance(target, T.StringType):
            typed = value.cast("string")
        elif src == target:
            typed = value
        else:
            typed = value.try_cast(target)
            problems.append(F.when(value.isNotNull() & typed.isNull(),
                                   F.lit(f"{name} is not a {target.simpleString()}")))
        cols.append(typed.alias(name))
    key = spec.key
    key_value = normalise_text(key)
    problems.insert(0, F.when(key_value.isNull() | (F.trim(key_value) == ""),
                              F.lit(f"{key} is missing")))
    reason = F.concat_ws("; ", *problems)
    # worked out for rejected rows only: most rows are loaded
    original = F.when(reason != "", F.to_json(F.struct(*[F.col(c) for c in df.columns if c != FILE])))
    staged = df.select(*cols, F.when(reason == "", None).otherwise(reason).alias("REJECT_REASON"),
                       original.alias("_ORIGINAL"))
    return staged.select(
        *[F.col(f.name) for f in spec.schema.fields],
        F.lit(any(c not in source_types for c in LOAD_COLUMNS)).alias("LOAD_COLUMNS_FILLED"),
        F.when(F.col("REJECT_REASON").isNull(), LOADED).otherwise(REJECTED).alias("LANDING"),
        "REJECT_REASON", F.col("_ORIGINAL").alias("DELIVERED_VALUES"))


def read_csv_feed(spark: SparkSession, path: str, spec: FeedSpec) -> list[DataFrame]:
    """Delivered CSV files with every column as text: one frame per layout.

    A layout is a header line.  Load columns that its files don't carry are missing
    in its frame and get their defaults on landing.  Files are split over tasks, but for
    those of a layout in which a text holds a line break.
    """
    layouts = {}
    for file, header in fs.first_lines(spark, path).items():
        layouts.setdefault(header, []).append(file)
    frames = []
    for files in layouts.values():
        delivered = (spark.read.option("header", True).option("inferSchema", False).option("quote", '"')
                     .option("escape", '"').option("multiLine", has_line_breaks(spark, files)).option("mode", "PERMISSIVE").csv(files))
        frames.append(delivered.select([f.name for f in spec.schema.fields if f.name in delivered.columns]))
    return frames


def has_line_breaks(spark: SparkSession, files: Sequence[str]) -> bool:
    """Whether a quoted text goes on in the next line: then quotes in its first line don't pair up."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(files).where(quotes % 2 == 1).isEmpty()


def landing_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType([*spec.schema.fields, T.StructField("LOAD_COLUMNS_FILLED", T.BooleanType()), *(
        T.StructField(name, T.StringType()) for name in ("REJECT_REASON", "DELIVERED_VALUES", "LANDING"))])


def land(parts: Sequence[DataFrame], spec: FeedSpec, target: str, skip: Sequence[str] = ()) -> tuple[int, int, int]:
    """Write one feed's landing (both outcomes) under ``target``, without the files named in ``skip``.

    Returns the rows loaded, the rows rejected, and how many of those loaded had
    their load columns filled in.
    """
    parts = [part if FILE in part.columns else with_file(part) for part in parts]
    if skip:
        parts = [part.where(~F.col(FILE).isin(*skip)) for part in parts]
    write_landed(reduce(DataFrame.unionByName, [typed_landing(part, spec) for part in parts]), target)
    loaded, filled = F.col("LANDING") == LOADED, F.col("LOAD_COLUMNS_FILLED")
    return tuple(landed_rows(parts[0].sparkSession, spec, target).agg(
        count_where(loaded), count_where(~loaded), count_where(loaded & filled)).first())


def write_landed(rows: DataFrame, target: str) -> None:
    rows.write.mode("errorifexists").partitionBy("LANDING").parquet(target)


def landed_rows(spark: SparkSession, spec: FeedSpec, *targets: str) -> DataFrame:
    """All rows of some landings in one folder, loaded and rejected."""
    schema, folder = landing_schema(spec), targets[0].rsplit("/", 1)[0]
    return spark.read.schema(schema).option("basePath", folder).parquet(*targets).select(schema.fieldNames())


def loaded_rows(spark: SparkSession, spec: FeedSpec, *targets: str) -> DataFrame:
    """The typed raw table of some landings (rejected rows and landing columns removed)."""
    return landed_rows(spark, spec, *targets).where(F.col("LANDING") == LOADED) \
        .select(spec.schema.fieldNames())


def quarantined_rows(spark: SparkSession, spec: FeedSpec, *targets: str) -> DataFrame:
    return landed_rows(spark, spec, *targets).where(F.col("LANDING") == REJECTED).drop("LANDING")
