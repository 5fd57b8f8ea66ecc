"""Sensor readings as a stream of arriving files.

Two Structured Streaming jobs read the landing folder of the sensor feed:

* ``start_vault_stream`` applies each micro-batch to the sensor hub, the
  batch-sensor link and the sensor satellite with the same loaders as the
  batch vault load.  Loaders append only keys not stored yet, so a micro-batch
  that is replayed after a restart adds nothing, and the result does not
  depend on how the stream was cut.
* ``start_feature_stream`` keeps per-batch sensor aggregates current.  The
  stream's state holds the copies of each reading.  A later copy takes the
  earlier one back, so re-sent readings count once, and late readings count.
  Each micro-batch stores how it changes the sums of the batches it touches;
  earlier readings are not read again.

Progress and state live in the Structured Streaming checkpoint; tables live in
the warehouse.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qualivault.plans import silver
from qualivault.plans.features import SENSOR_COLUMNS
from qualivault.plans.sensor_totals import ORDER, TOTALS, add_totals, features_from_totals, read_totals, reading_totals
from qualivault.plans.warehouse import Warehouse, new_id, utc_now
from qualivault.session import CLUSTER_SETTINGS
from qualivault.sources.feeds import FEED_SPECS, Feeds

SENSOR_OBJECTS = ["HUB_SENSOR", "LNK_BATCH_SENSOR", "SAT_SENSOR"]
#: What these objects take from a reading.
VAULT_COLUMNS = ["SENSOR_ID", "BATCH_ID", "SENSOR_TYPE", "LOCATION", "_RAW_LOAD_TS"]
STREAM = "STREAM"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def reading_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SPECS["sensor_readings"].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def apply_to_vault(batch: DataFrame, wh: Warehouse, as_of: datetime | None = None) -> dict[str, int]:
    """Append one micro-batch of readings to the sensor hub, link and satellite."""
    batch = batch.persist()
    try:
        feeds = Feeds(batch.sparkSession, "", lambda name: batch)
        objs = {o.name: o for o in silver.VAULT_OBJECTS}
        as_of = as_of or utc_now()
        return {n: silver.load_object(objs[n], feeds, wh, as_of) for n in SENSOR_OBJECTS}
    finally:
        batch.unpersist()


def start_vault_stream(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Run the sensor vault load over all files available now.

    Columns are chosen before the micro-batches are made, so that the others aren't read.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        apply_to_vault(batch, wh)
    return (reading_stream(spark, landing_dir, files_per_batch).select(VAULT_COLUMNS).writeStream
            .foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def changed_copies(readings: DataFrame) -> DataFrame:
    """From a stream of readings, the latest copy of each reading that a micro-batch changes,
    and with SIGN -1 the copy that counted before."""
    def latest(copies: Column) -> Column:  # nulls come first
        return F.array_max(F.transform(copies, lambda c: c["COPY"]))

    now = F.current_timestamp()  # one time for all rows of a micro-batch, also if it is replayed
    copies = readings.where("READING_ID is not null").select("READING_ID", F.struct(*ORDER, *SENSOR_COLUMNS).alias("COPY"), now.alias("SEEN"))
    seen = copies.groupBy("READING_ID").agg(F.collect_set(F.struct("COPY", "SEEN")).alias("COPIES"))
    changed = seen.select(latest(F.col("COPIES")).alias("LATEST"), latest(F.filter("COPIES", lambda c: c["SEEN"] != now)).alias("BEFORE")) \
        .where(~F.col("LATEST").eqNullSafe(F.col("BEFORE")))
    counted = [F.struct(F.col(c).alias("COPY"), F.lit(sign).alias("SIGN")) for c, sign in (("LATEST", 1), ("BEFORE", -1))]
    return changed.select(F.inline(F.array(*counted))).where("COPY is not null").select(*[f"COPY.{c}" for c in SENSOR_COLUMNS], "SIGN")


def store_changes(changes: DataFrame, batch_id: int, wh: Warehouse) -> None:
    """Store what a micro-batch changes; one that is replayed after a restart is stored once."""
    name = f"{batch_id:020d}"
    if not any(load.startswith(name) for load in wh.loads(STREAM, TOTALS)):
        add_totals(wh, STREAM, reading_totals(changes), f"{name}-{new_id()}")


def start_feature_stream(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Keep per-batch sensor aggregates current over all files available now."""
    changes = changed_copies(reading_stream(spark, landing_dir, files_per_batch))
    with state_on_disk(spark):
        return (changes.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: store_changes(rows, batch_id, wh))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in the block keep their state, which holds every reading, on disk."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, CLUSTER_SETTINGS[STATE_STORE])
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def streamed_sensor_features(wh: Warehouse, batch_master: DataFrame) -> DataFrame:
    """The sensor features of batches known to the batch master, as of the last micro-batch."""
    ids = batch_master.select("BATCH_ID").where(F.col("BATCH_ID").isNotNull()).distinct()
    return features_from_totals(read_totals(wh, STREAM)).join(ids, "BATCH_ID", "left_semi")


def stream_object_counts(wh: Warehouse) -> DataFrame:
    spark = wh.spark
    rows = [(n, wh.count(silver.SILVER, n, appended=True)) for n in SENSOR_OBJECTS]
    return spark.createDataFrame(rows, "OBJECT string, ROWS bigint")
