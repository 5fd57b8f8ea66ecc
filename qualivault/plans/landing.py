"""The raw tables of a warehouse: deliveries landed one after another, and corrections.

A delivery adds one part to each raw table, and a ledger remembers its files.  Both
become visible together, so a stopped landing can simply be repeated.  ``LandedFeeds``
reads the tables, whole or from a part on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.columns import count_where
from qualivault.plans.checks import row_hash_filled
from qualivault.plans.warehouse import Change, Warehouse
from qualivault.sources import ingest
from qualivault.sources.feeds import FEED_SPECS, Feeds

RAW, APP, LEDGER = "RAW", "APP", "LANDED_FILES"


def land_delivery(wh: Warehouse, parts_of: Callable[[str], list[DataFrame]]) -> DataFrame:
    """Land what a delivery adds to the typed raw tables; counts per feed.

    ``parts_of`` gives the delivered frames of a feed.  A file landed before, with
    equal name and content, is counted in FILES_SKIPPED and nowhere else.
    """
    spark = wh.spark

    def landed(name: str, change: Change) -> tuple[list, tuple]:
        """Files of a feed that are new, and its counts."""
        parts = [ingest.with_file(part) for part in parts_of(name)]
        files = ingest.file_contents(parts).withColumn("FEED", F.lit(name)).collect()
        known = _known(wh, name)
        skipped = [f.FILE_NAME for f in files if (f.FILE_NAME, f.FILE_ROWS, f.CONTENT) in known]
        fresh = [f for f in files if f.FILE_NAME not in skipped]
        stored, rows = bool(wh.current_version(RAW, name)), (0, 0, 0)
        if fresh or not stored:
            rows = ingest.land(parts, FEED_SPECS[name], change.folder(RAW, name, more=stored), skipped)
        return fresh, (name, *ingest.Landed(len(skipped), sum(f.FILE_ROWS for f in fresh), *rows))

    with wh.change() as change:
        with ThreadPoolExecutor(max_workers=len(FEED_SPECS)) as pool:  # feeds don't depend on each other
            found = list(pool.map(lambda name: landed(name, change), FEED_SPECS))
        new_files, counts = [f for fresh, _ in found for f in fresh], [count for _, count in found]
        if new_files:
            change.append(APP, LEDGER, spark.createDataFrame(new_files, "FILE_NAME string, FILE_ROWS long, CONTENT decimal(38,0), FEED string").coalesce(1))
    return spark.createDataFrame(
        counts, "FEED string, FILES_SKIPPED long, ROWS_READ long, ROWS_LOADED long, ROWS_REJECTED long, ROWS_DEFAULTED long")


def _known(wh: Warehouse, feed: str) -> set[tuple]:
    """Name, rows and content of the feed's files that were landed; the driver lists as many when it reads them."""
    ledger = wh.read_appended(APP, LEDGER)
    if ledger is None:
        return set()
    return {tuple(r) for r in ledger.where(F.col("FEED") == feed).select("FILE_NAME", "FILE_ROWS", "CONTENT").collect()}


def land_deliveries(wh: Warehouse, deliveries: Sequence[Callable[[str], list[DataFrame]]]) -> DataFrame:
    """Land deliveries one after another; their counts, and the rows that each raw table then holds."""
    found = []
    for number, parts_of in enumerate(deliveries, 1):
        counts = land_delivery(wh, parts_of).drop("ROWS_DEFAULTED").collect()
        raw = LandedFeeds(wh)
        found += [(number, *row, raw.table(row.FEED).count()) for row in counts]
    return wh.spark.createDataFrame(
        found, "DELIVERY int, FEED string, FILES_SKIPPED long, ROWS_READ long, ROWS_LOADED long, ROWS_REJECTED long, ROWS_STORED long")


def ingest_raw_feeds(sources: Feeds, wh: Warehouse) -> DataFrame:
    """Land the nine delivered feeds as typed raw tables; counts per feed."""
    return land_delivery(wh, lambda name: [sources.table(name)]).drop("FILES_SKIPPED", "ROWS_DEFAULTED")


class LandedFeeds(Feeds):
    """The typed raw tables of a warehouse, as feeds."""

    def __init__(self, wh: Warehouse):
        super().__init__(wh.spark, wh.path(RAW, ""), lambda name: self.read(name, self.parts(name)))
        self.wh = wh

    def parts(self, name: str) -> list[str]:
        """Names of the table's parts, oldest first."""
        parts = [path.rsplit("/", 1)[1] for path in self.wh.current_version(RAW, name)]
        if not parts:
            raise FileNotFoundError(f"feed {name} has not been landed in {self.wh.root}")
        return parts

    def read(self, name: str, parts: list[str]) -> DataFrame:
        return ingest.loaded_rows(self.spark, FEED_SPECS[name], *(f"{self.wh.path(RAW, name)}/{part}" for part in parts))

    def after(self, name: str, last: str | None) -> list[str]:
        """Parts landed after ``last``; all, if the table was rewritten since."""
        parts = self.parts(name)
        return parts[parts.index(last) + 1:] if last in parts else parts

    def signature(self, name: str) -> str:
        return f"{self.wh.root}/{name}:{','.join(self.parts(name))}"


def raw_feeds(wh: Warehouse) -> LandedFeeds:
    return LandedFeeds(wh)


def fill_row_hashes(sources: Feeds, wh: Warehouse) -> None:
    """Rewrite the landed batch records with missing row hashes filled; landed first if there are none."""
    name, spec = "batch_master", FEED_SPECS["batch_master"]
    if not wh.current_version(RAW, name):
        ingest.land([sources.table(name)], spec, wh.next_version(RAW, name))
    filled = row_hash_filled(ingest.landed_rows(wh.spark, spec, *wh.current_version(RAW, name)))
    rows = filled.withColumn("_ROW_HASH", F.col("_ROW_HASH_FILLED")).drop("_ROW_HASH_FILLED", "WAS_FILLED")
    ingest.write_landed(rows, wh.next_version(RAW, name))


BATCH_FEEDS = ["batch_master", "sensor_readings", "lab_tests", "deviations", "material_purchases", "batch_fulfillment"]


def replace_batch_records(corrected: Feeds, wh: Warehouse, pattern: str) -> DataFrame:
    """Replace the raw records of the batches whose id is LIKE ``pattern`` by corrected ones.

    All other rows stay as they are, and so does the audit trail.  The six tables get
    their new versions together, so a stopped run can simply be run again.  Returns
    counts per feed.
    """
    counts = []
    matches = F.coalesce(F.col("BATCH_ID").like(pattern), F.lit(False))
    loaded = F.col("LANDING") == ingest.LOADED
    with wh.change() as change:
        for name in BATCH_FEEDS:
            spec, target = FEED_SPECS[name], change.folder(RAW, name)
            stored = ingest.landed_rows(wh.spark, spec, *wh.current_version(RAW, name))
            before, deleted = stored.agg(count_where(loaded), count_where(loaded & matches)).first()
            new = ingest.typed_landing(corrected.table(name), spec).where(matches)
            ingest.write_landed(stored.where(~(loaded & matches)).unionByName(new), target)
            after, matching = ingest.loaded_rows(wh.spark, spec, target).agg(F.count(F.lit(1)), count_where(matches)).first()
            counts.append((name, before, deleted, matching, after))
    return wh.spark.createDataFrame(
        counts, "FEED string, ROWS_BEFORE bigint, ROWS_DELETED bigint, ROWS_RELOADED bigint, ROWS_AFTER bigint")
