"""The historised vault: 8 hubs, 8 links and 10 satellites built from the feeds.

``VAULT_OBJECTS`` lists every object in load order (hubs, satellites, links,
then the rule link) with the function that proposes its candidate rows and
the columns that identify a stored row.  ``load_vault`` appends to each object
only the candidates it does not hold yet, so a load can be stopped after any
object and simply run again.  Objects of one kind don't depend on each other and are
loaded side by side.

Each object remembers the last part of its feeds that it has read.  From a
warehouse's own raw tables it then reads later parts only, and nothing if there
are none.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.columns import sha256_hex
from qualivault.operators import vault as V
from qualivault.plans.features import NO_BATCH
from qualivault.plans.landing import LandedFeeds
from qualivault.plans.rules import silver_rule_links
from qualivault.plans.warehouse import Warehouse, utc_now
from qualivault.sources import fs
from qualivault.sources.feeds import Feeds

SILVER = "SILVER"
#: Most vault objects that are loaded at once.
SIDE_BY_SIDE = 4


@dataclass(frozen=True)
class VaultObject:
    name: str
    build: Callable[[Feeds, DataFrame | None, datetime], DataFrame]
    keys: tuple[str, ...]
    feeds: tuple[str, ...]

    def new_rows(self, candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
        """Candidates that the object does not hold yet.  Keys of hubs and links are never null."""
        return V.not_yet_stored(candidates, existing, self.keys, never_null=not self.name.startswith("SAT_"))

    @property
    def kind(self) -> str:
        """HUB, SAT or LNK; RULES for the rule link, which is built from other links."""
        return "RULES" if self.build is _rule_link else self.name.split("_")[0]


def _hub(feed, key, hash_name, source):
    def build(feeds: Feeds, existing: DataFrame | None, as_of: datetime) -> DataFrame:
        return V.hub_candidates(feeds.table(feed), key, hash_name, source)
    return build


def _hub_batch(feeds: Feeds, existing: DataFrame | None, as_of: datetime) -> DataFrame:
    """Batch hub with a high-water mark: only rows loaded after the hub's latest load."""
    raw = feeds.batch_master
    if existing is not None:
        hwm = existing.agg(F.max("LOAD_DATE")).first()[0]
        if hwm is not None:
            raw = raw.where(F.col("_RAW_LOAD_TS") > F.lit(hwm))
    return V.hub_candidates(raw, "BATCH_ID", "HK_BATCH", "MES::batch_master")


def _link(feed, keys, hashes, source, where=None, extra=()):
    def build(feeds: Feeds, existing: DataFrame | None, as_of: datetime) -> DataFrame:
        df = feeds.table(feed)
        if where is not None:
            df = df.where(where())
        return V.link_candidates(df, keys, hashes, source, extra_aggs=[e() for e in extra])
    return build


def _fulfilled():
    return F.col("BATCH_ID").isNotNull() & (F.col("BATCH_ID") != F.lit(NO_BATCH))


def _sat_batch(feeds, existing, as_of):
    return V.sat_versions(
        feeds.batch_master, "BATCH_ID", "HK_BATCH", ["UPDATED_AT"],
        ["BATCH_STATUS", "PRODUCT_ID", "PRODUCT_NAME", "PRODUCT_TYPE", "PLANT_ID", "LINE_ID",
         "START_TIME", "END_TIME", "BATCH_SIZE", "PLANNED_RELEASE_DATE", "PROCESS_STAGE"],
        "MES::batch_master")


def _sat_product(feeds, existing, as_of):
    return V.sat_first_seen(feeds.batch_master, "PRODUCT_ID", "HK_PRODUCT",
                            ["PRODUCT_NAME", "PRODUCT_TYPE"], "MES::batch_master")


def _sat_customer(feeds, existing, as_of):
    return V.sat_first_seen(feeds.customer_agreements, "CUSTOMER_ID", "HK_CUSTOMER",
                            ["CUSTOMER_NAME", "CUSTOMER_TYPE", "REGULATORY_MARKET"],
                            "CRM::customer_agreements")


def _sat_by_load(feed, key, hash_name, attributes, source):
    def build(feeds, existing, as_of):
        return V.sat_versions(feeds.table(feed), key, hash_name, [], attributes, source)
    return build


def _sat_fulfillment(feeds, existing, as_of):
    df = feeds.batch_fulfillment.where(_fulfilled() & F.col("AGREEMENT_ID").isNotNull()
                                       & F.col("PRODUCT_ID").isNotNull())
    rows = df.select("FULFILLMENT_ID", "BATCH_ID", "AGREEMENT_ID", "PRODUCT_ID", "_RAW_LOAD_TS",
                     "FULFILLED_QTY", "FULFILLMENT_DATE", "DELIVERY_STATUS", "DELAY_DAYS") \
        .dropDuplicates(["FULFILLMENT_ID", "_RAW_LOAD_TS"])
    return rows.select("FULFILLMENT_ID",
                       sha256_hex("BATCH_ID", "AGREEMENT_ID", "PRODUCT_ID").alias("HK_LINK"),
                       F.col("_RAW_LOAD_TS").alias("LOAD_DATE"), "FULFILLED_QTY",
                       F.try_to_date(F.col("FULFILLMENT_DATE").cast("string")).alias("FULFILLMENT_DATE"),
                       "DELIVERY_STATUS", "DELAY_DAYS",
                       F.lit("ERP::batch_fulfillment").alias("RECORD_SOURCE"))


def _sat_material(feeds, existing, as_of):
    rows = feeds.material_purchases.where(F.col("BATCH_ID").isNotNull()) \
        .select("MATERIAL_ID", "BATCH_ID", "MATERIAL_CATEGORY", "_RAW_LOAD_TS", "QUANTITY",
                "TOTAL_COST").dropDuplicates(["MATERIAL_ID", "_RAW_LOAD_TS"])
    unit = F.when(F.col("QUANTITY").isNull() | (F.col("QUANTITY") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("TOTAL_COST") / F.col("QUANTITY"))
    return rows.select("MATERIAL_ID", "BATCH_ID", "MATERIAL_CATEGORY",
                       F.col("_RAW_LOAD_TS").alias("LOAD_DATE"), "QUANTITY",
                       F.col("TOTAL_COST").alias("TOTAL_MATERIAL_COST"),
                       unit.alias("COST_PER_UNIT"),
                       F.lit("ERP::material_purchases").alias("RECORD_SOURCE"))


def _sat_sensor(feeds, existing, as_of):
    return V.sat_first_seen(feeds.sensor_readings, "SENSOR_ID", "HK_SENSOR",
                            ["SENSOR_TYPE", "LOCATION"], "IOT::sensor_readings")


def _rule_link(feeds, existing, as_of, sensor_links=None):
    links = silver_rule_links(feeds, sensor_links)
    return links.select("HK_LINK", sha256_hex("BATCH_ID").alias("HK_BATCH"),
                        sha256_hex("PENALTY_RULE_ID").alias("HK_FDA_RULE"), "BATCH_ID",
                        "PENALTY_RULE_ID", F.lit(as_of).cast("timestamp_ntz").alias("LOAD_DATE"),
                        F.lit("RULE_ENGINE::silver").alias("RECORD_SOURCE"))


VAULT_OBJECTS: list[VaultObject] = [
    VaultObject("HUB_BATCH", _hub_batch, ("BATCH_ID",), ("batch_master",)),
    VaultObject("HUB_PRODUCT", _hub("batch_master", "PRODUCT_ID", "HK_PRODUCT", "MES::batch_master"),
                ("PRODUCT_ID",), ("batch_master",)),
    VaultObject("HUB_CUSTOMER", _hub("customer_agreements", "CUSTOMER_ID", "HK_CUSTOMER",
                                     "CRM::customer_agreements"), ("CUSTOMER_ID",), ("customer_agreements",)),
    VaultObject("HUB_AGREEMENT", _hub("customer_agreements", "AGREEMENT_ID", "HK_AGREEMENT",
                                      "CRM::customer_agreements"), ("AGREEMENT_ID",), ("customer_agreements",)),
    VaultObject("HUB_SENSOR", _hub("sensor_readings", "SENSOR_ID", "HK_SENSOR",
                                   "IOT::sensor_readings"), ("SENSOR_ID",), ("sensor_readings",)),
    VaultObject("HUB_LAB_TEST", _hub("lab_tests", "TEST_ID", "HK_LAB_TEST", "LIMS::lab_tests"),
                ("TEST_ID",), ("lab_tests",)),
    VaultObject("HUB_DEVIATION", _hub("deviations", "DEVIATION_ID", "HK_DEVIATION",
                                      "QMS::deviations"), ("DEVIATION_ID",), ("deviations",)),
    VaultObject("HUB_FDA_RULE", _hub("penalty_rules", "PENALTY_RULE_ID", "HK_FDA_RULE",
                                     "FDA::penalty_rules"), ("PENALTY_RULE_ID",), ("penalty_rules",)),
    VaultObject("SAT_BATCH", _sat_batch, ("BATCH_ID", "LOAD_DATE", "UPDATED_AT"), ("batch_master",)),
    VaultObject("SAT_PRODUCT", _sat_product, ("PRODUCT_ID", "PRODUCT_NAME", "PRODUCT_TYPE"), ("batch_master",)),
    VaultObject("SAT_CUSTOMER", _sat_customer,
                ("CUSTOMER_ID", "CUSTOMER_NAME", "CUSTOMER_TYPE", "REGULATORY_MARKET"), ("customer_agreements",)),
    VaultObject("SAT_AGREEMENT", _sat_by_load(
        "customer_agreements", "AGREEMENT_ID", "HK_AGREEMENT",
        ["CUSTOMER_ID", "PRODUCT_ID", "AGREED_QTY", "UNIT_PRICE", "TOTAL_VALUE",
         "PENALTY_PCT_PER_DAY", "MAX_PENALTY_PCT", "STATUS", "CONTRACT_START_DATE",
         "CONTRACT_END_DATE"], "CRM::customer_agreements"), ("AGREEMENT_ID", "LOAD_DATE"), ("customer_agreements",)),
    VaultObject("SAT_BATCH_FULFILLMENT", _sat_fulfillment, ("FULFILLMENT_ID", "LOAD_DATE"), ("batch_fulfillment",)),
    VaultObject("SAT_MATERIAL_COST", _sat_material, ("MATERIAL_ID", "LOAD_DATE"), ("material_purchases",)),
    VaultObject("SAT_FDA_RULE", _sat_by_load(
        "penalty_rules", "PENALTY_RULE_ID", "HK_FDA_RULE",
        ["CFR_REFERENCE", "VIOLATION_TYPE", "VIOLATION_CATEGORY", "APPLICABLE_PRODUCT_TYPE",
         "MIN_PENALTY_USD", "MAX_PENALTY_USD", "AUTO_BLOCK_RELEASE", "MANDATORY_CAPA",
         "REGULATORY_HOLD_DAYS", "IS_ACTIVE"], "FDA::penalty_rules"), ("PENALTY_RULE_ID", "LOAD_DATE"), ("penalty_rules",)),
    VaultObject("SAT_SENSOR", _sat_sensor, ("SENSOR_ID", "SENSOR_TYPE", "LOCATION"), ("sensor_readings",)),
    VaultObject("SAT_LAB_TEST", _sat_by_load(
        "lab_tests", "TEST_ID", "HK_LAB_TEST",
        ["TEST_NAME", "TEST_CATEGORY", "TEST_RESULT", "SPEC_MIN", "SPEC_MAX", "RESULT_STATUS",
         "REPEAT_TEST_FLAG"], "LIMS::lab_tests"), ("TEST_ID", "LOAD_DATE"), ("lab_tests",)),
    VaultObject("SAT_DEVIATION", _sat_by_load(
        "deviations", "DEVIATION_ID", "HK_DEVIATION",
        ["DEVIATION_TYPE", "SEVERITY", "CAPA_STATUS", "DETECTED_STAGE"], "QMS::deviations"),
        ("DEVIATION_ID", "LOAD_DATE"), ("deviations",)),
    VaultObject("LNK_BATCH_PRODUCT", _link("batch_master", ["BATCH_ID", "PRODUCT_ID"],
                                           ["HK_BATCH", "HK_PRODUCT"], "MES::batch_master"),
                ("BATCH_ID", "PRODUCT_ID"), ("batch_master",)),
    VaultObject("LNK_CUSTOMER_AGREEMENT", _link(
        "customer_agreements", ["CUSTOMER_ID", "AGREEMENT_ID"], ["HK_CUSTOMER", "HK_AGREEMENT"],
        "CRM::customer_agreements"), ("CUSTOMER_ID", "AGREEMENT_ID"), ("customer_agreements",)),
    VaultObject("LNK_AGREEMENT_PRODUCT", _link(
        "customer_agreements", ["AGREEMENT_ID", "PRODUCT_ID"], ["HK_AGREEMENT", "HK_PRODUCT"],
        "CRM::customer_agreements"), ("AGREEMENT_ID", "PRODUCT_ID"), ("customer_agreements",)),
    VaultObject("LNK_BATCH_AGREEMENT", _link(
        "batch_fulfillment", ["BATCH_ID", "AGREEMENT_ID", "PRODUCT_ID"],
        ["HK_BATCH", "HK_AGREEMENT", "HK_PRODUCT"], "ERP::batch_fulfillment", where=_fulfilled),
        ("BATCH_ID", "AGREEMENT_ID", "PRODUCT_ID"), ("batch_fulfillment",)),
    VaultObject("LNK_BATCH_SENSOR", _link(
        "sensor_readings", ["BATCH_ID", "SENSOR_ID"], ["HK_BATCH", "HK_SENSOR"],
        "IOT::sensor_readings"), ("BATCH_ID", "SENSOR_ID"), ("sensor_readings",)),
    VaultObject("LNK_BATCH_LAB_TEST", _link("lab_tests", ["BATCH_ID", "TEST_ID"],
                                            ["HK_BATCH", "HK_LAB_TEST"], "LIMS::lab_tests"),
                ("BATCH_ID", "TEST_ID"), ("lab_tests",)),
    VaultObject("LNK_BATCH_DEVIATION", _link("deviations", ["BATCH_ID", "DEVIATION_ID"],
                                             ["HK_BATCH", "HK_DEVIATION"], "QMS::deviations"),
                ("BATCH_ID", "DEVIATION_ID"), ("deviations",)),
    VaultObject("LNK_BATCH_FDA_RULE", _rule_link, ("BATCH_ID", "PENALTY_RULE_ID"),
                ("batch_master", "sensor_readings", "lab_tests", "deviations", "penalty_rules")),
]

VAULT_NAMES = [o.name for o in VAULT_OBJECTS]


class LoadStopped(RuntimeError):
    """Raised when a load is deliberately stopped after a given object."""


class VaultLoadError(RuntimeError):
    """A vault object failed to load; the message names the object."""


def load_object(obj: VaultObject, feeds: Feeds, wh: Warehouse, as_of: datetime) -> int:
    existing = wh.read_appended(SILVER, obj.name)
    if not isinstance(feeds, LandedFeeds):
        return wh.append(SILVER, obj.name, obj.new_rows(obj.build(feeds, existing, as_of), existing))
    new = {feed: feeds.after(feed, last_read(wh, obj.name, feed)) for feed in obj.feeds}
    if existing is not None and not any(new.values()):
        return 0
    if obj.build is _rule_link:  # its triggers count all records of a batch; sensors are counted by their links
        candidates = _rule_link(feeds, existing, as_of, wh.read_appended(SILVER, "LNK_BATCH_SENSOR"))
    else:
        candidates = obj.build(Feeds(feeds.spark, feeds.folder, lambda name: feeds.read(name, new[name])), None, as_of)
    rows = wh.append(SILVER, obj.name, obj.new_rows(candidates, existing))
    for feed, parts in new.items():
        if parts:
            fs.touch(wh.spark, f"{wh.path(SILVER, obj.name)}/_read/{feed}/{parts[-1]}")
    return rows


def last_read(wh: Warehouse, name: str, feed: str) -> str | None:
    """The last part of a raw table that a vault object has taken in."""
    return max(fs.list_children(wh.spark, f"{wh.path(SILVER, name)}/_read/{feed}"), default=None)


def load_vault(feeds: Feeds, wh: Warehouse, as_of: datetime | None = None,
               stop_after: str | None = None, on_object=None) -> list[tuple[str, int]]:
    """Load all hubs, then satellites, links and the rule link; returns (object, rows inserted) pairs.

    ``stop_after`` stops the load (raising ``LoadStopped``) once that object and those
    before it are loaded, to exercise restarts.  ``on_object(name, rows)`` observes progress.
    """
    as_of = as_of or utc_now()
    last = VAULT_NAMES.index(stop_after) + 1 if stop_after else None
    done = []
    for _, kind in groupby(VAULT_OBJECTS[:last], key=lambda obj: obj.kind):
        with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
            loads = [(obj.name, pool.submit(load_object, obj, feeds, wh, as_of)) for obj in kind]
            for name, load in loads:
                try:
                    n = load.result()
                except Exception as err:
                    pool.shutdown(wait=False, cancel_futures=True)
                    raise VaultLoadError(f"vault load failed at {name}: {err}") from err
                done.append((name, n))
                if on_object:
                    on_object(name, n)
    if stop_after:
        raise LoadStopped(stop_after)
    return done


def vault_counts(wh: Warehouse) -> dict[str, int]:
    return {name: wh.count(SILVER, name, appended=True) for name in VAULT_NAMES}

