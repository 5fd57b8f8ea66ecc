"""Dashboard reports over the stored fact and feature tables.

Reports read a refreshed warehouse and never the raw feeds.  They can be published as
tables, or opened as SQL views.  For feeds without a warehouse the tables are built
once in the shared folder, and used again for the same files.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from qualivault.plans import refresh, views
from qualivault.plans.gold import BatchContext
from qualivault.plans.model_store import release_model
from qualivault.plans.landing import raw_feeds
from qualivault.plans.warehouse import Warehouse
from qualivault.session import shared_folder
from qualivault.sources.feeds import FEED_SPECS, Feeds

REPORT = "REPORT"
REPORTS = {
    "batch_list_view": lambda ctx: views.batch_list_view(ctx.fact),
    "kpi_summary": lambda ctx: views.kpi_summary(ctx.fact),
    "simulation_base": lambda ctx: views.simulation_base(ctx.fact, ctx.ml_input),
    "failed_batches_top10": lambda ctx: views.failed_batches_top10(ctx.fact),
    "high_risk_top10": lambda ctx: views.high_risk_top10(ctx.fact),
    "fda_violations_top15": lambda ctx: views.fda_violations_top15(ctx.violations),
    "released_top10": lambda ctx: views.released_top10(ctx.fact),
    "financial_summary": lambda ctx: views.financial_summary(ctx.fact),
    "temperature_top10": lambda ctx: views.temperature_top10(ctx.quality),
    "deviation_top10": lambda ctx: views.deviation_top10(ctx.quality),
    "product_type_summary": lambda ctx: views.product_type_summary(ctx.fact),
    "risk_bands": lambda ctx: views.risk_bands(ctx.predictions, ctx.quality),
    "violation_share": lambda ctx: views.violation_share(ctx.quality),
}

_LOCK = threading.Lock()


def warehouse_context(wh: Warehouse) -> BatchContext:
    """All batch frames as stored by the last refresh."""
    return refresh.stored_context(raw_feeds(wh), wh, refresh.STORED)


def publish(wh: Warehouse) -> DataFrame:
    """Write every report as a table, all at once; rows per report."""
    ctx = warehouse_context(wh)
    with wh.change() as change:
        counts = [(name, change.replace(REPORT, name.upper(), report(ctx))) for name, report in REPORTS.items()]
    return wh.spark.createDataFrame(counts, "REPORT string, ROWS long")


def open_views(wh: Warehouse) -> list[str]:
    """Make the stored feature and gold tables, and the reports on them, SQL views of this session; their names."""
    ctx, names = warehouse_context(wh), []
    for name, frame in [*((table, wh.read(layer, table)) for layer, table in refresh.STORED.values()), *((name, report(ctx)) for name, report in REPORTS.items())]:
        frame.createOrReplaceTempView(name)
        names.append(name)
    return names


def context_of(spark: SparkSession, feeds: Feeds) -> BatchContext:
    """Batch frames of delivered feeds, stored once for each set of files."""
    digest = hashlib.sha256("\n".join(map(feeds.signature, FEED_SPECS)).encode()).hexdigest()[:24]
    wh = Warehouse(spark, f"{shared_folder(spark)}/qualivault/facts/{digest}")
    with _LOCK:
        if wh.read(refresh.GOLD, "BATCH_FACT") is None:
            refresh.build_features(feeds, wh)
            refresh.build_gold(feeds, wh, release_model(spark, feeds, refresh.stored_ml_input(wh)))
    return refresh.stored_context(feeds, wh, refresh.STORED, release_model(spark, feeds))
