"""Batch-release analytics on Spark.

Raw manufacturing feeds (batch records, sensor readings, lab results,
deviations, audits, agreements, material purchases, deliveries and the
regulatory penalty rules) are landed, historised in a hub/link/satellite
vault, turned into per-batch quality, delivery and financial features,
scored by a gradient-boosted failure model, overridden by a data-driven
regulatory rule engine and published as a one-row-per-batch fact with
dashboard views, a metric layer, canned analytical questions and bulk
what-if re-scoring.

Every step is a DataFrame / Spark SQL / Spark ML plan; see ``README.md``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
