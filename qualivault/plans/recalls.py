"""Recall list: who received batches that break a rule with a recall class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.operators.dedupe import distinct_by
from qualivault.plans.finance import current_agreements
from qualivault.plans.rules import current_rule_versions
from qualivault.sources.feeds import Feeds

NOT_DELIVERED = ["FAILED", "REJECTED", "NOT_DELIVERED"]


def recalled_batches(feeds: Feeds, violations: DataFrame) -> DataFrame:
    """Batches to recall, with their most serious class (the first in text order) and the rules broken in it."""
    classes = current_rule_versions(feeds).where("RECALL_CLASS is not null").select("PENALTY_RULE_ID", "RECALL_CLASS")
    per_class = violations.select("BATCH_ID", "PENALTY_RULE_ID").join(classes, "PENALTY_RULE_ID") \
        .groupBy("BATCH_ID", "RECALL_CLASS").agg(F.count(F.lit(1)).alias("RULES_IN_CLASS"))
    return per_class.groupBy("BATCH_ID").agg(F.min(F.struct("RECALL_CLASS", "RULES_IN_CLASS")).alias("_C")).select("BATCH_ID", "_C.*")


def recall_customer_list(feeds: Feeds, violations: DataFrame) -> DataFrame:
    """Each delivery of a batch to recall; the customer is null where the agreement is unknown."""
    status = F.coalesce(F.upper("DELIVERY_STATUS"), F.lit(""))
    delivered = distinct_by(feeds.batch_fulfillment, ["FULFILLMENT_ID"], ["BATCH_ID", "AGREEMENT_ID", "FULFILLED_QTY", "FULFILLMENT_DATE", "DELIVERY_STATUS"]) \
        .where(~status.isin(NOT_DELIVERED))
    customers = current_agreements(feeds, ["CUSTOMER_ID", "CUSTOMER_NAME", "REGULATORY_MARKET"]).drop("_RAW_LOAD_TS")
    return delivered.join(recalled_batches(feeds, violations), "BATCH_ID").join(customers, "AGREEMENT_ID", "left").select(
        "FULFILLMENT_ID", "BATCH_ID", "RECALL_CLASS", "RULES_IN_CLASS", "CUSTOMER_ID", "CUSTOMER_NAME", "REGULATORY_MARKET",
        "FULFILLED_QTY", "FULFILLMENT_DATE", "DELIVERY_STATUS")
