"""Per-batch money: delivery revenue and delay penalties, pro-rata agreement
values, material cost, the financial feature table, financial risk and the
profit-and-loss of each possible release decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.columns import round_half_up, safe_div
from qualivault.functions.decision import DECISIONS, pnl
from qualivault.operators.dedupe import distinct_by, latest_per_key
from qualivault.operators.joins import bounded_broadcast
from qualivault.plans.features import batch_ids, current_batch_rows, deliveries
from qualivault.sources.feeds import Feeds


def current_agreements(feeds: Feeds, columns) -> DataFrame:
    """Each agreement's latest-loaded version."""
    return latest_per_key(feeds.customer_agreements, ["AGREEMENT_ID"], ["_RAW_LOAD_TS"], columns)


def _z(c):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def fulfillment_revenue(feeds: Feeds) -> DataFrame:
    """Delivered revenue at agreed prices and delay penalties per delivered batch id."""
    d = deliveries(feeds, ["BATCH_ID", "AGREEMENT_ID", "FULFILLED_QTY", "DELAY_DAYS"])
    agr = current_agreements(feeds, ["UNIT_PRICE", "PENALTY_PCT_PER_DAY", "TOTAL_VALUE"])
    joined = d.join(agr, "AGREEMENT_ID", "left")
    return joined.groupBy("BATCH_ID").agg(
        F.sum(_z("FULFILLED_QTY") * _z("UNIT_PRICE")).alias("FULFILLED_REVENUE"),
        F.sum(_z("DELAY_DAYS") * _z("PENALTY_PCT_PER_DAY") / 100 * _z("TOTAL_VALUE"))
        .alias("FULFILLMENT_PENALTY"))


def agreement_settlement(feeds: Feeds) -> DataFrame:
    """What each agreement has brought, what is still to deliver, and the delay penalty due.

    The penalty accrues with every day of delay, up to the agreed maximum; early
    deliveries take days back, but never below nothing.
    """
    done = deliveries(feeds, ["AGREEMENT_ID", "FULFILLED_QTY", "DELAY_DAYS"]).groupBy("AGREEMENT_ID").agg(
        F.count(F.lit(1)).alias("DELIVERIES"), F.sum(_z("FULFILLED_QTY")).alias("FULFILLED_QTY"), F.sum(_z("DELAY_DAYS")).alias("_DAYS"))
    terms = current_agreements(feeds, ["CUSTOMER_ID", "CURRENCY", "AGREED_QTY", "UNIT_PRICE", "TOTAL_VALUE", "PENALTY_PCT_PER_DAY", "MAX_PENALTY_PCT"])
    df = terms.join(done, "AGREEMENT_ID", "left").fillna(0, ["DELIVERIES", "FULFILLED_QTY", "_DAYS"])
    most = F.when(F.col("MAX_PENALTY_PCT").isNotNull(), _z("TOTAL_VALUE") * F.col("MAX_PENALTY_PCT") / 100)
    left = F.when(F.col("AGREED_QTY").isNotNull(), F.greatest(F.col("AGREED_QTY").cast("double") - F.col("FULFILLED_QTY"), F.lit(0.0)))
    return df.withColumn("ACCRUED_PENALTY", F.col("_DAYS") * _z("PENALTY_PCT_PER_DAY") / 100 * _z("TOTAL_VALUE")).select(
        "AGREEMENT_ID", "CUSTOMER_ID", "CURRENCY", "AGREED_QTY", "DELIVERIES", "FULFILLED_QTY", left.alias("OPEN_QTY"),
        (F.col("FULFILLED_QTY") * _z("UNIT_PRICE")).alias("REVENUE"), "ACCRUED_PENALTY",
        F.greatest(F.least("ACCRUED_PENALTY", most), F.lit(0.0)).alias("PENALTY_DUE"))


def prorata_agreement_revenue(feeds: Feeds, current: DataFrame | None = None) -> DataFrame:
    """Live agreement value and maximum penalty spread evenly over the product's batches.

    Agreements are first reduced to one row per product and batches to one
    count per product, so the join that spreads the totals back to batches
    pairs each batch with a single product row (no fan-out).  A product may have a
    large share of the batches; the product rows are broadcast while they are few.
    """
    cur = current if current is not None else current_batch_rows(feeds)
    live = current_agreements(feeds, ["PRODUCT_ID", "TOTAL_VALUE", "MAX_PENALTY_PCT", "STATUS"]) \
        .where(~F.upper(F.col("STATUS")).isin("CANCELLED", "EXPIRED") & F.col("STATUS").isNotNull())
    per_product = live.where(F.col("PRODUCT_ID").isNotNull()).groupBy("PRODUCT_ID").agg(
        F.sum(_z("TOTAL_VALUE")).alias("_VALUE"),
        F.sum(_z("TOTAL_VALUE") * _z("MAX_PENALTY_PCT") / 100).alias("_PENALTY"))
    batches = cur.select("BATCH_ID", "PRODUCT_ID").where(F.col("PRODUCT_ID").isNotNull())
    counts = batches.groupBy("PRODUCT_ID").agg(F.count(F.lit(1)).alias("_N"))
    shares = per_product.join(counts, "PRODUCT_ID").select(
        "PRODUCT_ID", (F.col("_VALUE") / F.col("_N")).alias("AGR_COMMITTED_REVENUE"),
        (F.col("_PENALTY") / F.col("_N")).alias("AGR_PENALTY_EXPOSURE"))
    return batches.join(bounded_broadcast(shares), "PRODUCT_ID").select(
        "BATCH_ID", "PRODUCT_ID", "AGR_COMMITTED_REVENUE", "AGR_PENALTY_EXPOSURE")


def material_cost_per_batch(feeds: Feeds, ids: DataFrame | None = None) -> DataFrame:
    """Total purchased material cost and lot count per batch."""
    m = distinct_by(feeds.material_purchases, ["MATERIAL_ID"], ["BATCH_ID", "TOTAL_COST"])
    agg = m.where(F.col("BATCH_ID").isNotNull()).groupBy("BATCH_ID").agg(
        F.sum(_z("TOTAL_COST")).alias("TOTAL_MATERIAL_COST"),
        F.count(F.lit(1)).alias("LOTS"))
    return agg.join(ids if ids is not None else batch_ids(feeds), "BATCH_ID", "left_semi")


def financial_features(feeds: Feeds, current: DataFrame | None = None) -> DataFrame:
    """Revenue (deliveries first, else pro-rata agreements), cost, margin and exposure."""
    cur = current if current is not None else current_batch_rows(feeds)
    df = (cur.select("BATCH_ID")
          .join(fulfillment_revenue(feeds), "BATCH_ID", "left")
          .join(prorata_agreement_revenue(feeds, cur).drop("PRODUCT_ID"), "BATCH_ID", "left")
          .join(material_cost_per_batch(feeds, cur.select("BATCH_ID")).drop("LOTS"), "BATCH_ID", "left"))
    r = F.coalesce(F.nullif(F.col("FULFILLED_REVENUE"), F.lit(0.0)),
                   F.col("AGR_COMMITTED_REVENUE"), F.lit(0.0))
    p = F.coalesce(F.nullif(F.col("FULFILLMENT_PENALTY"), F.lit(0.0)),
                   F.col("AGR_PENALTY_EXPOSURE"), F.lit(0.0))
    m = F.coalesce(F.col("TOTAL_MATERIAL_COST"), F.lit(0.0))
    df = df.select("BATCH_ID", r.alias("_R"), p.alias("_P"), m.alias("_M"))
    positive = F.col("_R") > 0
    return df.select(
        "BATCH_ID",
        round_half_up("_R", 2).alias("TOTAL_COMMITTED_REVENUE"),
        round_half_up("_M", 2).alias("TOTAL_MATERIAL_COST"),
        round_half_up(F.col("_R") - F.col("_M"), 2).alias("GROSS_MARGIN"),
        F.when(positive, round_half_up((F.col("_R") - F.col("_M")) / F.col("_R") * 100, 2))
        .otherwise(0.0).alias("GROSS_MARGIN_PCT"),
        round_half_up("_P", 2).alias("TOTAL_PENALTY_EXPOSURE"),
        F.when(positive, round_half_up(F.col("_M") / F.col("_R"), 4)).otherwise(0.0)
        .alias("COST_PER_BATCH_UNIT"),
        F.when(positive, round_half_up(F.col("_P") / F.col("_R"), 4)).otherwise(0.0)
        .alias("PENALTY_TO_REVENUE_RATIO"))


def financial_risk_expr(revenue="TOTAL_COMMITTED_REVENUE", penalty="TOTAL_PENALTY_EXPOSURE",
                        on_time="ON_TIME_RATE_PCT") -> F.Column:
    """Penalty-to-revenue and on-time shortfall blended into a [0,1] risk (0.5 without revenue)."""
    r, p = F.col(revenue), F.col(penalty)
    t = F.coalesce(F.col(on_time), F.lit(100.0))
    return F.when(r <= 0, F.lit(0.5)).otherwise(
        round_half_up(F.least(safe_div(p, r) * 0.6 + (1 - t / 100) * 0.4, F.lit(1.0)), 4))


def financial_risk(financial: DataFrame, enhanced: DataFrame) -> DataFrame:
    """Financial risk of every batch of the financial features."""
    df = financial.select("BATCH_ID", "TOTAL_COMMITTED_REVENUE", "TOTAL_PENALTY_EXPOSURE") \
        .join(enhanced.select("BATCH_ID", "ON_TIME_RATE_PCT"), "BATCH_ID", "left")
    return df.select("BATCH_ID", financial_risk_expr().alias("FINANCIAL_RISK"))


def pnl_by_decision(financial: DataFrame, overrides: DataFrame) -> DataFrame:
    """Revenue, profit and penalty of every batch under each of the four decisions."""
    df = financial.select("BATCH_ID", "TOTAL_COMMITTED_REVENUE", "TOTAL_PENALTY_EXPOSURE",
                          "TOTAL_MATERIAL_COST") \
        .join(overrides.select("BATCH_ID", "TOTAL_ESTIMATED_PENALTY_USD"), "BATCH_ID", "left")
    df = df.withColumn("DECISION", F.explode(F.array(*[F.lit(d) for d in DECISIONS])))
    money = pnl("DECISION", "TOTAL_COMMITTED_REVENUE", "TOTAL_PENALTY_EXPOSURE",
                "TOTAL_MATERIAL_COST", "TOTAL_ESTIMATED_PENALTY_USD")
    return df.select("BATCH_ID", "DECISION", *[v.alias(k) for k, v in money.items()])
