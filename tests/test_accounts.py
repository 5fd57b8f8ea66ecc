"""Settlements, recalls and the account of every record, against plain Python."""

from __future__ import annotations

import pandas as pd
import pytest

from qualivault import jobs
from qualivault.plans import checks
from qualivault.sources.feeds import FEED_SPECS, Feeds

def test_settlement_adds_up_to_the_batches_money(spark, odd):
    got, delivered = (job(spark, odd).toPandas() for job in (jobs.agreement_settlement, jobs.fulfillment_revenue))
    assert got.REVENUE.sum() == pytest.approx(delivered.FULFILLED_REVENUE.sum())
    assert got.ACCRUED_PENALTY.sum() == pytest.approx(delivered.FULFILLMENT_PENALTY.sum())


def test_recalls_name_every_delivery_of_an_affected_batch(spark, odd):
    feeds = Feeds(spark, odd)
    got = jobs.recall_customer_list(spark, odd).toPandas().set_index("FULFILLMENT_ID")
    rules = feeds.penalty_rules.toPandas().sort_values("_RAW_LOAD_TS").drop_duplicates("PENALTY_RULE_ID", keep="last").set_index("PENALTY_RULE_ID").RECALL_CLASS
    broken = jobs.rule_violations(spark, odd).toPandas()
    broken["RECALL_CLASS"] = broken.PENALTY_RULE_ID.map(rules)
    classes = broken.dropna(subset=["RECALL_CLASS"]).groupby("BATCH_ID").RECALL_CLASS.agg(list)
    customers = feeds.customer_agreements.toPandas().sort_values("_RAW_LOAD_TS").drop_duplicates("AGREEMENT_ID", keep="last").set_index("AGREEMENT_ID")
    wanted = feeds.batch_fulfillment.toPandas().drop_duplicates("FULFILLMENT_ID")
    wanted = wanted[wanted.BATCH_ID.isin(classes.index) & ~wanted.DELIVERY_STATUS.str.upper().isin(["FAILED", "REJECTED", "NOT_DELIVERED"])]
    assert sorted(got.index) == sorted(wanted.FULFILLMENT_ID) and len(got)
    for row in wanted.itertuples():
        mine, found = got.loc[row.FULFILLMENT_ID], classes[row.BATCH_ID]
        assert (mine.RECALL_CLASS, mine.RULES_IN_CLASS) == (min(found), found.count(min(found)))
        known = row.AGREEMENT_ID in customers.index
        assert mine.CUSTOMER_ID == customers.CUSTOMER_ID[row.AGREEMENT_ID] if known else pd.isna(mine.CUSTOMER_ID)


def test_every_record_has_one_fate(spark, odd):
    feeds = Feeds(spark, odd)
    got = jobs.reconcile_records(spark, odd).toPandas().set_index(["FEED", "FATE"])
    batches = set(feeds.batch_master.toPandas().BATCH_ID)
    assert len(got) == 25
    for name, order in checks.RECORD_FEEDS.items():
        rows, key = feeds.table(name).toPandas(), FEED_SPECS[name].key
        kept = rows.drop_duplicates()
        latest = kept.sort_values(order, na_position="first", kind="stable").drop_duplicates(key, keep="last")
        without = latest.BATCH_ID.isna() | (latest.BATCH_ID == "NO_BATCH_AVAILABLE")
        fates = {"REPEATED": rows[rows.duplicated()], "SUPERSEDED": kept.drop(latest.index), "NO_BATCH": latest[without],
                 "UNKNOWN_BATCH": latest[~without & ~latest.BATCH_ID.isin(batches)], "USED": latest[~without & latest.BATCH_ID.isin(batches)]}
        for fate, part in fates.items():
            assert tuple(got.loc[name, fate]) == (len(part), part.BATCH_ID.nunique()), (name, fate)
