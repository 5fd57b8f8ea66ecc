"""Landing delivered feed files: null tokens, rejected rows, counts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qualivault.plans import landing
from qualivault.plans.warehouse import Warehouse
from qualivault.sources import ingest
from qualivault.sources.feeds import FEED_SPECS

SPEC = FEED_SPECS["material_purchases"]

# Rows made up for the test: valid ones, null tokens, a blank id and unreadable numbers.
CSV = """MATERIAL_ID,BATCH_ID,PRODUCT_ID,MATERIAL_CATEGORY,MATERIAL_NAME,QUANTITY,UNIT,UNIT_COST,TOTAL_COST,SUPPLIER_NAME,PURCHASE_DATE,_RAW_LOAD_TS,_SOURCE_FILE,_ROW_HASH
MAT-1,PB-001-000001,P-1,API,Active A,10.5,kg,2.0,21.0,Acme,2025-02-01,2025-02-02 02:00:00,f1.csv,
MAT-2,PB-001-000001,P-1,  N/A ,Filler,NULL,kg,null,,Acme,2025-02-01,2025-02-02 02:00:00,f1.csv,abc
   ,PB-001-000002,P-2,API,Active B,1,kg,1,1,Acme,2025-02-01,2025-02-02 02:00:00,f1.csv,
MAT-4,PB-001-000002,P-2,API,Active C,ten,kg,1,1,Acme,2025-13-45,2025-02-02 02:00:00,f1.csv,
MAT-5,"PB-001-000003",P-3,"EXCIPIENT, coated",Sugar,3,kg,1,3,Acme,2025-02-03,2025-02-04 02:00:00,f2.csv,
MAT-5,"PB-001-000003",P-3,"EXCIPIENT, coated",Sugar,3,kg,1,3,Acme,2025-02-03,2025-02-04 02:00:00,f2.csv,
"""


def _land(spark, text):
    folder = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(folder, "material_purchases.csv")
    with open(src, "w") as fh:
        fh.write(text)
    raw = ingest.read_csv_feed(spark, src, SPEC)
    target = os.path.join(folder, "landed")
    loaded, rejected, _ = ingest.land(raw, SPEC, target)
    return raw[0], target, loaded, rejected


def test_counts_add_up_and_repeats_are_kept(spark):
    raw, target, loaded, rejected = _land(spark, CSV)
    assert loaded + rejected == raw.count() == 6
    assert (loaded, rejected) == (4, 2)
    rows = ingest.loaded_rows(spark, SPEC, target)
    assert rows.where(F.col("MATERIAL_ID") == "MAT-5").count() == 2


def test_null_tokens_become_null(spark):
    _, target, _, _ = _land(spark, CSV)
    row = ingest.loaded_rows(spark, SPEC, target).where(F.col("MATERIAL_ID") == "MAT-2").first()
    assert row["MATERIAL_CATEGORY"] is None
    assert row["QUANTITY"] is None and row["UNIT_COST"] is None and row["TOTAL_COST"] is None
    assert row["_ROW_HASH"] == "abc"
    other = ingest.loaded_rows(spark, SPEC, target).where(F.col("MATERIAL_ID") == "MAT-5").first()
    assert other["MATERIAL_CATEGORY"] == "EXCIPIENT, coated"


def test_rejected_rows_carry_reasons_and_values(spark):
    _, target, _, _ = _land(spark, CSV)
    bad = {r["DELIVERED_VALUES"]: r["REJECT_REASON"]
           for r in ingest.quarantined_rows(spark, SPEC, target).collect()}
    reasons = " | ".join(bad.values())
    assert "MATERIAL_ID is missing" in reasons
    assert "QUANTITY is not a double" in reasons and "PURCHASE_DATE is not a date" in reasons
    assert any('"ten"' in v for v in bad)


def test_typed_columns(spark):
    _, target, _, _ = _land(spark, CSV)
    types = dict(ingest.loaded_rows(spark, SPEC, target).dtypes)
    assert types["QUANTITY"] == "double" and types["PURCHASE_DATE"] == "date"
    assert types["_RAW_LOAD_TS"] == "timestamp_ntz"


def test_loading_twice_gives_the_same_table(spark):
    _, t1, _, _ = _land(spark, CSV)
    _, t2, _, _ = _land(spark, CSV)
    a = ingest.loaded_rows(spark, SPEC, t1)
    b = ingest.loaded_rows(spark, SPEC, t2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_load_columns_get_defaults(spark):
    text = "\n".join(",".join(line.split(",")[:-3]) for line in CSV.splitlines() if "coated" not in line) + "\n"
    _, target, loaded, _ = _land(spark, text)
    rows = ingest.loaded_rows(spark, SPEC, target).collect()
    assert loaded == len(rows) == 2
    assert all(r._RAW_LOAD_TS is not None and r._SOURCE_FILE.endswith("material_purchases.csv") and r._ROW_HASH is None for r in rows)


def test_unreadable_load_time_rejects_its_row(spark):
    _, target, loaded, rejected = _land(spark, CSV.replace("2025-02-04 02:00:00", "not a time", 1))
    assert (loaded, rejected) == (3, 3)
    assert "_RAW_LOAD_TS" in " ".join(r.REJECT_REASON for r in ingest.quarantined_rows(spark, SPEC, target).collect())


def one_feed(spark, text, path):
    """Delivered frames of a single file; the other feeds are empty."""
    with open(path, "w") as fh:
        fh.write(text)
    delivered = ingest.read_csv_feed(spark, str(path), SPEC)
    return lambda name: delivered if name == SPEC.name else [spark.createDataFrame([], FEED_SPECS[name].schema)]


def test_files_land_once_and_no_new_row_is_lost(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lines = CSV.splitlines(keepends=True)
    first, more = "".join(lines[:3]), "".join(lines)

    def landed(text, folder):
        (tmp_path / folder).mkdir()
        counts = landing.land_delivery(wh, one_feed(spark, text, tmp_path / folder / "f.csv")).where(F.col("FEED") == SPEC.name).first()
        return tuple(counts)[1:5], landing.raw_feeds(wh).table(SPEC.name).count()

    assert landed(first, "a") == ((0, 2, 2, 0), 2)
    assert landed(first, "b") == ((1, 0, 0, 0), 2)  # sent again
    assert landed(more, "c") == ((0, 6, 4, 2), 6)  # the same name, load time and source file, with further rows
    assert landed("".join([lines[0], lines[2], lines[1]]), "d") == ((1, 0, 0, 0), 6)  # in another order
    assert landed(first.replace("10.5", "10.6"), "e") == ((0, 2, 2, 0), 8)


def test_stopped_landing_leaves_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    good = one_feed(spark, CSV, tmp_path / "f.csv")

    def broken(name):
        if name == "penalty_rules":
            raise OSError("the file can't be read")
        return good(name)

    with pytest.raises(OSError):
        landing.land_delivery(wh, broken)
    assert wh.current_version("RAW", SPEC.name) == []
    assert landing.land_delivery(wh, good).where(F.col("FEED") == SPEC.name).first().ROWS_LOADED == 4


def test_files_are_split_unless_a_text_goes_on_in_the_next_line(spark, tmp_path):
    # made-up rows: only the second file has a line break inside a text
    plain, broken = tmp_path / "a.csv", tmp_path / "b.csv"
    plain.write_text('"X","Y"\n"1","a ""quoted"" text"\n')
    broken.write_text('"X","Y"\n"1","first line\n\nthird line"\n')
    assert not ingest.has_line_breaks(spark, [str(plain)])
    assert ingest.has_line_breaks(spark, [str(plain), str(broken)])


def test_delivered_values_are_written_out_for_rejected_rows_only(spark):
    rows = spark.createDataFrame([("MAT-1", "1"), ("MAT-2", "one")], "MATERIAL_ID string, QUANTITY string")
    landed = ingest.typed_landing(rows, SPEC)
    plan = landed._jdf.queryExecution().analyzed().toString()
    assert plan.count("to_json(") == plan.count("THEN to_json(") > 0
    assert [r.DELIVERED_VALUES for r in landed.orderBy("MATERIAL_ID").collect()] == [None, '{"MATERIAL_ID":"MAT-2","QUANTITY":"one"}']
