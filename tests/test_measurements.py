"""Joined measurements, conditions, earlier states and pages to fetch again, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from assaylake.plans import activity, assay, history, loads, measurements
from assaylake.sources.tables import read_table

DAY = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_measurements_are_the_slice_with_latest_records(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = spark_rows(measurements.measurement_dataset(spark, path)).set_index("activity_id")
    kept = spark_rows(activity.activity_measurement_slice(spark, path))
    assert got.index.is_unique and set(got.index) == set(kept.activity_id)
    # The year of the latest record of each document, found another way.
    docs = spark_rows(read_table(spark, path, "document_raw").select("document_chembl_id", "year", "fetched_at", "load_meta_id"))
    docs["key"] = docs.document_chembl_id.str.strip().str.upper()
    docs["number"] = docs.year.map(lambda y: int(float(y)) if y and y.strip().replace(".0", "").isdigit() and 1500 <= float(y) <= 2100 else -1)
    latest = docs.sort_values(["fetched_at", "load_meta_id", "number"]).groupby("key").number.last()
    found = got[got.document_chembl_id.isin(latest.index)]
    assert len(found) > 100
    assert (found.year.fillna(-1).astype(int) == found.document_chembl_id.map(latest)).all()
    assert got[~got.document_chembl_id.isin(latest.index)].year.isna().all()


def test_counts_of_missing_records_come_with_the_write(spark, small_dir, tmp_out):
    names = ("activity_raw", "vocabulary", "assay_raw", "molecule_raw", "target_raw", "document_raw")
    tables = {name: read_table(spark, small_dir, name) for name in names}
    tables["assay_raw"] = tables["assay_raw"].limit(0)
    written = measurements.write_measurements(measurements.measurements(*tables.values()), f"{tmp_out}/m")
    assert written.counts["without_assay"] == written.rows.count() > written.counts["without_molecule"]
    assert written.rows.filter("assay_type is not null").count() == 0


def test_concentrations_compare_across_units(spark):
    values = [0.1, 0.25, 3.0, 7.3, 123.456]
    rows = [(v * 1, "nM", k) for k, v in enumerate(values)] + [(float(f"{v}e-3"), "μM", k) for k, v in enumerate(values)]
    rows += [(float(f"{v}e-6"), "mM", k) for k, v in enumerate(values)] + [(0.0, "nM", 90), (1e12, "nM", 91), (5.0, "%", 92)]
    df = spark.createDataFrame(rows, "v double, u string, k int")
    found = {}
    for r in df.select("k", measurements.concentration_pchembl(F.col("v"), F.col("u")).alias("p")).collect():
        found.setdefault(r.k, set()).add(None if r.p is None else round(r.p, 12))
    assert all(len(found[k]) == 1 for k in range(len(values)))
    assert found[2] == {8.522878745280} and found[90] == found[91] == found[92] == {None}


def test_conditions_are_typed_rows_of_the_latest_record(spark):
    old = json.dumps([{"active": 1, "type": "OLD"}])
    new = json.dumps([
        {"active": 0, "type": "TIME"}, {"active": "1", "type": "DOSE", "value": "37.5", "units": " ", "standard_value": 2},
        {"active": 1, "relation": "=", "value": "high", "text_value": "x"}, {"type": "none"},
    ])
    rows = [(" chembl1 ", DAY, "a", old), ("CHEMBL1", DAY, "b", new), ("CHEMBL2", DAY, "a", '[{"active": 1}, 2]'), ("x", DAY, "a", old), ("CHEMBL3", DAY, "a", None)]
    df = spark.createDataFrame(rows, "assay_chembl_id string, fetched_at timestamp, load_meta_id string, assay_parameters string")
    got = [tuple(r)[:7] for r in assay.conditions(df).orderBy("pos").collect()]
    assert got == [("CHEMBL1", 1, "DOSE", None, 37.5, None, None), ("CHEMBL1", 2, None, "=", None, None, "x")]
    assert df.select(assay.header_rows("assay_parameters", active_only=True)).collect()[0][0] == "active|type/1|OLD"


def test_history_tells_the_state_at_any_time(spark):
    rows = [(1, "a", 0, "x"), (1, "b", 1, "x"), (1, "c", 2, "y"), (1, "d", 3, "x"), (2, "c", 2, None), (2, "d", 3, None)]
    df = spark.createDataFrame(
        [(k, load, 0, 0, DAY + dt.timedelta(days=day), units) for k, load, day, units in rows],
        "activity_id long, load_meta_id string, page_no int, item_pos int, fetched_at timestamp, units string",
    )
    states = history.states(df)
    assert [(r.activity_id, r.state, r.load_meta_id) for r in states.orderBy("activity_id", "state").collect()] == [(1, 1, "a"), (1, 2, "c"), (1, 3, "d"), (2, 1, "c")]
    at = [sorted((r.activity_id, r.units) for r in history.as_of(states, DAY + dt.timedelta(days=d)).collect()) for d in (-1, 1, 2, 9)]
    assert at == [[], [(1, "x")], [(1, "y"), (2, None)], [(1, "x"), (2, None)]]


def test_incomplete_pages_are_listed_and_fail_the_run(spark, tmp_out):
    acts = spark.createDataFrame([("a", 0, 0), ("a", 0, 0), ("a", 0, 1), ("a", 3, 0)], "load_meta_id string, page_no int, item_pos int")
    requests = spark.createDataFrame(
        [("a", 0, " Activity", 2, "success"), ("a", 2, "activity", 0, "success"), ("a", 3, "activity", 5, "error"), ("b", 0, "activity", 0, " ERROR "), ("c", 0, "assay", 9, "success")],
        "load_meta_id string, page_no int, entity string, records_returned int, status string",
    )
    with pytest.raises(ValueError, match="2 pages are missing"):
        loads.reconcile(acts, requests, f"{tmp_out}/fail")
    to_fetch = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_out}/fail/to_fetch").collect())
    assert to_fetch == [("a", 1), ("a", 3), ("b", 0)]
    got = sorted(tuple(r) for r in loads.reconcile(acts, requests, f"{tmp_out}/warn", fail=False).collect())
    assert got == [("a", 3, 7, 3, 1, 1, False), ("b", 1, 0, 0, 0, 1, False)]


def test_missing_references_are_written_as_id_lists(spark, small_dir, tmp_out):
    tables = {name: read_table(spark, small_dir, name) for name in ("activity_raw", *loads.RECORD_KEYS)}
    tables["target_raw"] = tables["target_raw"].limit(0)
    written = loads.write_references(tables, f"{tmp_out}/refs")
    wanted = {r[0] for r in tables["assay_raw"].select(F.upper(F.trim("target_chembl_id"))).distinct().collect() if r[0]}
    listed = {r.id for r in spark.read.parquet(f"{tmp_out}/refs/missing=true").filter("parent_table = 'target_raw' and child_table = 'assay_raw'").collect()}
    assert listed and listed <= {w.strip() for w in wanted} and written.counts["missing"] >= len(listed)
