"""Restartable and published state: load-by-load upserts, streams that resume, contract validation,
curated datasets and bundles that round-trip."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pandas as pd
import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F
from assaylake.operators.versions import current_versions
from assaylake.plans import activity, assay, extraction, history, lineage
from assaylake.sources.keyed_table import KeyedTable
from assaylake.sources.tables import SCHEMAS
from assaylake.streaming import activity as streaming
from assaylake.streaming import lineage as streaming_lineage


def _loads(acts):
    first = acts.groupBy("load_meta_id").agg(F.min("fetched_at").alias("t")).orderBy("t", "load_meta_id")
    return [r[0] for r in first.collect()]


def test_upsert_load_by_load_equals_all_at_once_and_is_idempotent(spark, small_dir, tmp_out):
    acts = activity.activities(spark, small_dir)
    one_by_one = KeyedTable(spark, f"{tmp_out}/one", "activity_id", buckets=5)
    for load in _loads(acts)[::-1]:
        assert extraction.upsert_loads(acts.filter(F.col("load_meta_id") == load), one_by_one) > 0
    assert extraction.upsert_loads(acts, one_by_one) == 0
    at_once = KeyedTable(spark, f"{tmp_out}/all", "activity_id")
    extraction.upsert_loads(acts, at_once)
    assert at_once.version() == 1
    a, b, c = (spark_rows(t.select(acts.columns)) for t in (one_by_one.read(), at_once.read(), current_versions(acts)))
    assert diff(a, b) is None and diff(a, c) is None


def test_upsert_rewrites_only_the_buckets_it_changes(spark, small_dir, tmp_out):
    acts = activity.activities(spark, small_dir)
    table = KeyedTable(spark, tmp_out, "activity_id", buckets=32)
    extraction.upsert_loads(acts, table)
    one = acts.limit(1).withColumns({"load_meta_id": F.lit("later"), "fetched_at": F.lit(dt.datetime(2030, 1, 1)), "units": F.lit("new")})
    before = table.read().count()
    assert extraction.upsert_loads(one, table) == 1
    assert table.read().count() == before
    assert [r.load_meta_id for r in table.read().filter("units = 'new'").collect()] == ["later"]


def test_merge_that_stopped_before_its_commit_leaves_no_trace(spark, tmp_out):
    table = KeyedTable(spark, tmp_out, "k", buckets=2)
    table.merge(spark.range(4).selectExpr("id AS k", "'a' AS v"), source=F.lit("one"))
    # Files of a merge that never reached its commit.
    spark.range(9).selectExpr("id AS k", "'b' AS v", "0 AS _bucket").write.partitionBy("_bucket").parquet(f"{tmp_out}/rows/stopped")
    later = spark.range(3, 6).selectExpr("id AS k", "'c' AS v")
    for _ in range(2):
        table.merge(later, source=F.lit("two"))
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(0, "a"), (1, "a"), (2, "a"), (3, "c"), (4, "c"), (5, "c")]


def test_id_list_counts_come_out_of_the_write(spark, tmp_out):
    entries = spark.createDataFrame([("1",), (" 1.0 ",), ("2",), ("x",), (None,), ("3.5",)], "id string")
    ids = extraction.write_id_list(entries, f"{tmp_out}/ids")
    assert sorted(r[0] for r in ids.rows.collect()) == [1, 2] and ids.counts == {"ids": 2, "unparsable": 3}
    none = extraction.write_id_list(entries.limit(0), f"{tmp_out}/none")
    assert none.rows.count() == 0 and none.counts == {"ids": 0, "unparsable": 0}


def test_extraction_keeps_placeholders_apart(spark, small_dir, tmp_out):
    acts = activity.activities(spark, small_dir)
    ids = acts.select("activity_id").distinct().limit(5).unionByName(spark.createDataFrame([(-7,)], "activity_id long"))
    written = extraction.write_extraction(extraction.extract_by_ids(acts, ids), f"{tmp_out}/out")
    assert written.counts == {"found": 5, "missing": 1}
    rejects = spark.read.parquet(f"{tmp_out}/out/found=false").collect()
    assert [(r.activity_id, r.activity_comment) for r in rejects] == [(-7, "Fallback: not found")]


def test_incremental_extract_goes_on_after_a_stop(spark, tmp_out):
    day = dt.datetime(2025, 1, 1)
    hits = spark.createDataFrame([(1, True, day), (2, False, None), (3, False, None)], "activity_id long, cache_hit boolean, cached_fetched_at timestamp")
    first = extraction.write_incremental_extract(hits, f"{tmp_out}/first")
    assert first.counts == {"cached": 1, "to_load": 2}
    loaded = KeyedTable(spark, f"{tmp_out}/loaded", "activity_id")
    to_load = spark.read.parquet(f"{tmp_out}/first/cache_hit=false").select("activity_id")
    # The load stopped after one of the two.
    loaded.merge(to_load.filter("activity_id = 3").withColumn("fetched_at", F.lit(day)))
    again = extraction.write_incremental_extract(hits, f"{tmp_out}/again", loaded)
    assert again.counts == {"cached": 2, "to_load": 1}
    assert [r.activity_id for r in spark.read.parquet(f"{tmp_out}/again/cache_hit=false").collect()] == [2]


def test_lineage_added_twice_has_one_row_per_load(spark, small_dir, tmp_out):
    rows = lineage.load_rollup(lineage.pages(spark, small_dir))
    table = lineage.lineage_table(spark, tmp_out)
    for _ in range(2):
        table.merge(rows)
    assert diff(spark_rows(table.read()), spark_rows(rows)) is None


def test_quarantine_and_complete_rows_are_all_rows(spark, small_dir, tmp_out):
    streaming.run_to_end(streaming.start_reject_quarantine(spark, small_dir, tmp_out))
    kept, rejects = (streaming.parted_rows(spark, tmp_out, q) for q in (False, True))
    acts = activity.activities(spark, small_dir)
    assert kept.count() + rejects.count() == acts.count() and rejects.count() > 0
    assert kept.filter("reason is not null").count() == 0 and set(acts.columns) < set(kept.columns)


def split_landing(spark, small_dir, landing):
    """Land the activity table as two files, by load, to stream them one after the other."""
    acts = spark.read.parquet(f"{small_dir}/activity_raw.parquet")
    loads = sorted(r[0] for r in acts.select("load_meta_id").distinct().collect())
    half = loads[: len(loads) // 2]
    parts = []
    for i, cond in enumerate([F.col("load_meta_id").isin(half), ~F.col("load_meta_id").isin(half)]):
        folder = f"{landing}/part{i}"
        acts.filter(cond).coalesce(1).write.parquet(folder)
        name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        parts.append((f"{folder}/{name}", f"activity_raw-{i}.parquet"))
    return parts


def test_stream_slice_resumes_and_matches_batch(spark, small_dir, tmp_out):
    landing = f"{tmp_out}/landing"
    stream_in = f"{tmp_out}/in"
    os.makedirs(stream_in)
    parts = split_landing(spark, small_dir, landing)
    vocab = spark.read.schema(SCHEMAS["vocabulary"]).parquet(f"{small_dir}/vocabulary.parquet")
    out = f"{tmp_out}/out"
    shutil.copy(parts[0][0], f"{stream_in}/{parts[0][1]}")
    streaming.run_to_end(streaming.start_activity_slice(spark, stream_in, out, vocab))
    first = streaming.read_activity_slice(spark, out).count()
    # Restart with nothing new: the table does not change.
    streaming.run_to_end(streaming.start_activity_slice(spark, stream_in, out, vocab))
    assert streaming.read_activity_slice(spark, out).count() == first
    # A later file arrives, holding newer versions of some activities.
    shutil.copy(parts[1][0], f"{stream_in}/{parts[1][1]}")
    streaming.run_to_end(streaming.start_activity_slice(spark, stream_in, out, vocab))
    got = spark_rows(streaming.read_activity_slice(spark, out))
    want = spark_rows(activity.activity_measurement_slice(spark, small_dir))
    assert diff(got, want) is None


def test_stream_lineage_updates_late_pages(spark, small_dir, tmp_out):
    pages = spark.read.parquet(f"{small_dir}/load_page.parquet")
    stream_in = f"{tmp_out}/in"
    for i, cond in enumerate([F.col("page_no") % 2 == 0, F.col("page_no") % 2 == 1]):
        folder = f"{tmp_out}/p{i}"
        pages.filter(cond).coalesce(1).write.parquet(folder)
        name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        os.makedirs(stream_in, exist_ok=True)
        shutil.copy(f"{folder}/{name}", f"{stream_in}/load_page-{i}.parquet")
        streaming_lineage_out = f"{tmp_out}/out"
        streaming.run_to_end(streaming_lineage.start_load_lineage(spark, stream_in, streaming_lineage_out))
    got = spark_rows(lineage.lineage_table(spark, f"{tmp_out}/out/lineage").read())
    want = spark_rows(streaming_lineage.with_status(streaming_lineage.running_rollup(pages)))
    assert diff(got, want) is None


def test_curation_names_the_step_and_reason_of_each_reject(spark):
    load = "0b0e0f3a-1c1d-4e5f-8a9b-0c1d2e3f4a5b"
    # Made-up rows, most of them deliberately broken.
    rows = [
        (1, load, " chembl1 ", "CHEMBL2", None, 5.0),
        (2, load, "x", "CHEMBL2", "bad", 5.0),
        (3, None, "CHEMBL1", None, None, None),
        (4, load, None, "", None, None),
        (0, "not a load", "CHEMBL1", "CHEMBL2", "chembl3", -1.0),
        (6, " ", "CHEMBL1", "CHEMBL2", "CHEMBL3", float("nan")),
    ]
    df = spark.createDataFrame(
        rows, "activity_id bigint, load_meta_id string, assay_chembl_id string, molecule_chembl_id string, parent_molecule_chembl_id string, pchembl_value double"
    ).withColumns({"page_no": F.lit(0), "item_pos": F.lit(0)})
    got = {r.activity_id: (r.step, r.reason) for r in activity.curation_rejects(activity.curation_verdict(df)).collect()}
    assert got == {
        2: ("required_ids", "assay"),
        3: ("required_ids", "molecule"),
        4: ("required_ids", "both"),
        0: ("contract", "activity_id,load_meta_id,parent_molecule_chembl_id,pchembl_value"),
    }


def test_streams_read_tables_that_are_folders(spark, small_dir, tmp_out):
    activity.activities(spark, small_dir).repartition(2).write.parquet(f"{tmp_out}/in/activity_raw.parquet")
    streaming.run_to_end(streaming.start_reject_quarantine(spark, f"{tmp_out}/in", f"{tmp_out}/out"))
    got = streaming.parted_rows(spark, f"{tmp_out}/out", True).count()
    assert got == activity.reject_incomplete_activities(spark, small_dir).count() > 0


def test_schema_drift_tells_absent_from_empty(spark, small_dir, tmp_out):
    stored = spark.read.parquet(f"{small_dir}/assay_raw.parquet").drop("curation_level").withColumn("assay_group", F.lit(None).cast("string"))
    stored.write.parquet(f"{tmp_out}/assay_raw.parquet")
    states = {r.field: r.state for r in assay.assay_schema_drift(spark, tmp_out).collect()}
    assert (states["curation_level"], states["assay_group"]) == ("absent", "all_null")


def test_snapshot_diff_reports_changed_columns(spark):
    # Made-up versions of two activities: one changes its value, one only its lineage.
    rows = [
        (1, "a", 0, 0, "2024-01-01 00:00:00", "10", "nM"),
        (1, "b", 0, 0, "2024-02-01 00:00:00", "12", "nM"),
        (2, "a", 0, 1, "2024-01-01 00:00:00", "5", None),
        (2, "b", 3, 1, "2024-02-01 00:00:00", "5", None),
    ]
    df = spark.createDataFrame(rows, "activity_id bigint, load_meta_id string, page_no int, item_pos int, fetched_at string, standard_value string, standard_units string")
    df = df.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = [(r.activity_id, list(r.changed_columns)) for r in extraction.diff_snapshots(df).collect()]
    assert got == [(1, ["standard_value"])]


def test_first_merge_computes_its_rows_once(spark, tmp_out):
    computed = spark.sparkContext.accumulator(0)

    def seen(k):
        computed.add(1)
        return k

    rows = spark.range(50).select(F.udf(seen, "long")("id").alias("k"))
    table = KeyedTable(spark, tmp_out, "k")
    table.merge(rows, expected=50)
    assert computed.value == 50 and table.read().count() == 50


def test_each_bucket_is_written_by_a_task_of_its_own(spark, tmp_out, monkeypatch):
    monkeypatch.setattr("assaylake.sources.keyed_table.ROWS_PER_BUCKET", 100)
    KeyedTable(spark, tmp_out, "k").merge(spark.range(4000).selectExpr("id AS k"))
    written = [(r.task, r.bucket) for r in spark.read.parquet(f"{tmp_out}/rows/*").select(
        F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task"), F.regexp_extract(F.input_file_name(), r"_bucket=(\d+)", 1).alias("bucket")
    ).distinct().collect()]
    assert len({t for t, _ in written}) == len({b for _, b in written}) == len(written) == 40


def test_slice_takes_all_landed_files_in_one_merge(spark, small_dir, tmp_out):
    activity.activities(spark, small_dir).repartition(3).write.parquet(f"{tmp_out}/in/activity_raw.parquet")
    vocab = spark.read.schema(SCHEMAS["vocabulary"]).parquet(f"{small_dir}/vocabulary.parquet")
    streaming.run_to_end(streaming.start_activity_slice(spark, f"{tmp_out}/in", f"{tmp_out}/out", vocab))
    assert streaming.activity_state(spark, f"{tmp_out}/out").version() == 1
    got = spark_rows(streaming.read_activity_slice(spark, f"{tmp_out}/out"))
    assert diff(got, spark_rows(activity.activity_measurement_slice(spark, small_dir))) is None


def test_lineage_takes_all_landed_files_in_one_merge(spark, small_dir, tmp_out):
    lineage.pages(spark, small_dir).repartition(3).write.parquet(f"{tmp_out}/in/load_page.parquet")
    streaming.run_to_end(streaming_lineage.start_load_lineage(spark, f"{tmp_out}/in", f"{tmp_out}/out"))
    table = lineage.lineage_table(spark, f"{tmp_out}/out/lineage")
    assert table.version() == 1
    want = streaming_lineage.with_status(streaming_lineage.running_rollup(lineage.pages(spark, small_dir)))
    assert diff(spark_rows(table.read()), spark_rows(want)) is None


def test_quarantine_writes_both_tables_without_sorting_rows(spark, tmp_out):
    # Made up: one complete row and one without a molecule.
    rows = [(1, "CHEMBL1", "CHEMBL2"), (2, "CHEMBL1", None)]
    spark.createDataFrame(rows, "activity_id long, assay_chembl_id string, molecule_chembl_id string").write.parquet(f"{tmp_out}/in/activity_raw.parquet")
    query = streaming.start_reject_quarantine(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    streaming.run_to_end(query)
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    assert query._jsq.sparkSession().conf().get(writers) == "2" and spark.conf.get(writers) == "0"
    assert [[r.activity_id for r in streaming.parted_rows(spark, f"{tmp_out}/out", q).collect()] for q in (False, True)] == [[1], [2]]


def test_quarantine_takes_all_landed_files_in_one_batch(spark, small_dir, tmp_out):
    activity.activities(spark, small_dir).repartition(3).write.parquet(f"{tmp_out}/in/activity_raw.parquet")
    streaming.run_to_end(streaming.start_reject_quarantine(spark, f"{tmp_out}/in", f"{tmp_out}/out"))
    assert [f for f in os.listdir(f"{tmp_out}/out/_checkpoint/commits") if f.isdigit()] == ["0"]
    assert streaming.parted_rows(spark, f"{tmp_out}/out", True).count() == activity.reject_incomplete_activities(spark, small_dir).count()


def test_repeated_ids_are_compared_exactly_without_moving_whole_rows(spark):
    at = dt.datetime(2025, 1, 1)
    # Made-up rows: ids 1 to 5 each differ in one way only, ids 6 and 7 repeat a row, 8 is landed once.
    rows = [
        (1, "a", None, "x", 1.0, at, ("o", 1)), (1, "a", "x", None, 1.0, at, ("o", 1)),
        (2, "a", "x", "y", 1.0, at, ("o", 1)), (2, "b", "x", "y", 1.0, at, ("o", 1)),
        (3, "a", "x", "y", 1.0, at, ("o", 1)), (3, "a", "x", "y", 1.0, at + dt.timedelta(microseconds=1), ("o", 1)),
        (4, "a", "x", "y", 1.0, at, None), (4, "a", "x", "y", 1.0, at, (None, None)),
        (5, "a", "x1:y", "", 1.0, at, ("o", 1)), (5, "a", "x", "1:y", 1.0, at, ("o", 1)),
        (6, None, None, "y", -0.0, at, ("o", None)), (6, None, None, "y", 0.0, at, ("o", None)),
        (7, "a", "x", "y", float("nan"), at, None), (7, "a", "x", "y", float("nan"), at, None),
        (8, "a", "x", "y", 1.0, at, None),
    ]
    df = spark.createDataFrame(rows, "activity_id long, load_meta_id string, s string, t string, d double, at timestamp, n struct<organism: string, tax_id: long>")
    found = activity.duplicate_ids(df)
    got = {r.activity_id: (r.n_rows, r.n_loads, r.identical) for r in found.collect()}
    assert got == {1: (2, 1, False), 2: (2, 2, False), 3: (2, 1, False), 4: (2, 1, False), 5: (2, 1, False), 6: (2, 0, True), 7: (2, 1, True)}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_history_moves_whole_rows_once(spark, small_dir):
    plan = history.states(activity.activities(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
