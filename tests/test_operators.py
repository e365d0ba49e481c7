"""Table steps on small rows built here: page envelopes, aliases, string rules, canonical keys,
lookups, sorts and version selection."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F

from assaylake.operators import tables, versions
from assaylake.plans import activity, extraction, target


def test_scan_pages_reads_entity_key_then_fallbacks(spark):
    # Made-up page envelopes: the entity key, a fallback key, a non-object element and no records.
    pages = [
        ("L1", 0, json.dumps({"page_meta": {"count": 2}, "activities": [{"activity_id": 5, "v": "a"}, 7, {"activity_id": 6}]})),
        ("L1", 1, json.dumps({"page_meta": {}, "items": [{"activity_id": 8, "v": "b"}]})),
        ("L2", 0, json.dumps({"page_meta": {}})),
        ("L2", 1, "not json"),
    ]
    df = spark.createDataFrame(pages, "load_meta_id string, page_no int, page string")
    got = [tuple(r) for r in tables.scan_pages(df, "activities", "activity_id bigint, v string").orderBy("load_meta_id", "page_no", "item_pos").collect()]
    assert got == [("L1", 0, 0, 5, "a"), ("L1", 0, 2, 6, None), ("L1", 1, 0, 8, "b")]


def test_harmonize_aliases(spark):
    df = spark.createDataFrame([(1, "A1", "T1", "x")], "id int, ASSAY_ID string, target_id string, target_chembl_id string")
    out = tables.harmonize_aliases(df, {"assay_chembl_id": ["assay_id"], "target_chembl_id": ["target_id"]})
    assert out.columns == ["id", "target_chembl_id", "assay_chembl_id"]
    assert tuple(out.first()) == (1, "x", "A1")


def test_normalize_strings_by_rule(spark):
    df = spark.createDataFrame([(" a  b ", "  Journal   of x ", "")], "t string, j string, e string")
    rules = {"j": tables.StringRule(collapse=True, max_length=10, empty_to_null=False)}
    out, stats = tables.normalize_strings(df, ["t", "j", "e"], tables.StringRule(upper=True), rules)
    assert tuple(out.first()) == ("A  B", "Journal of", None)
    got = {r.column_name: (r.changed, r.nulled) for r in stats.collect()}
    assert got == {"t": (1, 0), "j": (1, 0), "e": (1, 1)}


def test_canonical_key(spark):
    df = spark.createDataFrame([("100",), ("100.0",), (" 100 ",), ("1.50",), ("abc ",), ("",), ("NaN",), (None,)], "k string")
    got = [r[0] for r in df.select(tables.canonical_key("k")).collect()]
    assert got == ["100", "100", "100", "1.5", "abc", None, None, None]


def test_lookup_join_keeps_left_rows_once(spark):
    left = spark.createDataFrame([(1, "100"), (2, "100.0"), (3, None), (4, "7")], "id int, key string")
    right = spark.createDataFrame([(100, "b", 2), (100, "a", 1), (None, "z", 0)], "key bigint, name string, prio int")
    one = tables.lookup_join(left, right, "key", "key", ["name"], priority=[F.col("prio").asc()])
    assert sorted(tuple(r) for r in one.collect()) == [(1, "100", "a"), (2, "100.0", "a"), (3, None, None), (4, "7", None)]
    many = tables.lookup_join(left, right, "key", "key", ["name"], as_list="names")
    got = {r.id: [x.name for x in (r.names or [])] for r in many.collect()}
    assert got == {1: ["a", "b"], 2: ["a", "b"], 3: [], 4: []}


def test_stable_sort(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 5, "y"), (3, 5, None), (4, 1, "z")], "id int, a int, b string")
    keys = [tables.SortKey("a", ascending=False, nulls_last=False), tables.SortKey("b", nulls_last=True)]
    assert [r.id for r in tables.stable_sort(df, keys, unique="id").collect()] == [1, 2, 3, 4]
    with pytest.raises(KeyError):
        tables.stable_sort(df, ["missing"])


def test_current_versions_tie_break_is_order_independent(spark):
    # Made-up rows: two versions share the same version tuple and differ in their value.
    rows = [(1, "2024-01-01", "L", 0, 0, "a"), (1, "2024-01-01", "L", 0, 0, "b"), (1, "2023-01-01", "K", 0, 0, "z")]
    df = spark.createDataFrame(rows, "activity_id int, fetched_at string, load_meta_id string, page_no int, item_pos int, v string")
    a = versions.current_versions(df).first().v
    b = versions.current_versions(df.repartition(3).orderBy(F.rand(7))).first().v
    assert a == b == "b"
    assert versions.earliest_versions(df).first().v == "z"


def test_current_values_agree_with_whole_rows(spark, odd_dir):
    acts = activity.activities(spark, odd_dir)
    columns = ["standard_value", "assay_chembl_id"]
    got = spark_rows(versions.current_values(acts, columns))
    assert diff(got, spark_rows(versions.current_versions(acts).select("activity_id", *columns))) is None


def test_chains_double_and_cycles_fail(spark):
    schema = "protein_class_id long, parent_id long, pref_name string"
    line = spark.createDataFrame([(k, k - 1 if k else None, f"n{k}") for k in range(40)] + [(99, 98, "lost")], schema)
    chains = {r.protein_class_id: r.ancestors for r in target.class_ancestry(line).collect()}
    assert chains[39] == [f"n{k}" for k in range(40)] and chains[0] == ["n0"] and chains[99] == ["lost"]
    with pytest.raises(ValueError):
        target.class_ancestry(spark.createDataFrame([(1, 2, "a"), (2, 3, "b"), (3, 1, "c"), (4, 1, "d")], schema))


def test_compared_tables_give_added_removed_and_changed_keys(spark):
    schema = "activity_id long, load_meta_id string, units string, value double"
    before = [(k, "one", "nM", float(k)) for k in range(500)]
    after = [(k, "two", "uM" if k == 7 else "nM", None if k in (7, 8) else float(k)) for k in range(3, 502)]
    got = extraction.compare_tables(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), volatile=("load_meta_id",), ranges=64)
    found = sorted((r.activity_id, r.change, r.changed_columns) for r in got.collect())
    assert found == [(k, "removed", None) for k in range(3)] + [(7, "changed", ["units", "value"]), (8, "changed", ["value"])] + [
        (k, "added", None) for k in (500, 501)
    ]


def test_small_and_long_numbers_keep_their_own_keys(spark):
    texts = ["0.00000000011", "1.1e-10", "0.00000000014", "100", "1E2", "0100.00", "-0.0", "-.50", "1e40", "12345678901234567890.5", "12345678901234567890.25"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(tables.canonical_key("t")).collect()
    assert [r[0] for r in rows] == [
        "0.00000000011", "0.00000000011", "0.00000000014", "100", "100", "100", "0", "-0.5", rows[8][0], "12345678901234567890.5", "12345678901234567890.25",
    ]


def test_texts_that_look_like_records_are_no_records(spark):
    # Made-up page with an object, an object's text and a number.
    page = json.dumps({"activities": [{"activity_id": 1}, '{"activity_id": 2}', 3, {"activity_id": 4}]})
    df = spark.createDataFrame([(page,)], "page string")
    assert [tuple(r) for r in tables.scan_pages(df, "activities", "activity_id bigint").collect()] == [(0, 1), (3, 4)]
