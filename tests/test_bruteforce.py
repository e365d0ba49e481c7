"""Jobs whose result no reference SQL states, checked against plain Python over the same rows: on
the smallest scale and on the table copies with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from compare import diff, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from assaylake.functions import numbers
from assaylake.plans import activity, assay, document, extraction, lineage

FOLDERS = ["sf0.001", "odd"]


def table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir()}/{folder}/{name}.parquet").to_pandas()


def nn(v):
    """None for pandas missing values."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def json_text(v) -> str:
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def flag(v):
    if v is None:
        return None
    s = json_text(v).lower()
    return True if s in ("1", "true") else False if s in ("0", "false") else None


def items(text):
    if text is None:
        return []
    s = text.strip()
    if s == "":
        return []
    try:
        v = json.loads(s)
    except ValueError:
        return [dict(type=None, relation=None, units=None, value=None, text_value=text, result_flag=None)]
    elements = v if isinstance(v, list) else [v]
    out = []
    for e in elements:
        if e is None:
            continue
        if isinstance(e, dict):
            out.append(
                {
                    **{f: (None if e.get(f) is None else json_text(e.get(f))) for f in ("type", "relation", "units", "value", "text_value")},
                    "result_flag": flag(e.get("result_flag")),
                }
            )
        else:
            out.append(dict(type=None, relation=None, units=None, value=None, text_value=json_text(e), result_flag=None))
    return out


KEY = ["activity_id", "load_meta_id", "page_no", "item_pos"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_items(spark, folder):
    raw = table(folder, "activity_raw")
    rows = []
    for r in raw.itertuples(index=False):
        for pos, it in enumerate(items(nn(r.activity_properties))):
            rows.append({"activity_id": r.activity_id, "load_meta_id": r.load_meta_id, "page_no": r.page_no, "item_pos": r.item_pos, "pos": pos, **it})
    expected = pd.DataFrame(rows)
    actual = spark_rows(activity.activity_property_items(spark, f"{data_dir()}/{folder}"))
    assert diff(actual, expected) is None, diff(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupe_and_check_properties(spark, folder):
    raw = table(folder, "activity_raw")
    kept, flagged = [], []
    fields = ("type", "relation", "units", "value", "text_value")
    for r in raw.itertuples(index=False):
        seen = set()
        base = {"activity_id": r.activity_id, "load_meta_id": r.load_meta_id, "page_no": r.page_no, "item_pos": r.item_pos}
        for pos, it in enumerate(items(nn(r.activity_properties))):
            ident = tuple(it[f] for f in fields)
            if ident not in seen:
                seen.add(ident)
                kept.append({**base, "pos": pos, **it})
            both = it["value"] is not None and it["text_value"] is not None
            bad = it["relation"] is not None and it["relation"] not in ("=", "<", ">", "~", "<=", ">=")
            if both or bad:
                flagged.append({**base, "pos": pos, "both_values": both, "bad_relation": bad})
    path = f"{data_dir()}/{folder}"
    assert diff(spark_rows(activity.dedupe_activity_properties(spark, path)), pd.DataFrame(kept)) is None
    problem = diff(spark_rows(activity.check_activity_properties(spark, path)), pd.DataFrame(flagged, columns=[*KEY, "pos", "both_values", "bad_relation"]))
    assert problem is None, problem


def sorted_keys_everywhere(text: str) -> bool:
    ok = True

    def hook(pairs):
        nonlocal ok
        keys = [k for k, _ in pairs]
        ok = ok and keys == sorted(keys)
        return dict(pairs)

    json.loads(text, object_pairs_hook=hook)
    return ok


@pytest.mark.parametrize("folder", FOLDERS)
def test_canonical_ligand_efficiency(spark, folder):
    raw = table(folder, "activity_raw")
    got = spark_rows(activity.canonical_ligand_efficiency(spark, f"{data_dir()}/{folder}"))
    expected = Counter()
    for r in raw.itertuples(index=False):
        v = nn(r.ligand_efficiency)
        try:
            parsed = json.loads(v.strip()) if v is not None else None
        except ValueError:
            parsed = None
        canon = json.dumps(parsed, sort_keys=True) if isinstance(parsed, dict) else None
        expected[(r.activity_id, r.load_meta_id, r.page_no, r.item_pos, canon)] += 1
    actual = Counter()
    for r in got.itertuples(index=False):
        text_ = r.ligand_efficiency
        if text_ is not None:
            assert sorted_keys_everywhere(text_)
        canon = json.dumps(json.loads(text_), sort_keys=True) if text_ is not None else None
        actual[(r.activity_id, r.load_meta_id, r.page_no, r.item_pos, canon)] += 1
    assert actual == expected


def escape_pipe(s: str) -> str:
    return re.sub(r"([\\|])", r"\\\1", s)


def number(s):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


@pytest.mark.parametrize("folder", FOLDERS)
def test_aggregate_document_terms(spark, folder):
    terms = table(folder, "document_term")
    rows = []
    for doc, group in terms.groupby("document_chembl_id", sort=False):
        entries = []
        for stored, r in enumerate(group.itertuples(index=False)):
            w = number(nn(r.weight))
            entries.append((w is None, -(w or 0.0), stored, r.term, r.weight))
        entries.sort(key=lambda e: (e[0], e[1], e[2]))
        rows.append(
            {
                "document_chembl_id": doc,
                "term": "|".join("" if nn(e[3]) is None else escape_pipe(e[3]) for e in entries),
                "weight": "|".join("" if nn(e[4]) is None else escape_pipe(e[4].strip()) for e in entries),
            }
        )
    problem = diff(spark_rows(document.aggregate_document_terms(spark, f"{data_dir()}/{folder}")), pd.DataFrame(rows))
    assert problem is None, problem


def escape_cell(s: str) -> str:
    return re.sub(r"([\\|/])", r"\\\1", s)


def header_rows(text):
    if text is None:
        return None
    try:
        v = json.loads(text.strip())
    except ValueError:
        return None
    if not isinstance(v, list) or not v or not all(isinstance(o, dict) for o in v):
        return None
    header = list(v[0].keys())
    header += sorted({k for o in v[1:] for k in o} - set(header))

    def cell(x):
        if x is None:
            return ""
        return escape_cell(x if isinstance(x, str) else json_text(x))

    rows = ["|".join(cell(o.get(k)) for k in header) for o in v]
    return "/".join(["|".join(escape_cell(k) for k in header), *rows])


@pytest.mark.parametrize("folder", FOLDERS)
def test_serialize_assay_parameters(spark, folder):
    raw = table(folder, "assay_raw").drop_duplicates()
    expected = pd.DataFrame(
        [{"assay_chembl_id": r.assay_chembl_id, "fetched_at": r.fetched_at, "assay_parameters": header_rows(nn(r.assay_parameters))} for r in raw.itertuples(index=False)]
    )
    problem = diff(spark_rows(assay.serialize_assay_parameters(spark, f"{data_dir()}/{folder}")), expected)
    assert problem is None, problem


def bao(v):
    if v is None:
        return None
    m = re.fullmatch(r"(?:BAO[_:])?([0-9]{7})", json_text(v).strip().upper())
    return f"BAO_{m.group(1)}" if m else None


def class_ids(text):
    try:
        root = json.loads(text.strip()) if text is not None else None
    except ValueError:
        return None
    found = []

    def walk(node):
        if isinstance(node, dict):
            for k in ("assay_class_id", "class_id", "id", "bao_format"):
                if k in node and node[k] is not None and bao(node[k]):
                    found.append(bao(node[k]))
                    break
            for child in node.values():
                walk(child)
        elif isinstance(node, list):
            for child in node:
                walk(child)

    walk(root)
    ids = list(dict.fromkeys(found))
    return ";".join(ids) if ids else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_assay_class_ids(spark, folder):
    raw = table(folder, "assay_raw").drop_duplicates()
    expected = pd.DataFrame(
        [{"assay_chembl_id": r.assay_chembl_id, "fetched_at": r.fetched_at, "bao_ids": class_ids(nn(r.assay_classifications))} for r in raw.itertuples(index=False)]
    )
    problem = diff(spark_rows(assay.extract_assay_class_ids(spark, f"{data_dir()}/{folder}")), expected)
    assert problem is None, problem


def blank_none(v):
    if v is None:
        return None
    s = json_text(v).strip()
    return None if s == "" else s


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_assay_parameters(spark, folder):
    raw = table(folder, "assay_raw").drop_duplicates()
    rows = []
    for r in raw.itertuples(index=False):
        text = nn(r.assay_parameters)
        if text is None or text.strip() == "":
            continue
        key = {"assay_chembl_id": r.assay_chembl_id, "fetched_at": r.fetched_at}
        try:
            v = json.loads(text.strip())
        except ValueError:
            v = None
        if not isinstance(v, list) or not all(isinstance(o, dict) for o in v):
            rows.append({**key, "pos": None, "severity": "error", "check": "not_array"})
            continue
        for pos, o in enumerate(v):
            f = {k: blank_none(o.get(k)) for k in ("value", "text_value", "standard_value", "standard_text_value", "active", "relation")}
            if f["value"] is not None and f["text_value"] is not None:
                rows.append({**key, "pos": pos, "severity": "error", "check": "value_conflict"})
            if f["standard_value"] is not None and f["standard_text_value"] is not None:
                rows.append({**key, "pos": pos, "severity": "error", "check": "standard_conflict"})
            if f["active"] is not None and number(f["active"]) not in (0.0, 1.0):
                rows.append({**key, "pos": pos, "severity": "error", "check": "bad_active"})
            if f["relation"] is not None and f["relation"] not in ("=", "<", "≤", ">", "≥", "~"):
                rows.append({**key, "pos": pos, "severity": "warning", "check": "bad_relation"})
    expected = pd.DataFrame(rows, columns=["assay_chembl_id", "fetched_at", "pos", "severity", "check"])
    problem = diff(spark_rows(assay.check_assay_parameters(spark, f"{data_dir()}/{folder}")), expected)
    assert problem is None, problem


def canonical(text):
    try:
        v = json.loads(text.strip())
    except (ValueError, AttributeError):
        return None
    if not isinstance(v, dict):
        return None
    return json.dumps({k: json_text(x) if x is not None else None for k, x in sorted(v.items())}, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_canonical_request_params(spark, folder):
    import hashlib

    pages = table(folder, "load_page")
    rows = []
    for r in pages.itertuples(index=False):
        p = canonical(nn(r.request_params_json))
        h = hashlib.sha256(f"{r.request_base_url}\u001f{p}".encode()).hexdigest() if p is not None else None
        rows.append({"load_meta_id": r.load_meta_id, "page_no": r.page_no, "params": p, "request_hash": h})
    problem = diff(spark_rows(lineage.canonical_request_params(spark, f"{data_dir()}/{folder}")), pd.DataFrame(rows))
    assert problem is None, problem


def title(s):
    return "".join(p[:1].upper() + p[1:].lower() if p[:1].isalpha() else p for p in re.findall(r"[^\W\d_]+|[\W\d_]+", s))


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_assay_fields(spark, folder):
    raw = table(folder, "assay_raw").drop_duplicates()
    rows = []
    for r in raw.itertuples(index=False):
        t = nn(r.assay_type)
        t = t.strip().upper() if t is not None else None
        org = nn(r.assay_organism)
        org = title(re.sub(r"\s+", " ", org).strip()) if org is not None else None
        tax = number(nn(r.assay_tax_id))
        rows.append(
            {
                "assay_chembl_id": r.assay_chembl_id,
                "fetched_at": r.fetched_at,
                "assay_type": t if t in ("B", "F", "A", "T", "P", "U") else None,
                "assay_organism": org or None,
                "assay_tax_id": int(tax) if tax is not None and tax == int(tax) and tax >= 1 else None,
                "bao_format": bao(nn(r.bao_format)),
            }
        )
    problem = diff(spark_rows(assay.normalize_assay_fields(spark, f"{data_dir()}/{folder}")), pd.DataFrame(rows))
    assert problem is None, problem


def test_sample_is_repeatable_across_partitionings(spark, small_dir):
    acts = activity.activities(spark, small_dir)
    a = spark_rows(extraction.sample_ids(acts, 50, "seed"))
    b = spark_rows(extraction.sample_ids(acts.repartition(5).sortWithinPartitions("item_pos"), 50, "seed"))
    assert diff(a, b) is None
    assert len(a) == 50 and a.activity_id.is_unique
    assert sorted(a.sample_order) == list(range(1, 51))
    # More rows than there are: every id comes once.
    everything = spark_rows(extraction.sample_ids(acts, 10**6, "seed"))
    assert sorted(everything.sample_order) == list(range(1, acts.select("activity_id").distinct().count() + 1))


def test_partition_count_does_not_change_results(spark, small_dir):
    base = spark_rows(activity.activity_measurement_slice(spark, small_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = spark_rows(activity.activity_measurement_slice(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert diff(base, one) is None
    assert Counter(base.activity_id).most_common(1)[0][1] == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_meta_rows(spark, folder):
    import hashlib

    pages = table(folder, "load_page")
    got = {r.load_meta_id: r for r in lineage.load_meta_table(spark, f"{data_dir()}/{folder}").collect()}
    assert set(got) == set(pages.load_meta_id)
    for load, group in pages.groupby("load_meta_id"):
        r = got[load]
        group = group.sort_values("page_no", kind="stable")
        assert r.records_fetched == group.records_returned.sum() and r.retry_count == group.retry_count.sum()
        assert [e["page_no"] for e in json.loads(r.pagination_meta)] == sorted(group.page_no)
        statuses = {s.strip().lower() for s in group.status}
        assert r.status == ("error" if "error" in statuses else "warning" if statuses - {"success"} else "success")
        fields = [r.source_system, r.request_base_url, r.request_params_json, r.source_release, r.source_api_version, r.job_id, r.operator]
        text = "\u001f".join("" if f is None else str(f).strip().lower() for f in fields)
        assert r.hash_business_key == hashlib.sha256(text.encode()).hexdigest()


def normid(v):
    if v is None:
        return None
    u = v.strip().upper()
    return u if re.fullmatch(r"CHEMBL[0-9]+", u) else None


def test_backfill_takes_each_field_from_items_of_its_own_type(spark):
    items = [
        {"type": "IC50", "relation": "=", "value": "7", "result_flag": 1},
        {"type": "UPPER_LIMIT", "value": "9"},
        {"type": "lower", "value": "2"},
        {"type": "standard_upper", "value": "11"},
        {"type": "STANDARD_TEXT", "value": "1", "text_value": "active"},
        {"type": "data_validity", "text_value": "Outside typical range"},
    ]
    fields = ["value", "text_value", "relation", "units", *[f for f, *_ in activity.BACKFILL_BY_TYPE]]
    schema = ", ".join(f"{f} string" for f in [*fields, "activity_properties"])
    blank = (None,) * len(fields)
    df = spark.createDataFrame([(*blank, json.dumps(items)), (*blank, json.dumps(items[:1]))], schema)
    full, alone = (r.asDict() for r in activity.backfill_measurements(df).orderBy(F.length("activity_properties").desc()).collect())
    assert (full["value"], full["upper_value"], full["lower_value"], full["standard_upper_value"]) == ("7", "9", "2", "11")
    assert (full["standard_text_value"], full["data_validity_comment"]) == ("active", "Outside typical range")
    assert all(alone[f] is None for f, *_ in activity.BACKFILL_BY_TYPE)


def test_numbers_keep_their_digits(spark):
    df = spark.createDataFrame([("4.0000000001",), ("9007199254740993",), ("1e30",), ("9606.0",)], "v string")
    got = [tuple(r) for r in df.select(numbers.integer_value("v"), numbers.number_value("v")).collect()]
    assert got == [(None, 4.0000000001), (9007199254740993, 9007199254740992.0), (None, 1e30), (9606, 9606.0)]
