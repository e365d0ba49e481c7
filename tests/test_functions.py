"""Column functions on small rows built here, including odd values: padding with tabs and no-break
spaces, blanks, NULLs, junk and non-ASCII text."""

from __future__ import annotations

import hashlib
import json
import uuid

import pytest
from pyspark.sql import functions as F

from assaylake.functions import hashing, json as js, numbers, text
from assaylake.operators import normalize
from assaylake.plans import assay, document, molecule


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_unicode_whitespace(spark):
    got = one_column(spark, ["  a b ", "\t\n x ", "　y ", "", None, " "], text.strip)
    assert got == ["a b", "x", "y", "", None, ""]


def test_collapse_takes_whitespace_and_nothing_else(spark):
    others = [chr(c) for c in range(1, 0x3100) if chr(c) not in text.WHITESPACE_CHARS]
    assert one_column(spark, [f"a{c}{c}b" for c in text.WHITESPACE_CHARS], text.collapse) == ["a b"] * len(text.WHITESPACE_CHARS)
    assert one_column(spark, [f"a{c}{c}b" for c in others], text.collapse) == [f"a{c}{c}b" for c in others]


def test_collapse_and_blank(spark):
    assert one_column(spark, ["a \t\n b", "  ", None], text.collapse) == ["a b", "", None]
    assert one_column(spark, ["  x ", "   ", None], text.stripped_or_null) == ["x", None, None]


def test_normalize_id(spark):
    got = one_column(spark, [" chembl12 ", "CHEMBL", "CHEMBL1x", "\tChEmBl7\n", None, ""], text.normalize_id)
    assert got == ["CHEMBL12", None, None, "CHEMBL7", None, None]


def test_title_case_capitalizes_every_letter_run(spark):
    got = one_column(spark, ["homo SAPIENS", "o'neil a-b", "strain k12b", None], text.title_case)
    assert got == ["Homo Sapiens", "O'Neil A-B", "Strain K12B", None]


def test_bao_ids(spark):
    got = one_column(spark, ["bao:0000190", "0000190", "BAO_190", "BAO0000190", " BAO_0000357 ", "", None], text.bao_id)
    assert got == ["BAO_0000190", "BAO_0000190", None, None, "BAO_0000357", None, None]


def test_measurement_parsing_follows_the_first_number(spark):
    values = ["10-20", "1,234.5", ">100", "-3", "NaN", "inf", "", "1e-05", " 5 nM", None, "12.", "+7"]
    got = one_column(spark, values, numbers.non_negative_number)
    assert got == [10.0, 1234.5, 100.0, None, None, None, None, 1e-05, 5.0, None, 12.0, 7.0]


def test_integer_value(spark):
    got = one_column(spark, ["9606.0", " 12 ", "3.5", "abc", "-5", "1d", "NaN", None], numbers.integer_value)
    assert got == [9606, 12, None, None, -5, None, None, None]


def test_relations(spark):
    got = one_column(spark, ["=", " < ", "≤", "≥", "≠", "==", "", None, "~"], normalize.relation)
    assert got == ["=", "<", None, None, "~", None, None, None, "~"]


def test_units_map_whole_values_only(spark):
    values = ["nanomolar", "uM", "µM", "mmHg", "", None, " NMOL ", "μM", "percent", "Ratios"]
    got = one_column(spark, values, normalize.unit_label)
    assert got == ["nM", "μM", "μM", "mmHg", "", None, "nM", "μM", "%", "ratio"]
    assert one_column(spark, got, normalize.unit_label) == got


def test_doi_cleaning(spark):
    values = [" DOI:10.1000/ABC ", "https://doi.org/10.1021/jm0001", "http://dx.doi.org/10.5555/x y", "10.12/x", "", None]
    got = one_column(spark, values, document.clean_doi)
    assert got == ["10.1000/abc", "10.1021/jm0001", None, None, None, None]
    assert one_column(spark, got, document.clean_doi) == got


def test_author_lists(spark):
    df = spark.createDataFrame([("Smith  J; ;Doe,  A ",), (None,), ("  ",)], "authors string")
    names = document.author_list("authors")
    got = [(r[0], r[1]) for r in df.select(F.array_join(names, ", "), F.size(names)).collect()]
    assert got == [("Smith J, Doe, A", 3), ("", 0), ("", 0)]


def test_hash_fields_matches_sha256_of_joined_fields(spark):
    df = spark.createDataFrame([(17, " Activity ", None)], "a bigint, b string, c string")
    got = df.select(hashing.hash_fields("a", "b", "c")).first()[0]
    expected = hashlib.sha256("17\u001factivity\u001f".encode()).hexdigest()
    assert got == expected


def test_uuid5_matches_python(spark):
    ns = hashing.uuid_namespace("activity", "1.7.0")
    names = ["run:0:abc", "run:1:def", "ünï"]
    got = one_column(spark, names, lambda c: hashing.uuid5(ns, c))
    assert got == [str(uuid.uuid5(uuid.UUID(hex=ns), n)) for n in names]


def items_of(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    return [[r.asDict() for r in row[0]] for row in df.select(js.property_items("p")).collect()]


def test_property_items_shapes(spark):
    texts = [
        '[{"type": "IC50", "value": 12.5, "result_flag": 1}, null, "note"]',
        '{"type": "Ki", "relation": "=", "result_flag": "false"}',
        "free text",
        "  ",
        None,
        "[]",
    ]
    got = items_of(spark, texts)
    assert got[0][0]["type"] == "IC50" and got[0][0]["value"] == "12.5" and got[0][0]["result_flag"] is True
    assert got[0][1] == {"type": None, "relation": None, "units": None, "value": None, "text_value": "note", "result_flag": None}
    assert len(got[0]) == 2
    assert got[1] == [{"type": "Ki", "relation": "=", "units": None, "value": None, "text_value": None, "result_flag": False}]
    assert got[2][0]["text_value"] == "free text"
    assert got[3:] == [[], [], []]


def test_json_is_one_whole_value(spark):
    texts = ['{"a":1}', ' {"a":1,"a":2} ', '{"a":1} junk', "{'a':1}", "[1] 2", "1,2", "1]", "", None]
    assert one_column(spark, texts, js.is_json_object) == [True, True] + [False] * 7
    assert one_column(spark, ["[1]", "[1] 2", "3", "null"], js.is_valid_json) == [True, False, True, True]
    assert one_column(spark, texts[:4], js.canonical_params) == ['{"a":"1"}', '{"a":"2"}', None, None]
    assert one_column(spark, ['{"b":1,"a":2} junk'], js.canonical_json_object) == [None]


def test_texts_that_look_like_objects_stay_texts(spark):
    texts = ["{'type':'x'}", '{"type":"x"} junk', '["{\\"type\\":\\"x\\"}", {"type":"y"}]', '[{"type":"x","type":"y"}, "z"]']
    got = [[(i["type"], i["text_value"]) for i in row] for row in items_of(spark, texts)]
    assert got[:3] == [[(None, texts[0])], [(None, texts[1])], [(None, '{"type":"x"}'), ("y", None)]]
    assert len(got[3]) == 2
    inner = '{"class_id":"BAO_0000190"}'
    rows = [(1, json.dumps([{"name": inner}])), (2, json.dumps({"name": [{"id": "0000191"}]})), (3, inner + " junk"), (4, "[" * 70 + inner + "]" * 70)]
    found = assay.class_ids_in_json(spark.createDataFrame(rows, "k int, v string"), ["k"], "v").collect()
    assert {r.k: r.bao_ids for r in found} == {1: None, 2: "BAO_0000191", 3: None, 4: "BAO_0000190"}
    for malformed in ("[{'a':1}]", '[{"a":1}] junk', '["{\\"a\\":1}"]', "[null]"):
        assert one_column(spark, [malformed], assay.parameter_objects) == [None]


def test_dedupe_items_ignores_result_flag(spark):
    text_ = json.dumps(
        [
            {"type": "IC50", "value": 1, "result_flag": 1},
            {"type": "IC50", "value": 1, "result_flag": 0},
            {"type": "IC50", "value": 2},
            {"type": None, "value": None, "text_value": "x"},
            {"text_value": "x"},
        ]
    )
    df = spark.createDataFrame([(text_,)], "p string")
    kept = df.select(js.dedupe_items(js.property_items("p"))).first()[0]
    assert [(i.type, i.value, i.text_value, i.result_flag) for i in kept] == [
        ("IC50", "1", None, True),
        ("IC50", "2", None, None),
        (None, None, "x", None),
    ]


def test_property_text_is_parsed_once_however_many_items_it_has(spark):
    text = '[{"type": "A", "value": "1"}, {"type": "A", "value": "1", "result_flag": 1}, {"type": "B"}]'
    df = spark.createDataFrame([(text,), (None,)], "p string")

    def parsers(rows):
        return rows._jdf.queryExecution().optimizedPlan().toString().lower().count("from_json")

    distinct = js.with_distinct_items(df, "p", "items")
    assert [[i.type for i in r["items"]] for r in distinct.collect()] == [["A", "B"], []]
    assert 0 < parsers(distinct) == parsers(df.select("p", js.property_items("p").alias("items")))
    assert parsers(distinct) < parsers(df.select("p", js.dedupe_items(js.property_items("p"))))


def test_title_case_of_plain_and_other_texts(spark):
    df = spark.createDataFrame([("homo  SAPIENS ",), ("o'neil-smith 2b",), ("éCOLE b",), ("",), ("a\n",), (None,)], "t string")
    assert [r[0] for r in df.select(text.title_case("t")).collect()] == ["Homo  Sapiens ", "O'Neil-Smith 2B", "École B", "", "A\n", None]



def test_canonical_json_sorts_keys_at_every_level(spark):
    texts = ['{"b": 1, "a": {"d": null, "c": [3, {"z": 1, "y": 2}]}}', "[1, 2]", "nope", "", None]
    got = one_column(spark, texts, js.canonical_json_object)
    assert got[1:] == [None, None, None, None]
    parsed = json.loads(got[0])
    assert parsed == json.loads(texts[0])
    assert got[0].index('"a"') < got[0].index('"b"') and got[0].index('"y"') < got[0].index('"z"')


def test_canonical_params_renders_values_as_strings(spark):
    got = one_column(spark, ['{"limit": 25, "offset": "0", "format": "json"}', '{"offset": 0, "limit": "25", "format": "json"}', "[1]"], js.canonical_params)
    assert got[0] == got[1] == '{"format":"json","limit":"25","offset":"0"}'
    assert got[2] is None


def test_header_rows(spark):
    params = json.dumps([{"b": 1, "a": "x|y"}, {"c": {"n": 1}, "a": None}])
    got = one_column(spark, [params, "[]", "{}", None, "bad"], assay.header_rows)
    assert got[0] == 'b|a|c/1|x\\|y|/||{"n":1}'
    assert got[1:] == [None, None, None, None]


def test_pipe_list_and_struct_rows(spark):
    df = spark.createDataFrame(
        [(["A", None, "B|C"], [("s1", "t", None)]), ([], []), (None, None)],
        "atc array<string>, syn array<struct<molecule_synonym:string,syn_type:string,synonyms:string>>",
    )
    got = df.select(molecule.pipe_list("atc"), molecule.struct_rows("syn", molecule.SYNONYM_FIELDS)).collect()
    assert [tuple(r) for r in got] == [
        ("A||B\\|C|", "molecule_synonym|syn_type|synonyms/s1|t|"),
        ("", ""),
        ("", ""),
    ]


@pytest.mark.parametrize("flag,expected", [("1", True), (" TRUE ", True), ("0", False), (None, False), ("yes", False)])
def test_flag_text(spark, flag, expected):
    assert one_column(spark, [flag], text.flag_text_true) == [expected]


def test_truthy(spark):
    got = one_column(spark, ["true", " Yes ", "ON", "0", "no", "2", "-0.0", "maybe", None, "Y"], text.truthy)
    assert got == [True, True, True, False, False, True, False, None, None, True]


def test_read_input_formats_and_limits(spark, tmp_out):
    from assaylake.sources.tables import read_input

    rows = spark.createDataFrame([(i, f"v{i}") for i in range(20)], "id int, v string")
    rows.write.parquet(f"{tmp_out}/t.parquet")
    rows.write.option("header", True).csv(f"{tmp_out}/t_csv")
    assert read_input(spark, f"{tmp_out}/t.parquet", limit=5, order="id").count() == 5
    assert [r.id for r in read_input(spark, f"{tmp_out}/t.parquet", limit=3, order="id").collect()] == [0, 1, 2]
    a = sorted(r.id for r in read_input(spark, f"{tmp_out}/t.parquet", sample=7, order="id").collect())
    b = sorted(r.id for r in read_input(spark, f"{tmp_out}/t.parquet", sample=7, order="id").collect())
    assert a == b and len(a) == 7
    assert read_input(spark, f"{tmp_out}/t_csv", schema="id int, v string").count() == 20
    with pytest.raises(Exception):
        read_input(spark, f"{tmp_out}/missing.parquet").count()
    with pytest.raises(ValueError):
        read_input(spark, f"{tmp_out}/t.parquet", limit=1, sample=1, order="id")
