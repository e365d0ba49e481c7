"""Assay jobs: classifications, parameter checks and serialization, class ids, schema drift."""

from __future__ import annotations

import json
import logging
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.json import STRICT, is_json_array
from assaylake.functions.numbers import at_least, integer_value, number_value
from assaylake.functions.text import as_col, bao_id, collapse, escape_cell, is_blank, normalize_id, strip, stripped_or_null, title_case
from assaylake.operators.versions import first_per_key
from assaylake.session import work_path
from assaylake.sources.keyed_table import Written, write_counted
from assaylake.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

ASSAY_KEY = ("assay_chembl_id", "fetched_at")
ASSAY_TYPES = ("B", "F", "A", "T", "P", "U")
# Fields every assay record is expected to carry.
EXPECTED_FIELDS = (
    "assay_chembl_id",
    "target_chembl_id",
    "document_chembl_id",
    "cell_chembl_id",
    "tissue_chembl_id",
    "description",
    "assay_type",
    "assay_type_description",
    "assay_test_type",
    "assay_category",
    "assay_group",
    "assay_organism",
    "assay_tax_id",
    "assay_strain",
    "assay_tissue",
    "assay_cell_type",
    "assay_subcellular_fraction",
    "src_id",
    "src_assay_id",
    "confidence_score",
    "confidence_description",
    "variant_sequence",
    "curation_level",
    "assay_classifications",
    "assay_parameters",
)
# Members that may carry an ontology id in a classification object, by priority.
CLASS_ID_MEMBERS = ("assay_class_id", "class_id", "id", "bao_format")
BAO_ID = re.compile("(?:BAO[_:])?([0-9]{7})")
PARAMETER_RELATIONS = ("=", "<", "≤", ">", "≥", "~")


def assays(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "assay_raw")


def distinct_assays(spark: SparkSession, base_dir: str) -> DataFrame:
    return assays(spark, base_dir).dropDuplicates()


# ---------------------------------------------------------------------------------------------
# Classifications from the class map


def classification_arrays(class_map: DataFrame) -> DataFrame:
    """Per assay: its classes as an array of structs in class-id order, and the ids joined by ';'.

    Repeated (assay, class) pairs keep the first details by l1, l2, l3, pref_name, NULLs last.
    """
    pairs = first_per_key(
        class_map,
        ["assay_chembl_id", "assay_class_id"],
        [F.col(c).asc_nulls_last() for c in ("l1", "l2", "l3", "pref_name")],
    )
    entry = F.struct("assay_class_id", "l1", "l2", "l3", "pref_name")
    grouped = pairs.groupBy("assay_chembl_id").agg(F.array_sort(F.collect_list(entry)).alias("classifications"))
    return grouped.withColumn(
        "assay_class_id",
        F.array_join(F.transform("classifications", lambda e: e["assay_class_id"].cast("string")), ";"),
    )


def attach_classifications(assay_ids: DataFrame, class_map: DataFrame) -> DataFrame:
    """Classifications for each assay; NULL array and id list when it has no map rows."""
    return assay_ids.join(classification_arrays(class_map), "assay_chembl_id", "left")


def attach_assay_classifications(spark: SparkSession, base_dir: str) -> DataFrame:
    ids = assays(spark, base_dir).select("assay_chembl_id").distinct()
    return attach_classifications(ids, read_table(spark, base_dir, "assay_class_map"))


# ---------------------------------------------------------------------------------------------
# Parameters


def parameter_objects(c: str | Column) -> Column:
    """Elements of a JSON array of objects as JSON texts; NULL unless every element is an object."""
    s = strip(c)
    # Read as maps, an array with an element that is no object gives NULL.
    maps = F.from_json(s, "array<map<string,string>>", STRICT)
    all_objects = F.forall(maps, lambda m: m.isNotNull())
    return F.when(is_json_array(s) & all_objects, F.from_json(s, "array<string>", STRICT))


_PARAMETER_TYPE = (
    "struct<value:string,text_value:string,standard_value:string,standard_text_value:string,"
    "active:string,relation:string>"
)


def parameter_findings(df: DataFrame) -> DataFrame:
    """Errors and warnings per parameter object, plus ``not_array`` for malformed parameter text.

    Blank text fields count as NULL; blank or NULL parameter text has no findings.
    """
    s = strip("assay_parameters")
    present = df.filter(s != F.lit(""))
    objects = parameter_objects("assay_parameters")
    malformed = present.filter(objects.isNull()).select(
        *ASSAY_KEY,
        F.lit(None).cast("int").alias("pos"),
        F.lit("error").alias("severity"),
        F.lit("not_array").alias("check"),
    )
    items = present.select(*ASSAY_KEY, F.posexplode(objects).alias("pos", "obj")).select(
        *ASSAY_KEY, "pos", F.from_json("obj", _PARAMETER_TYPE).alias("p")
    )

    def field(name: str) -> Column:
        return stripped_or_null(F.col(f"p.{name}"))

    active = field("active")
    relation = field("relation")
    checks = F.array_compact(
        F.array(
            F.when(field("value").isNotNull() & field("text_value").isNotNull(), F.struct(F.lit("error").alias("severity"), F.lit("value_conflict").alias("check"))),
            F.when(field("standard_value").isNotNull() & field("standard_text_value").isNotNull(), F.struct(F.lit("error").alias("severity"), F.lit("standard_conflict").alias("check"))),
            F.when(active.isNotNull() & ~F.coalesce(number_value(active).isin(0, 1), F.lit(False)), F.struct(F.lit("error").alias("severity"), F.lit("bad_active").alias("check"))),
            F.when(relation.isNotNull() & ~relation.isin(*PARAMETER_RELATIONS), F.struct(F.lit("warning").alias("severity"), F.lit("bad_relation").alias("check"))),
        )
    )
    per_item = items.select(*ASSAY_KEY, F.col("pos").cast("int").alias("pos"), F.explode(checks).alias("f")).select(
        *ASSAY_KEY, "pos", "f.severity", "f.check"
    )
    return malformed.unionByName(per_item)


def check_assay_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return parameter_findings(distinct_assays(spark, base_dir).select(*ASSAY_KEY, "assay_parameters"))


CONDITION_TEXTS = ("type", "relation", "units", "text_value", "standard_type", "standard_relation", "standard_units", "standard_text_value")
CONDITION_COLUMNS = (
    "type", "relation", "value", "units", "text_value",
    "standard_type", "standard_relation", "standard_value", "standard_units", "standard_text_value",
)


def conditions(df: DataFrame) -> DataFrame:
    """The active conditions of each assay as typed rows, with their place in its parameter array.

    Each normalized assay id counts with its latest record. Blank texts are NULL, other texts stay as given.
    """
    version = F.struct("fetched_at", "load_meta_id", "assay_parameters")
    latest = df.select(normalize_id("assay_chembl_id").alias("assay_chembl_id"), version.alias("v")).filter("assay_chembl_id is not null")
    latest = latest.groupBy("assay_chembl_id").agg(F.max("v").alias("v"))
    items = latest.select("assay_chembl_id", F.posexplode(parameter_objects("v.assay_parameters")).alias("pos", "_text"))
    active = items.filter(is_active(F.col("_text")))
    fields = active.select("assay_chembl_id", F.col("pos").cast("int").alias("pos"), F.from_json("_text", "map<string,string>").alias("_f"))
    field = {c: F.try_element_at("_f", F.lit(c)) for c in CONDITION_COLUMNS}
    columns = [
        (F.when(~is_blank(field[c]), field[c]) if c in CONDITION_TEXTS else number_value(field[c])).alias(c) for c in CONDITION_COLUMNS
    ]
    return fields.select("assay_chembl_id", "pos", *columns)


def report_parameters(df: DataFrame, path: str) -> Written:
    """Write the errors and warnings in the parameters of assay records, and count and log them."""
    findings = parameter_findings(df.select(*ASSAY_KEY, "assay_parameters").distinct())
    written = write_counted(findings, path, {s: F.count_if(F.col("severity") == s) for s in ("error", "warning")})
    if any(written.counts.values()):
        log.warning("assay parameters: %(error)d errors, %(warning)d warnings", written.counts)
    return written


def assay_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each assay was run: its active doses, times, temperatures and other conditions."""
    records = assays(spark, base_dir)
    report_parameters(records, work_path(spark, "parameter_findings"))
    return conditions(records)


def is_active(parameter: Column) -> Column:
    """Whether a parameter object, as JSON text, is in force: its ``active`` is 1, as number or text."""
    return F.coalesce(number_value(F.get_json_object(parameter, "$.active")) == 1, F.lit(False))


def header_rows(c: str | Column, active_only: bool = False) -> Column:
    """A JSON array of objects as a header-and-rows text table, optionally of the active ones alone.

    Header: the first object's keys in order, then the other keys not yet seen, ascending. Each
    object is a row of cells in header order (missing or null empty, nested values compact JSON);
    cells are escaped and joined by '|', header and rows by '/'. NULL unless a non-empty array of
    objects.
    """
    objects = parameter_objects(c)
    if active_only:
        objects = F.filter(objects, is_active)
    first_keys = F.array_distinct(F.json_object_keys(objects[0]))
    all_keys = F.flatten(F.transform(objects, lambda o: F.json_object_keys(o)))
    header = F.concat(first_keys, F.array_sort(F.array_except(all_keys, first_keys)))
    maps = F.transform(objects, lambda o: F.from_json(o, "map<string,string>"))
    rows = F.transform(
        maps,
        lambda m: F.array_join(
            F.transform(header, lambda k: F.coalesce(escape_cell(F.try_element_at(m, k)), F.lit(""))), "|"
        ),
    )
    table = F.concat(F.array(F.array_join(F.transform(header, escape_cell), "|")), rows)
    return F.when(F.size(objects) > 0, F.array_join(table, "/"))


def serialize_assay_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_assays(spark, base_dir).select(*ASSAY_KEY, header_rows("assay_parameters").alias("assay_parameters"))


# ---------------------------------------------------------------------------------------------
# Ontology ids in nested classification objects


def _refused(token: str) -> None:
    raise ValueError(f"{token} is not JSON")


def nested_class_ids(text: str | None) -> str | None:
    """Distinct ontology ids of nested classification objects, in order, joined by ';'.

    Objects come before their members, members and elements in their order. Each object gives its first member
    of ``CLASS_ID_MEMBERS`` that is an id. None if there is none or the text is not JSON.
    """
    try:
        # Numbers stay as they are written: seven digits are an id.
        root = json.loads((text or "").strip(), parse_int=str, parse_float=str, parse_constant=_refused)
    except (ValueError, RecursionError):
        return None
    found: dict[str, None] = {}
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, dict):
            ids = (BAO_ID.fullmatch(node[m].strip().upper()) for m in CLASS_ID_MEMBERS if isinstance(node.get(m), str))
            if first := next(filter(None, ids), None):
                found[f"BAO_{first[1]}"] = None
            waiting += reversed(node.values())
        elif isinstance(node, list):
            waiting += reversed(node)
    return ";".join(found) or None


def class_ids_in_json(df: DataFrame, key: list[str], column: str) -> DataFrame:
    """``nested_class_ids`` of a JSON column for every row, in one pass without a shuffle."""

    @F.arrow_udf("string")
    def walk(texts: pa.Array) -> pa.Array:
        return pa.array([nested_class_ids(t) for t in texts.to_pylist()], pa.string())

    return df.select(*key, walk(column).alias("bao_ids"))


def extract_assay_class_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    distinct = distinct_assays(spark, base_dir).select(*ASSAY_KEY, "assay_classifications")
    return class_ids_in_json(distinct, list(ASSAY_KEY), "assay_classifications")


# ---------------------------------------------------------------------------------------------
# Field cleaning and schema drift


def clean_assay_fields(df: DataFrame) -> DataFrame:
    assay_type = F.upper(strip("assay_type"))
    return df.withColumns(
        {
            "assay_type": F.when(assay_type.isin(*ASSAY_TYPES), assay_type),
            "assay_organism": stripped_or_null(title_case(collapse("assay_organism"))),
            "assay_tax_id": at_least(integer_value("assay_tax_id"), 1),
            "bao_format": bao_id("bao_format"),
        }
    )


def normalize_assay_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = clean_assay_fields(distinct_assays(spark, base_dir))
    return cleaned.select(*ASSAY_KEY, "assay_type", "assay_organism", "assay_tax_id", "bao_format")


def schema_drift(df: DataFrame, expected=EXPECTED_FIELDS) -> DataFrame:
    """Expected fields that are absent from ``df`` or NULL in every row, in one aggregate pass."""
    spark = df.sparkSession
    absent = [f for f in expected if f not in df.columns]
    present = [f for f in expected if f in df.columns]
    counts = df.agg(*[F.count(F.col(f)).alias(f) for f in present])
    all_null = counts.select(
        F.explode(F.array_compact(F.array(*[F.when(F.col(f) == 0, F.lit(f)) for f in present]))).alias("field")
    ).withColumn("state", F.lit("all_null"))
    missing = spark.createDataFrame([(f, "absent") for f in absent], "field string, state string")
    return missing.unionByName(all_null)


def add_missing_fields(df: DataFrame, expected=EXPECTED_FIELDS, types: dict[str, str] | None = None) -> DataFrame:
    """Add each absent expected field as a typed NULL column."""
    types = types or {}
    return df.withColumns(
        {f: F.lit(None).cast(types.get(f, "string")) for f in expected if f not in df.columns}
    )


def assay_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected assay fields that no stored file has, or that are NULL throughout."""
    # The files' own columns count here, not the declared ones.
    return schema_drift(spark.read.option("mergeSchema", True).parquet(table_path(base_dir, "assay_raw")))
