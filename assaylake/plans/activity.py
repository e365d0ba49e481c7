"""Activity jobs: picking current versions, cleaning measurements and identifiers, properties."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.hashing import exact_digest, sha256_text
from assaylake.functions.json import canonical_json_object, item_identity, property_items, with_distinct_items
from assaylake.functions.text import bao_id, is_blank, normalize_id, strip, stripped_or_null
from assaylake.operators.normalize import (
    normalize_relations,
    normalize_units,
    parse_measurements,
    restrict_to_ids,
    zero_one_flag,
)
from assaylake.operators.versions import VERSION_ORDER, current_versions
from assaylake.operators.vocabulary import ids_with_status
from assaylake.plans.contracts import CHEMBL_ID
from assaylake.session import work_path
from assaylake.sources.keyed_table import write_counted
from assaylake.sources.tables import read_table

log = logging.getLogger(__name__)

# Columns that identify one landed activity row (an activity id can be landed several times).
ROW_KEY = ("activity_id", "load_meta_id", "page_no", "item_pos")
ID_COLUMNS = (
    "assay_chembl_id",
    "molecule_chembl_id",
    "testitem_chembl_id",
    "parent_molecule_chembl_id",
    "target_chembl_id",
    "document_chembl_id",
)
VALUE_COLUMNS = ("standard_value", "standard_upper_value", "upper_value", "lower_value")
STANDARD_TYPE_DICTIONARY = "activity_standard_type"
# Load ids are UUIDs.
LOAD_ID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


def activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_raw")


def current_activities(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per activity id: its latest landed version.

    With ``columns``, only the id, the version columns and those columns are read (the scan prunes
    the rest), and rows equal on the version are told apart by those columns alone.
    """
    acts = activities(spark, base_dir)
    if columns is not None:
        acts = acts.select(*dict.fromkeys(["activity_id", *VERSION_ORDER, *columns]))
    return current_versions(acts)


def _row_key(*extra: str | Column) -> list[str | Column]:
    return [*ROW_KEY, *extra]


# ---------------------------------------------------------------------------------------------
# Minimum end-to-end job


# Landed columns the measurement slice reads.
SLICE_INPUTS = ("assay_chembl_id", "molecule_chembl_id", "standard_type", "standard_relation", "standard_value", "standard_units")
SLICE_COLUMNS = (
    "activity_id",
    "assay_chembl_id",
    "molecule_chembl_id",
    "standard_type",
    "standard_relation",
    "standard_value",
    "standard_units",
    "id_hash",
)


def clean_slice(rows: DataFrame, vocabulary: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned standardized measurement of every row, with ``complete``: both the assay and the
    molecule id are valid. ``carry`` names extra input columns to keep (such as version columns)."""
    ids = rows.select(
        *carry,
        "activity_id",
        normalize_id("assay_chembl_id").alias("assay_chembl_id"),
        normalize_id("molecule_chembl_id").alias("molecule_chembl_id"),
        "standard_type",
        "standard_relation",
        "standard_value",
        "standard_units",
    )
    out = restrict_to_ids(ids, "standard_type", ids_with_status(vocabulary, STANDARD_TYPE_DICTIONARY))
    out = normalize_relations(out, ["standard_relation"])
    out = parse_measurements(out, ["standard_value"])
    out = normalize_units(out, ["standard_units"])
    complete = F.col("assay_chembl_id").isNotNull() & F.col("molecule_chembl_id").isNotNull()
    return out.withColumn("id_hash", sha256_text("activity_id")).withColumn("complete", complete)


def measurement_slice(current: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean the standardized measurement of current activities.

    Returns ``(kept, rejects)``: kept rows have a valid assay and molecule id and carry the cleaned
    type, relation, value and units and a hash of the id; rejects hold the dropped activity ids.
    """
    cleaned = clean_slice(current, vocabulary)
    kept = cleaned.filter("complete").select(*SLICE_COLUMNS)
    rejects = cleaned.filter(~F.col("complete")).select("activity_id")
    return kept, rejects


def activity_measurement_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which standardized measurements survive cleaning, and for which assay and molecule."""
    current = current_activities(spark, base_dir, SLICE_INPUTS)
    kept, _ = measurement_slice(current, read_table(spark, base_dir, "vocabulary"))
    return kept.orderBy("assay_chembl_id", "molecule_chembl_id", "activity_id")


def write_measurement_slice(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the kept slice sorted by assay, molecule and activity id, and the rejected ids."""
    current = current_activities(spark, base_dir, SLICE_INPUTS)
    kept, rejects = measurement_slice(current, read_table(spark, base_dir, "vocabulary"))
    kept.orderBy("assay_chembl_id", "molecule_chembl_id", "activity_id").write.mode("overwrite").parquet(
        f"{out_dir}/measurements"
    )
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")


# ---------------------------------------------------------------------------------------------
# Row-level cleaning of every landed row


def rejection_reason(assay_id: Column, molecule_id: Column) -> Column:
    return (
        F.when(assay_id.isNull() & molecule_id.isNull(), "both")
        .when(assay_id.isNull(), "assay")
        .when(molecule_id.isNull(), "molecule")
    )


def split_incomplete(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(kept, rejects)`` by whether both the assay and molecule ids are valid.

    Rejects carry the row key and a reason: 'assay', 'molecule' or 'both'.
    """
    reason = rejection_reason(normalize_id("assay_chembl_id"), normalize_id("molecule_chembl_id"))
    tagged = df.withColumn("reason", reason)
    kept = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejects = tagged.filter(F.col("reason").isNotNull()).select(*ROW_KEY, "reason")
    return kept, rejects


def curation_verdict(df: DataFrame) -> DataFrame:
    """Add ``step`` and ``reason``: why curation drops a row; both are NULL for rows that it keeps.

    Step ``required_ids``: the assay or molecule id is missing or invalid, and the reason says which
    ('assay', 'molecule' or 'both'). Step ``contract``: a value that curation leaves as it is breaks the
    dataset's contract, and the reason lists the columns concerned.
    """
    missing = rejection_reason(normalize_id("assay_chembl_id"), normalize_id("molecule_chembl_id"))
    broken = {
        "activity_id": F.col("activity_id") < 1,
        "load_meta_id": (strip("load_meta_id") != F.lit("")) & ~F.col("load_meta_id").rlike(LOAD_ID),
        "parent_molecule_chembl_id": ~F.col("parent_molecule_chembl_id").rlike(CHEMBL_ID),
        "pchembl_value": F.col("pchembl_value") < 0,
    }
    columns = F.concat_ws(",", *[F.when(is_broken, F.lit(c)) for c, is_broken in broken.items()])
    return df.withColumns(
        {
            "step": F.when(missing.isNotNull(), "required_ids").when(columns != F.lit(""), "contract"),
            "reason": F.coalesce(missing, F.when(columns != F.lit(""), columns)),
        }
    )


def curation_rejects(judged: DataFrame) -> DataFrame:
    """The rows that ``curation_verdict`` found a reason to drop, by their landed position."""
    return judged.filter(F.col("step").isNotNull()).select(*ROW_KEY, "step", "reason")


def curated_activity_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities that curation drops, with step and reason: every other one is in the curated dataset."""
    return curation_rejects(curation_verdict(current_activities(spark, base_dir)))


def reject_incomplete_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rejects = split_incomplete(activities(spark, base_dir))
    return rejects


def parse_activity_values(spark: SparkSession, base_dir: str) -> DataFrame:
    df = activities(spark, base_dir).select(*ROW_KEY, *VALUE_COLUMNS)
    return parse_measurements(df, VALUE_COLUMNS)


def normalize_activity_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    df = activities(spark, base_dir).select(*ROW_KEY, "relation", "standard_relation")
    return normalize_relations(df, ["relation", "standard_relation"])


def normalize_activity_units(spark: SparkSession, base_dir: str) -> DataFrame:
    df = activities(spark, base_dir).select(*ROW_KEY, "units", "standard_units")
    return normalize_units(df, ["units", "standard_units"])


def restrict_standard_types(spark: SparkSession, base_dir: str) -> DataFrame:
    df = activities(spark, base_dir).select(*ROW_KEY, "standard_type")
    allowed = ids_with_status(read_table(spark, base_dir, "vocabulary"), STANDARD_TYPE_DICTIONARY)
    return restrict_to_ids(df, "standard_type", allowed)


def clean_flags(df: DataFrame) -> DataFrame:
    """0/1 flags (anything else NULL) and ``curated`` from the presence of a curator."""
    return df.withColumns(
        {
            "standard_flag": zero_one_flag("standard_flag"),
            "potential_duplicate": zero_one_flag("potential_duplicate"),
            "curated": F.col("curated_by").isNotNull(),
        }
    )


def normalize_activity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    df = activities(spark, base_dir).select(*ROW_KEY, "standard_flag", "potential_duplicate", "curated_by")
    return clean_flags(df).drop("curated_by")


def reconcile_ids(df: DataFrame) -> DataFrame:
    """Normalize molecule and test-item ids; where both are present the molecule id wins.

    Adds ``mismatch``: both present and different.
    """
    mol = normalize_id("molecule_chembl_id")
    item = normalize_id("testitem_chembl_id")
    both = mol.isNotNull() & item.isNotNull()
    return df.withColumns(
        {
            "molecule_chembl_id": F.coalesce(mol, item),
            "testitem_chembl_id": F.when(both, mol).otherwise(item),
            "mismatch": F.coalesce(both & (mol != item), F.lit(False)),
        }
    )


def reconcile_molecule_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row with molecule and test-item ids that agree; how many disagreed is counted and logged."""
    df = activities(spark, base_dir).select(*ROW_KEY, "molecule_chembl_id", "testitem_chembl_id")
    written = write_counted(reconcile_ids(df), work_path(spark, "reconciled_ids"), {"mismatches": F.count_if("mismatch")})
    log.info("molecule ids: %(mismatches)d rows disagree with their test item", written.counts)
    return written.rows


def hoist_nested(df: DataFrame) -> DataFrame:
    """Fill top-level organism, tax id and molecule name from the nested assay and molecule records."""
    return df.withColumns(
        {
            "assay_organism": F.coalesce("assay_organism", F.col("assay.organism")),
            "assay_tax_id": F.coalesce("assay_tax_id", F.col("assay.tax_id")),
            "molecule_pref_name": F.coalesce("molecule_pref_name", F.col("molecule.pref_name")),
        }
    )


def hoist_nested_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    df = activities(spark, base_dir).select(
        *ROW_KEY, "assay_organism", "assay_tax_id", "molecule_pref_name", "assay", "molecule"
    )
    return hoist_nested(df).drop("assay", "molecule")


def normalize_bao_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return activities(spark, base_dir).select(
        *ROW_KEY, bao_id("bao_endpoint").alias("bao_endpoint"), bao_id("bao_format").alias("bao_format")
    )


def canonical_ligand_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    return activities(spark, base_dir).select(
        *ROW_KEY, canonical_json_object("ligand_efficiency").alias("ligand_efficiency")
    )


# ---------------------------------------------------------------------------------------------
# Measurement property items


def exploded_items(df: DataFrame, items: Column) -> DataFrame:
    """One row per item with its 0-based position; rows without items produce none."""
    return df.select(*ROW_KEY, F.posexplode(items).alias("pos", "item")).select(
        *ROW_KEY, "pos", "item.*"
    )


def activity_property_items(spark: SparkSession, base_dir: str) -> DataFrame:
    df = activities(spark, base_dir)
    return exploded_items(df, property_items("activity_properties"))


def dedupe_activity_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that do not repeat an earlier item of the same row; ``pos`` is the original position."""
    df = activities(spark, base_dir).select(*ROW_KEY, property_items("activity_properties").alias("items"))
    keys = F.transform("items", item_identity)
    numbered = F.transform("items", lambda x, i: F.struct(i.alias("pos"), x.alias("item")))
    firsts = F.filter(numbered, lambda n: F.array_position(keys, item_identity(n["item"])) == n["pos"] + 1)
    return df.select(*ROW_KEY, F.inline(firsts)).select(*ROW_KEY, "pos", "item.*")


def check_activity_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    items = activity_property_items(spark, base_dir)
    flagged = items.select(
        *ROW_KEY,
        "pos",
        (F.col("value").isNotNull() & F.col("text_value").isNotNull()).alias("both_values"),
        (F.col("relation").isNotNull() & ~F.col("relation").isin("=", "<", ">", "~", "<=", ">=")).alias(
            "bad_relation"
        ),
    )
    return flagged.filter(F.col("both_values") | F.col("bad_relation"))


# Fields that items of a matching type fill, with the item fields to take the value from, in order.
BACKFILL_BY_TYPE = (
    ("upper_value", "UPPER", ("value",)),
    ("lower_value", "LOWER", ("value",)),
    ("standard_upper_value", "STANDARD[_ ]UPPER", ("value",)),
    ("standard_text_value", "STANDARD.*TEXT|TEXT.*STANDARD", ("text_value", "value")),
    ("data_validity_comment", "VALIDITY", ("text_value", "value")),
)


def backfill_measurements(df: DataFrame, items: str | None = None) -> DataFrame:
    """Fill missing top-level measurement fields from typed property items; existing values win.

    Items with ``result_flag`` true are considered first, then the rest, each in item order.
    ``value`` and ``text_value`` take the first non-NULL; ``relation`` only comes from an item that
    supplied one of those; ``units`` the first non-NULL. Upper, lower and standard upper take the first
    value, standard text and validity comment the first text value or else value, among the items whose
    upper-cased type matches the field (see BACKFILL_BY_TYPE).

    ``items`` names a column that already holds the deduplicated items; without it they are parsed
    from ``activity_properties``. The ordered items are projected once and referenced by name, so
    the JSON is parsed once per row however many fields are filled.
    """
    staged = df if items else with_distinct_items(df, "activity_properties", "_items")
    source = F.col(items or "_items")
    staged = staged.withColumn(
        "_ordered",
        F.concat(
            F.filter(source, lambda x: F.coalesce(x.result_flag, F.lit(False))),
            F.filter(source, lambda x: ~F.coalesce(x.result_flag, F.lit(False))),
        ),
    )
    ordered = F.col("_ordered")

    def first_of(arr: Column, field: str) -> Column:
        return F.try_element_at(F.filter(F.transform(arr, lambda x: x[field]), lambda v: v.isNotNull()), F.lit(1))

    def first_typed(marker: str, order: tuple[str, str]) -> Column:
        """The first value among items of a type that matches, from either field in the given order."""
        typed = F.filter(ordered, lambda x: F.upper(x.type).rlike(marker))
        values = F.transform(typed, lambda x: F.coalesce(*(x[f] for f in order)))
        return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(1))

    with_values = F.filter(ordered, lambda x: x.value.isNotNull() | x.text_value.isNotNull())
    fills: dict[str, Column] = {
        "value": first_of(ordered, "value"),
        "text_value": first_of(ordered, "text_value"),
        "relation": first_of(with_values, "relation"),
        "units": first_of(ordered, "units"),
    }
    for field, marker, order in BACKFILL_BY_TYPE:
        fills[field] = first_typed(marker, order)
    out = staged.withColumns({k: F.when(is_blank(k), v).otherwise(F.col(k)) for k, v in fills.items()})
    return out.drop("_ordered") if items else out.drop("_ordered", "_items")


def backfill_from_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    fields = ["value", "text_value", "relation", "units", *[f for f, *_ in BACKFILL_BY_TYPE]]
    df = activities(spark, base_dir).select(*ROW_KEY, *fields, "activity_properties")
    return backfill_measurements(df).drop("activity_properties")


# ---------------------------------------------------------------------------------------------
# Simple profiles


def duplicate_ids(df: DataFrame, key: str = "activity_id", load: str = "load_meta_id") -> DataFrame:
    """Keys landed in more than one row: row count, distinct loads and whether all rows are equal.

    Rows are compared by a digest of all their columns, so only keys, loads and digests are shuffled.
    """
    digests = df.select(key, load, exact_digest(df).alias("_digest"))
    counted = digests.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(load).alias("n_loads"),
        (F.min("_digest") == F.max("_digest")).alias("identical"),
    )
    return counted.filter(F.col("n_rows") > 1)


def duplicate_activity_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_ids(activities(spark, base_dir)).select("activity_id", "n_rows", "n_loads", "identical")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Full frequencies of the non-NULL values of each column."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("cv"))
    return long.select("cv.*").filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def activity_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_counts(activities(spark, base_dir), ["standard_type", "standard_units"])


def id_quality(df: DataFrame, columns=ID_COLUMNS) -> DataFrame:
    """Valid, invalid and missing counts of each id column, in one pass over the table."""
    aggs = []
    for c in columns:
        norm = normalize_id(c)
        aggs += [
            F.count_if(norm.isNotNull()).alias(f"{c}__valid"),
            F.count_if(F.col(c).isNotNull() & norm.isNull()).alias(f"{c}__invalid"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
        ]
    wide = df.agg(*aggs)
    long = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__valid").alias("valid"),
                        F.col(f"{c}__invalid").alias("invalid"),
                        F.col(f"{c}__missing").alias("missing"),
                    )
                    for c in columns
                ]
            )
        ).alias("q")
    ).select("q.*")
    return long.withColumn("valid_ratio", F.try_divide(F.col("valid"), F.col("valid") + F.col("invalid")))


def identifier_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return id_quality(activities(spark, base_dir))


def id_format_integrity(df: DataFrame, columns, pattern: str = r"^CHEMBL[0-9]+\z") -> DataFrame:
    """Total, valid and invalid non-NULL values of each id column, checked exactly as given."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__total"), F.count_if(F.col(c).rlike(pattern)).alias(f"{c}__valid")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__total").alias("total"),
            F.col(f"{c}__valid").alias("valid"),
        )
        for c in columns
    ]
    long = wide.select(F.explode(F.array(*rows)).alias("q")).select("q.*")
    return long.withColumns(
        {
            "invalid": F.col("total") - F.col("valid"),
            "invalid_ratio": F.try_divide(F.col("total") - F.col("valid"), F.col("total")),
        }
    ).select("column_name", "total", "valid", "invalid", "invalid_ratio")


def activity_id_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = (
        "assay_chembl_id",
        "molecule_chembl_id",
        "target_chembl_id",
        "document_chembl_id",
        "testitem_chembl_id",
        "parent_molecule_chembl_id",
    )
    return id_format_integrity(current_activities(spark, base_dir, columns), columns)


def validity_comment(c: str | Column = "data_validity_comment") -> Column:
    return stripped_or_null(c)
