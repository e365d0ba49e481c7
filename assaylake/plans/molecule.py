"""Molecule jobs: flattening nested records, integer domains, list serialization, deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import at_least, integer_value
from assaylake.functions.text import as_col, escape_cell, stripped_or_null, strip
from assaylake.operators.versions import first_per_key
from assaylake.sources.tables import read_table

MOLECULE_KEY = ("molecule_chembl_id", "fetched_at")
HIERARCHY_FIELDS = ("molecule_chembl_id", "parent_chembl_id")
STRUCTURE_FIELDS = ("canonical_smiles", "standard_inchi", "standard_inchi_key")
ANY_INTEGER = ("max_phase", "first_approval", "black_box_warning")
NON_NEGATIVE = ("chirality", "availability_type")
NON_NEGATIVE_PROPERTIES = ("hbd", "hba", "aromatic_rings", "rtb", "num_ro5_violations")
ZERO_ONE = ("first_in_class", "inorganic_flag", "natural_product", "prodrug", "therapeutic_flag", "dosed_ingredient")
# Molecule columns whose emptiness is worth a warning.
KEY_COLUMNS = (
    "molecule_chembl_id",
    "pref_name",
    "molecule_type",
    "availability_type",
    "chirality",
    "first_approval",
    "first_in_class",
    "indication_class",
    "helm_notation",
)
KEY_PROPERTIES = (
    "cx_logp",
    "cx_logd",
    "mw_monoisotopic",
    "hba_lipinski",
    "hbd_lipinski",
    "molecular_species",
    "num_lipinski_ro5_violations",
)


def molecules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "molecule_raw")


def inchi_key(c: str | Column) -> Column:
    """Structure key stripped and upper-cased, blank as NULL."""
    return stripped_or_null(F.upper(as_col(c)))


def flattened(struct_col: str, fields) -> list[Column]:
    """``struct_col.f`` as ``struct_col__f`` for each field; a NULL struct gives NULLs."""
    return [F.col(f"{struct_col}.{f}").alias(f"{struct_col}__{f}") for f in fields]


def flatten_molecule_structs(spark: SparkSession, base_dir: str) -> DataFrame:
    df = molecules(spark, base_dir).distinct().select(
        *MOLECULE_KEY,
        *flattened("molecule_hierarchy", HIERARCHY_FIELDS),
        *flattened("molecule_structures", STRUCTURE_FIELDS),
    )
    return df.withColumn(
        "molecule_structures__standard_inchi_key", inchi_key("molecule_structures__standard_inchi_key")
    )


def zero_one(c: Column) -> Column:
    return F.when(c.isin(0, 1), c)


def ro3_flag(c: str | Column) -> Column:
    """Y is 1, N is 0 (stripped, any case); numeric 0 or 1 as such; else NULL."""
    s = F.upper(strip(c))
    return F.when(s == "Y", F.lit(1).cast("bigint")).when(s == "N", F.lit(0).cast("bigint")).otherwise(
        zero_one(integer_value(c))
    )


def numeric_domain_columns() -> dict[str, Column]:
    """Integer phase, approval, flag and count fields, NULL outside their domains, by output name."""
    cols = {c: integer_value(c) for c in ANY_INTEGER}
    cols.update({c: at_least(integer_value(c), 0) for c in NON_NEGATIVE})
    cols.update({c: zero_one(integer_value(c)) for c in ZERO_ONE})
    cols.update({p: at_least(integer_value(F.col(f"molecule_properties.{p}")), 0) for p in NON_NEGATIVE_PROPERTIES})
    cols["ro3_pass"] = ro3_flag(F.col("molecule_properties.ro3_pass"))
    return cols


def numeric_domains(df: DataFrame) -> DataFrame:
    """The molecule key and its integer fields, NULL outside their domains."""
    return df.select(*MOLECULE_KEY, *[v.alias(k) for k, v in numeric_domain_columns().items()])


def molecule_numeric_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    out = numeric_domains(molecules(spark, base_dir).distinct())
    order = [*ANY_INTEGER[:3], *NON_NEGATIVE, *ZERO_ONE, *NON_NEGATIVE_PROPERTIES, "ro3_pass"]
    return out.select(*MOLECULE_KEY, *order)


def pipe_list(c: str | Column) -> Column:
    """Each element escaped (NULL as empty) and followed by '|'; NULL or empty list is ''."""
    cells = F.transform(F.coalesce(as_col(c), F.array().cast("array<string>")), lambda x: F.concat(F.coalesce(escape_cell(x), F.lit("")), F.lit("|")))
    return F.array_join(cells, "")


def struct_rows(c: str | Column, fields) -> Column:
    """A list of structs as a header-and-rows table: field names, then one row per element."""
    arr = as_col(c)
    header = "|".join(fields)
    rows = F.transform(
        arr, lambda e: F.array_join(F.array(*[F.coalesce(escape_cell(e[f]), F.lit("")) for f in fields]), "|")
    )
    return F.when(F.size(arr) > 0, F.array_join(F.concat(F.array(F.lit(header)), rows), "/")).otherwise(F.lit(""))


SYNONYM_FIELDS = ("molecule_synonym", "syn_type", "synonyms")
XREF_FIELDS = ("xref_id", "xref_name", "xref_src")


def serialize_lists(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "atc_classifications": pipe_list("atc_classifications"),
            "molecule_synonyms__flat": struct_rows("molecule_synonyms", SYNONYM_FIELDS),
            "cross_references__flat": struct_rows("cross_references", XREF_FIELDS),
        }
    )


def serialize_molecule_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    df = molecules(spark, base_dir).distinct().select(*MOLECULE_KEY, "atc_classifications", "molecule_synonyms", "cross_references")
    return serialize_lists(df).select(
        *MOLECULE_KEY, "atc_classifications", "molecule_synonyms__flat", "cross_references__flat"
    )


def most_complete_per_structure(df: DataFrame) -> DataFrame:
    """One molecule per structure key: most non-NULL of SMILES, weight and logP, then SMILES
    descending (NULL last), then molecule id, then latest fetch. Molecules without a key group by id.
    """
    smiles = F.col("molecule_structures.canonical_smiles")
    filled = (
        smiles.isNotNull().cast("int")
        + F.col("molecule_properties.full_mwt").isNotNull().cast("int")
        + F.col("molecule_properties.alogp").isNotNull().cast("int")
    )
    key = inchi_key(F.col("molecule_structures.standard_inchi_key"))
    grouped = df.withColumns(
        {
            "_group": F.when(key.isNotNull(), F.concat(F.lit("key:"), key)).otherwise(
                F.concat(F.lit("id:"), F.col("molecule_chembl_id"))
            ),
            "_filled": filled,
            "_smiles": smiles,
        }
    )
    best = first_per_key(
        grouped,
        ["_group"],
        [
            F.col("_filled").desc(),
            F.col("_smiles").desc_nulls_last(),
            F.col("molecule_chembl_id").asc(),
            F.col("fetched_at").desc(),
        ],
    )
    return best.drop("_group", "_filled", "_smiles")


def dedupe_molecules_by_inchikey(spark: SparkSession, base_dir: str) -> DataFrame:
    df = molecules(spark, base_dir).select(*MOLECULE_KEY, "molecule_structures", "molecule_properties").distinct()
    best = most_complete_per_structure(df)
    return best.select(
        *MOLECULE_KEY,
        inchi_key(F.col("molecule_structures.standard_inchi_key")).alias("standard_inchi_key"),
    )


def sparse_columns(df: DataFrame, columns, threshold: float = 0.95) -> DataFrame:
    """Columns whose NULL share exceeds ``threshold``, with the share in percent."""
    total = F.count(F.lit(1))
    shares = df.agg(*[(F.count_if(F.col(c).isNull()) / total).alias(c) for c in columns])
    long = shares.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("share")) for c in columns])).alias("s")
    ).select("s.*")
    return long.filter(F.col("share") > threshold).select("column_name", (F.col("share") * 100).alias("null_pct"))


def sparse_molecule_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    flat = molecules(spark, base_dir).distinct().select(
        *KEY_COLUMNS, *[F.col(f"molecule_properties.{p}").alias(f"molecule_properties__{p}") for p in KEY_PROPERTIES]
    )
    return sparse_columns(flat, [*KEY_COLUMNS, *[f"molecule_properties__{p}" for p in KEY_PROPERTIES]])
