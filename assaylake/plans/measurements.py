"""What users of the activity data start from: potencies, one joined table of measurements, coverage by protein class."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import integer_value, nan_as_null, non_negative_number, within
from assaylake.functions.text import normalize_id, strip, stripped_or_null
from assaylake.operators.normalize import unit_label
from assaylake.operators.versions import current_values
from assaylake.plans.activity import SLICE_COLUMNS, SLICE_INPUTS, activities, clean_slice
from assaylake.plans.assay import clean_assay_fields
from assaylake.plans.molecule import inchi_key
from assaylake.plans.target import class_chains, component_summary
from assaylake.session import work_path
from assaylake.sources.keyed_table import Written, write_counted
from assaylake.sources.tables import read_table

log = logging.getLogger(__name__)

# Types whose value is the concentration at which a compound acts.
POTENCY_TYPES = ("IC50", "XC50", "EC50", "AC50", "Ki", "Kd", "Potency")
# Concentration units, as powers of ten over nanomolar.
CONCENTRATION_UNITS = {"nM": 0, "μM": 3, "mM": 6}


def usable_pchembl(c: str = "pchembl_value") -> Column:
    """The stored potency, NULL when it is NaN or negative."""
    value = nan_as_null(c)
    return F.when(value >= 0, value)


# ---------------------------------------------------------------------------------------------
# Potency


def potency_summary(current: DataFrame) -> DataFrame:
    """Per pair of compound and target: measurements, assays, and the least, median and greatest potency.

    Takes one row per activity; those without a valid assay, compound or target id or a potency don't count.
    """
    ids = ("assay_chembl_id", "molecule_chembl_id", "target_chembl_id")
    usable = current.select(*[normalize_id(c).alias(c) for c in ids], usable_pchembl().alias("pchembl_value")).dropna()
    return usable.groupBy("molecule_chembl_id", "target_chembl_id").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count_distinct("assay_chembl_id").alias("assays"),
        F.min("pchembl_value").alias("min_pchembl"),
        F.median("pchembl_value").alias("median_pchembl"),
        F.max("pchembl_value").alias("max_pchembl"),
    )


def compound_target_potency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How potent each compound is against each target, over all its current measurements."""
    columns = ("assay_chembl_id", "molecule_chembl_id", "target_chembl_id", "pchembl_value")
    return potency_summary(current_values(activities(spark, base_dir), columns))


def concentration_pchembl(value: Column, unit: Column) -> Column:
    """Minus the decimal logarithm of a concentration in mol/l; NULL for other units, zero and results below 0.

    The value is brought to nanomolar in decimal arithmetic, so that equal concentrations give equal results
    in every unit; where decimals have too few places, in floating point.
    """
    powers = F.create_map(*[F.lit(x) for unit_power in CONCENTRATION_UNITS.items() for x in unit_power])
    factor = F.pow(F.lit(10.0), F.try_element_at(powers, unit))
    exact = (value.cast("decimal(30,15)") * factor.cast("decimal(8,0)")).cast("double")
    nanomolar = F.when(value.between(1e-3, 1e12), exact).otherwise(value * factor)
    result = F.lit(9.0) - F.log10(F.when(nanomolar > 0, nanomolar))
    return F.when(result >= 0, result)


def with_computed_pchembl(current: DataFrame) -> DataFrame:
    """Fill missing potencies from measured concentrations; ``origin`` tells stored from computed ones."""
    measured = strip("standard_type").isin(*POTENCY_TYPES) & (strip("standard_relation") == "=")
    computed = F.when(measured, concentration_pchembl(non_negative_number("standard_value"), unit_label("standard_units")))
    stored = usable_pchembl()
    return current.select(
        "activity_id",
        F.coalesce(stored, computed).alias("pchembl_value"),
        computed.alias("computed_pchembl"),
        F.when(stored.isNotNull(), "stored").when(computed.isNotNull(), "computed").alias("origin"),
    )


def derive_pchembl(spark: SparkSession, base_dir: str) -> DataFrame:
    """The potency of every activity, computed where it states a concentration but no potency."""
    columns = ("pchembl_value", "standard_type", "standard_relation", "standard_value", "standard_units")
    return with_computed_pchembl(current_values(activities(spark, base_dir), columns))


# ---------------------------------------------------------------------------------------------
# The joined table of measurements


def latest_record(df: DataFrame, key: str, values: Mapping[str, Column]) -> DataFrame:
    """Per normalized id in ``key``, values of its latest record; of equally late ones, the greatest values."""
    version = F.struct("fetched_at", "load_meta_id", *[v.alias(name) for name, v in values.items()])
    keyed = df.select(normalize_id(key).alias(key), version.alias("_record")).filter(F.col(key).isNotNull())
    return keyed.groupBy(key).agg(F.max("_record").alias("_record")).select(key, *[f"_record.{name}" for name in values])


def measurements(
    acts: DataFrame, vocabulary: DataFrame, assays: DataFrame, molecules: DataFrame, targets: DataFrame, documents: DataFrame
) -> DataFrame:
    """Each usable measurement with its compound's structure, assay type, target and publication year.

    Joins never add or drop rows. ``has_molecule``, ``has_assay``, ``has_target`` and ``has_document`` tell
    which records were found.
    """
    links = ("target_chembl_id", "document_chembl_id")
    current = current_values(acts, [*SLICE_INPUTS, "pchembl_value", *links])
    extra = current.select("activity_id", nan_as_null("pchembl_value").alias("pchembl_value"), *[normalize_id(c).alias(c) for c in links])
    cleaned = clean_slice(current, vocabulary).filter("complete").select(*[c for c in SLICE_COLUMNS if c != "id_hash"])
    rows = cleaned.join(extra, "activity_id")
    structure = {
        "canonical_smiles": stripped_or_null("molecule_structures.canonical_smiles"),
        "standard_inchi_key": inchi_key(F.col("molecule_structures.standard_inchi_key")),
    }
    summaries = component_summary(targets)
    records = {
        "molecule": latest_record(molecules, "molecule_chembl_id", structure),
        "assay": latest_record(clean_assay_fields(assays), "assay_chembl_id", {"assay_type": F.col("assay_type")}),
        "target": latest_record(
            summaries, "target_chembl_id", {"target_type": stripped_or_null("target_type"), "uniprot_accessions": F.col("uniprot_accessions")}
        ),
        "document": latest_record(documents, "document_chembl_id", {"year": within(integer_value("year"), 1500, 2100)}),
    }
    for name, record in records.items():
        rows = rows.join(record.withColumn(f"has_{name}", F.lit(True)), f"{name}_chembl_id", "left")
    return rows.fillna(False, [f"has_{name}" for name in records]).select(
        *[c for c in SLICE_COLUMNS if c != "id_hash"], "pchembl_value", *links, *structure,
        "assay_type", "target_type", "uniprot_accessions", "year", *[f"has_{name}" for name in records],
    )


def write_measurements(rows: DataFrame, path: str) -> Written:
    """Write the measurements and count, on the way, those without a molecule, assay, target or document record."""
    flags = [c for c in rows.columns if c.startswith("has_")]
    written = write_counted(rows, path, {c.replace("has_", "without_"): F.count_if(~F.col(c)) for c in flags})
    log.info("measurements without a record: %s", written.counts)
    return Written(written.rows.drop(*flags), written.counts)


def measurement_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one table that analysts and modelers start from, written as a table and returned."""
    names = ("activity_raw", "vocabulary", "assay_raw", "molecule_raw", "target_raw", "document_raw")
    rows = measurements(*[read_table(spark, base_dir, name) for name in names])
    return write_measurements(rows, work_path(spark, "measurements")).rows


# ---------------------------------------------------------------------------------------------
# Coverage by protein class


def class_coverage(acts: DataFrame, components: DataFrame, classes: DataFrame) -> DataFrame:
    """Per protein class, subclasses included: targets, and the compounds and measurements known for them."""
    covers = class_chains(classes).select("protein_class_id", F.explode("chain.id").alias("covering"))
    protein = components.filter(F.upper(strip("component_type")) == "PROTEIN")
    listed = protein.select(normalize_id("target_chembl_id").alias("target_chembl_id"), F.explode("protein_class_ids").alias("protein_class_id"))
    belongs = listed.dropna().distinct().join(covers, "protein_class_id").select("target_chembl_id", F.col("covering").alias("protein_class_id")).distinct()
    ids = ("assay_chembl_id", "molecule_chembl_id", "target_chembl_id")
    usable = current_values(acts, ids).select(*[normalize_id(c).alias(c) for c in ids]).dropna()
    # One row per compound and target: a target has a few classes, but may have very many measurements.
    pairs = usable.groupBy("target_chembl_id", "molecule_chembl_id").agg(F.count(F.lit(1)).alias("n"))
    counts = belongs.join(pairs, "target_chembl_id", "left").groupBy("protein_class_id").agg(
        F.count_distinct("target_chembl_id").alias("targets"),
        F.count_distinct("molecule_chembl_id").alias("compounds"),
        F.sum("n").alias("measurements"),
    )
    totals = ("targets", "compounds", "measurements")
    return classes.join(counts, "protein_class_id", "left").fillna(0, list(totals)).select("protein_class_id", "pref_name", *totals)


def protein_class_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the data is rich or thin: targets, compounds and measurements of each protein class."""
    return class_coverage(*[read_table(spark, base_dir, name) for name in ("activity_raw", "target_component", "protein_class")])
