"""Declared schemas of the landed bioactivity tables and readers for them.

Reading with a declared schema skips schema inference (a pass over the data whose result can change
from one load to the next) and lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column definitions of each landed table, one column per entry, in table order.
_COLUMNS: dict[str, tuple[str, ...]] = {
    "activity_raw": (
        "activity_id BIGINT",
        "record_id BIGINT",
        "src_id BIGINT",
        "assay_chembl_id STRING",
        "molecule_chembl_id STRING",
        "testitem_chembl_id STRING",
        "parent_molecule_chembl_id STRING",
        "target_chembl_id STRING",
        "document_chembl_id STRING",
        "type STRING",
        "relation STRING",
        "value STRING",
        "units STRING",
        "text_value STRING",
        "upper_value STRING",
        "lower_value STRING",
        "standard_type STRING",
        "standard_relation STRING",
        "standard_value STRING",
        "standard_upper_value STRING",
        "standard_units STRING",
        "standard_text_value STRING",
        "standard_flag BIGINT",
        "pchembl_value DOUBLE",
        "potential_duplicate BIGINT",
        "assay_type STRING",
        "assay_description STRING",
        "assay_organism STRING",
        "assay_tax_id BIGINT",
        "target_organism STRING",
        "target_tax_id BIGINT",
        "target_pref_name STRING",
        "molecule_pref_name STRING",
        "canonical_smiles STRING",
        "bao_endpoint STRING",
        "bao_format STRING",
        "bao_label STRING",
        "uo_units STRING",
        "qudt_units STRING",
        "activity_comment STRING",
        "data_validity_comment STRING",
        "curated_by STRING",
        "ligand_efficiency STRING",
        "activity_properties STRING",
        "assay STRUCT<organism: STRING, tax_id: BIGINT>",
        "molecule STRUCT<pref_name: STRING>",
        "load_meta_id STRING",
        "page_no INT",
        "item_pos INT",
        "fetched_at TIMESTAMP",
    ),
    "assay_raw": (
        "assay_chembl_id STRING",
        "target_chembl_id STRING",
        "document_chembl_id STRING",
        "cell_chembl_id STRING",
        "tissue_chembl_id STRING",
        "description STRING",
        "assay_type STRING",
        "assay_type_description STRING",
        "assay_test_type STRING",
        "assay_category STRING",
        "assay_group STRING",
        "assay_organism STRING",
        "assay_tax_id STRING",
        "assay_strain STRING",
        "assay_tissue STRING",
        "assay_cell_type STRING",
        "assay_subcellular_fraction STRING",
        "src_id STRING",
        "src_assay_id STRING",
        "confidence_score BIGINT",
        "confidence_description STRING",
        "variant_sequence STRING",
        "curation_level STRING",
        "bao_format STRING",
        "assay_parameters STRING",
        "assay_classifications STRING",
        "load_meta_id STRING",
        "fetched_at TIMESTAMP",
    ),
    "assay_class_map": (
        "assay_chembl_id STRING",
        "assay_class_id BIGINT",
        "l1 STRING",
        "l2 STRING",
        "l3 STRING",
        "class_type STRING",
        "pref_name STRING",
    ),
    "molecule_raw": (
        "molecule_chembl_id STRING",
        "pref_name STRING",
        "molecule_type STRING",
        "structure_type STRING",
        "helm_notation STRING",
        "indication_class STRING",
        "max_phase STRING",
        "first_approval STRING",
        "first_in_class STRING",
        "availability_type STRING",
        "black_box_warning STRING",
        "chirality STRING",
        "dosed_ingredient STRING",
        "inorganic_flag STRING",
        "natural_product STRING",
        "prodrug STRING",
        "therapeutic_flag STRING",
        "molecule_hierarchy STRUCT<molecule_chembl_id: STRING, parent_chembl_id: STRING>",
        "molecule_structures STRUCT<canonical_smiles: STRING, molfile: STRING, standard_inchi: STRING, standard_inchi_key: STRING>",
        "molecule_properties STRUCT<alogp: STRING, aromatic_rings: STRING, cx_logd: STRING, cx_logp: STRING, cx_most_apka: STRING, cx_most_bpka: STRING, full_molformula: STRING, full_mwt: STRING, hba: STRING, hba_lipinski: STRING, hbd: STRING, hbd_lipinski: STRING, heavy_atoms: STRING, molecular_species: STRING, mw_freebase: STRING, mw_monoisotopic: STRING, num_lipinski_ro5_violations: STRING, num_ro5_violations: STRING, psa: STRING, qed_weighted: STRING, ro3_pass: STRING, rtb: STRING>",
        "atc_classifications ARRAY<STRING>",
        "cross_references ARRAY<STRUCT<xref_id: STRING, xref_name: STRING, xref_src: STRING>>",
        "molecule_synonyms ARRAY<STRUCT<molecule_synonym: STRING, syn_type: STRING, synonyms: STRING>>",
        "load_meta_id STRING",
        "fetched_at TIMESTAMP",
    ),
    "compound_record": (
        "record_id BIGINT",
        "molecule_chembl_id STRING",
        "document_chembl_id STRING",
        "compound_key STRING",
        "compound_name STRING",
        "curated STRING",
        "removed STRING",
    ),
    "target_raw": (
        "target_chembl_id STRING",
        "pref_name STRING",
        "target_type STRING",
        "organism STRING",
        "tax_id STRING",
        "protein_class_desc STRING",
        "species_group_flag STRING",
        "component_count STRING",
        "cross_references ARRAY<STRUCT<xref_id: STRING, xref_name: STRING, xref_src: STRING>>",
        "target_components ARRAY<STRUCT<component_id: BIGINT, accession: STRING, component_type: STRING, target_component_synonyms: ARRAY<STRUCT<component_synonym: STRING, syn_type: STRING>>>>",
        "load_meta_id STRING",
        "fetched_at TIMESTAMP",
    ),
    "target_component": (
        "target_chembl_id STRING",
        "component_id BIGINT",
        "accession STRING",
        "component_type STRING",
        "protein_class_ids ARRAY<BIGINT>",
    ),
    "protein_class": (
        "protein_class_id BIGINT",
        "parent_id BIGINT",
        "pref_name STRING",
        "short_name STRING",
        "class_level INT",
        "protein_class_desc STRING",
        "l1 STRING",
        "l2 STRING",
        "l3 STRING",
        "l4 STRING",
        "l5 STRING",
        "l6 STRING",
        "l7 STRING",
        "l8 STRING",
    ),
    "document_raw": (
        "document_chembl_id STRING",
        "doc_type STRING",
        "journal STRING",
        "journal_full_title STRING",
        "doi STRING",
        "src_id STRING",
        "title STRING",
        "abstract STRING",
        "year STRING",
        "volume STRING",
        "issue STRING",
        "first_page STRING",
        "last_page STRING",
        "pubmed_id STRING",
        "authors STRING",
        "load_meta_id STRING",
        "fetched_at TIMESTAMP",
    ),
    "document_term": (
        "document_chembl_id STRING",
        "term STRING",
        "weight STRING",
    ),
    "load_page": (
        "load_meta_id STRING",
        "page_no INT",
        "source_system STRING",
        "entity STRING",
        "request_base_url STRING",
        "request_params_json STRING",
        "source_release STRING",
        "source_api_version STRING",
        "page_offset BIGINT",
        "page_limit INT",
        "records_returned INT",
        "retry_count INT",
        "status STRING",
        "error_message STRING",
        "started_at TIMESTAMP",
        "finished_at TIMESTAMP",
        "ingested_at TIMESTAMP",
        "job_id STRING",
        "operator STRING",
    ),
    "vocabulary": (
        "dictionary STRING",
        "id STRING",
        "aliases ARRAY<STRING>",
        "status STRING",
        "release STRING",
        "description STRING",
    ),
}

SCHEMAS: dict[str, str] = {name: ", ".join(cols) for name, cols in _COLUMNS.items()}


def column_names(table: str) -> list[str]:
    """Top-level column names of a landed table, in table order."""
    return [c.split(" ", 1)[0] for c in _COLUMNS[table]]


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base_dir, table))


def read_input(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    limit: int | None = None,
    sample: int | None = None,
    seed: str = "sample",
    order: str | None = None,
) -> DataFrame:
    """Read an input table: Parquet when the path ends in ``.parquet``, otherwise CSV with a header.

    ``limit`` keeps the first n rows by ``order``; ``sample`` keeps exactly n rows chosen by a hash
    of ``seed`` and ``order`` (repeatable whatever the partitioning). The two cannot be combined. A
    missing path is an error, never a silent empty or full read.
    """
    if limit is not None and sample is not None:
        raise ValueError("limit and sample cannot be combined")
    if (limit is not None or sample is not None) and order is None:
        raise ValueError("limit and sample need an order column")
    reader = spark.read if schema is None else spark.read.schema(schema)
    if path.rstrip("/").endswith(".parquet"):
        df = reader.parquet(path)
    else:
        df = reader.option("header", True).option("escape", '"').csv(path)
    from pyspark.sql import functions as F

    if limit is not None:
        return df.orderBy(F.col(order)).limit(limit)
    if sample is not None:
        return df.orderBy(F.xxhash64(F.lit(seed), F.col(order)), F.col(order)).limit(sample)
    return df
