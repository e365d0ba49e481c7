"""Checks of loads: lost pages, links to records that never landed, and shifts between one load and the next."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.functions.numbers import nan_as_null
from assaylake.functions.text import normalize_id, strip
from assaylake.plans.molecule import most_complete_per_structure
from assaylake.session import work_path
from assaylake.sources.keyed_table import Written, write_counted
from assaylake.sources.tables import read_table

log = logging.getLogger(__name__)

# Shifts from one load to the next beyond which a load needs a look.
ROW_COUNT_SHIFT, DUPLICATE_RATE_SHIFT, POTENCY_SHIFT = 0.25, 0.05, 0.1


# ---------------------------------------------------------------------------------------------
# Pages


def page_balance(acts: DataFrame, requests: DataFrame, entity: str = "activity") -> DataFrame:
    """Per load and page: the records that its requests reported and those that landed.

    ``served`` tells whether the page landed a record or has a request that didn't fail.
    """
    page = ["load_meta_id", "page_no"]
    reported = requests.filter(F.lower(strip("entity")) == entity).groupBy(*page).agg(
        F.max("records_returned").alias("reported"), F.bool_or(F.lower(strip("status")) != "error").alias("_answered")
    )
    landed = acts.groupBy(*page).agg(F.count_distinct("item_pos").alias("landed"))
    joined = reported.join(landed, page, "full").fillna(0, ["reported", "landed"])
    return joined.select(*page, "reported", "landed", ((F.col("landed") > 0) | F.coalesce("_answered", F.lit(False))).alias("served"))


def load_balance(balance: DataFrame) -> DataFrame:
    """Per load: its pages, reported and landed records, mismatched and missing pages, and whether it is complete."""
    first_to_last = F.greatest(F.max("page_no") + 1, F.lit(0))
    return balance.groupBy("load_meta_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("reported").cast("bigint").alias("reported_records"),
        F.sum("landed").cast("bigint").alias("landed_records"),
        F.count_if(F.col("reported") != F.col("landed")).alias("mismatched_pages"),
        (first_to_last - F.count_if(F.col("served") & (F.col("page_no") >= 0))).alias("missing_pages"),
    ).withColumn("complete", (F.col("mismatched_pages") == 0) & (F.col("missing_pages") == 0))


def pages_to_fetch(balance: DataFrame) -> DataFrame:
    """Load and number of each mismatched or missing page; numbers that were never requested count as missing."""
    mismatched = balance.filter(F.col("reported") != F.col("landed")).select("load_meta_id", "page_no")
    last = balance.groupBy("load_meta_id").agg(F.max("page_no").alias("_last")).filter("_last >= 0")
    wanted = last.select("load_meta_id", F.explode(F.sequence(F.lit(0), "_last")).alias("page_no"))
    missing = wanted.join(balance.filter("served"), ["load_meta_id", "page_no"], "left_anti")
    return mismatched.unionByName(missing).distinct()


def reconcile(acts: DataFrame, requests: DataFrame, out_dir: str, fail: bool = True) -> DataFrame:
    """Write ``loads`` (the balance of each load) and ``to_fetch`` (pages to request again) and return the loads.

    Raises ValueError after writing when pages are missing, unless ``fail`` is False; then it logs a warning.
    """
    balance = write_counted(page_balance(acts, requests), f"{out_dir}/pages", {"pages": F.count(F.lit(1))}).rows
    pages_to_fetch(balance).write.parquet(f"{out_dir}/to_fetch")
    loads = write_counted(load_balance(balance), f"{out_dir}/loads", {"missing": F.coalesce(F.sum("missing_pages"), F.lit(0))})
    if loads.counts["missing"]:
        message = f"{loads.counts['missing']} pages are missing; they are listed in {out_dir}/to_fetch"
        if fail:
            raise ValueError(message)
        log.warning(message)
    return loads.rows


def reconcile_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare what landed with what the page requests reported, load by load."""
    acts, requests = (read_table(spark, base_dir, name) for name in ("activity_raw", "load_page"))
    return reconcile(acts, requests, work_path(spark, "reconciled_loads"), fail=False)


# ---------------------------------------------------------------------------------------------
# References

# Which column of which table refers to which table's records.
REFERENCES = (
    ("activity_raw", "assay_chembl_id", "assay_raw"),
    ("activity_raw", "molecule_chembl_id", "molecule_raw"),
    ("activity_raw", "parent_molecule_chembl_id", "molecule_raw"),
    ("activity_raw", "target_chembl_id", "target_raw"),
    ("activity_raw", "document_chembl_id", "document_raw"),
    ("activity_raw", "record_id", "compound_record"),
    ("assay_raw", "target_chembl_id", "target_raw"),
    ("assay_raw", "document_chembl_id", "document_raw"),
    ("molecule_raw", "parent_chembl_id", "molecule_raw"),
)
RECORD_KEYS = {
    "assay_raw": "assay_chembl_id",
    "molecule_raw": "molecule_chembl_id",
    "target_raw": "target_chembl_id",
    "document_raw": "document_chembl_id",
    "compound_record": "record_id",
}


def _reference_id(column: str) -> Column:
    """An id as text that compares equal however it was written."""
    if column == "record_id":
        return F.col(column).cast("string")
    return normalize_id("molecule_hierarchy.parent_chembl_id" if column == "parent_chembl_id" else column)


def referenced_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Each id that a column refers to: rows that do so, and whether the id is missing or merged away.

    ``merged`` ids landed, but another molecule with the same structure stands for them after curation.
    """
    links = []
    for child in dict.fromkeys(r[0] for r in REFERENCES):
        entries = [F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent_table"), _reference_id(column).alias("id")) for c, column, parent in REFERENCES if c == child]
        links.append(tables[child].select(F.explode(F.array(*entries)).alias("r")).groupBy("r").agg(F.count(F.lit(1)).alias("n")).select(F.lit(child).alias("child_table"), "r.*", "n"))
    links = links[0].unionByName(links[1]).unionByName(links[2]).filter(F.col("id").isNotNull())
    landed = None
    for table, key in RECORD_KEYS.items():
        ids = tables[table].select(F.lit(table).alias("parent_table"), _reference_id(key).alias("id"))
        landed = ids if landed is None else landed.unionByName(ids)
    chosen = most_complete_per_structure(tables["molecule_raw"].select("molecule_chembl_id", "fetched_at", "molecule_structures", "molecule_properties").distinct())
    kept = chosen.select(F.lit("molecule_raw").alias("parent_table"), normalize_id("molecule_chembl_id").alias("id"))
    known = (
        landed.withColumn("kept", F.col("parent_table") != "molecule_raw")
        .unionByName(kept.withColumn("kept", F.lit(True)))
        .groupBy("parent_table", "id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    joined = links.join(known, ["parent_table", "id"], "left")
    return joined.select("child_table", "column_name", "parent_table", "id", "n", F.col("kept").isNull().alias("missing"), (~F.coalesce("kept", F.lit(True))).alias("merged"))


def write_references(tables: dict[str, DataFrame], path: str) -> Written:
    """Write all referenced ids; those in ``missing=true`` are, by parent table, the id list of the next load."""
    written = write_counted(referenced_records(tables), path, {"missing": F.count_if("missing")}, split_by="missing")
    if written.counts["missing"]:
        log.warning("%d references lead to records that never landed; see %s/missing=true", written.counts["missing"], path)
    return written


def dangling_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reference between tables, how many ids it names, how many of them never landed or were merged away."""
    tables = {name: read_table(spark, base_dir, name) for name in ("activity_raw", *RECORD_KEYS)}
    found = write_references(tables, work_path(spark, "references")).rows
    counts = found.groupBy("child_table", "column_name").agg(
        F.count(F.lit(1)).alias("referenced_ids"),
        F.count_if("missing").alias("missing_ids"),
        F.sum(F.when(F.col("missing"), F.col("n"))).alias("missing_rows"),
        F.count_if("merged").alias("merged_ids"),
    )
    every = spark.createDataFrame(REFERENCES, "child_table string, column_name string, parent_table string")
    totals = ["referenced_ids", "missing_ids", "missing_rows", "merged_ids"]
    return every.join(counts, ["child_table", "column_name"], "left").fillna(0, totals).select(*every.columns, *totals)


# ---------------------------------------------------------------------------------------------
# Drift


def load_drift(acts: DataFrame) -> DataFrame:
    """Each load's size, duplicate rate and 95th percentile of potency, with the shift from the load before."""
    loads = acts.groupBy("load_meta_id").agg(
        F.min("fetched_at").alias("_first"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("activity_id").alias("_ids"),
        F.percentile(nan_as_null("pchembl_value"), F.lit(0.95)).alias("pchembl_p95"),
    ).withColumn("duplicate_rate", (F.col("row_count") - F.col("_ids")) / F.col("row_count"))
    # One row per load.
    order = Window.orderBy("_first", "load_meta_id")
    before = {c: F.lag(c).over(order) for c in ("load_meta_id", "row_count", "duplicate_rate", "pchembl_p95")}
    changes = loads.withColumns(
        {
            "previous_load": before["load_meta_id"],
            "row_count_change": (F.col("row_count") - before["row_count"]) / before["row_count"],
            "duplicate_rate_change": F.col("duplicate_rate") - before["duplicate_rate"],
            "p95_change": F.try_divide(F.abs(F.col("pchembl_p95") - before["pchembl_p95"]), before["pchembl_p95"]),
        }
    )
    shifted = (
        (F.abs("row_count_change") > ROW_COUNT_SHIFT)
        | (F.abs("duplicate_rate_change") > DUPLICATE_RATE_SHIFT)
        | (F.col("p95_change") > POTENCY_SHIFT)
    )
    return changes.withColumn("status", F.when(shifted, "warn").otherwise("pass")).select(
        "load_meta_id", "previous_load", "row_count", "duplicate_rate", "pchembl_p95",
        "row_count_change", "duplicate_rate_change", "p95_change", "status",
    )


def load_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads of activities that differ too much from the one before."""
    return load_drift(read_table(spark, base_dir, "activity_raw"))
