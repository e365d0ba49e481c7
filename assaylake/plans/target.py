"""Target jobs: component summaries, filling components, protein classes and the class tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import integer_value
from assaylake.functions.text import is_blank, strip, stripped_or_null
from assaylake.session import checkpointed
from assaylake.sources.tables import read_table


def targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "target_raw")


def own_accessions(components: str = "target_components"):
    """The components' stripped accessions, blanks and NULLs dropped, in component order."""
    return F.filter(
        F.transform(F.coalesce(F.col(components), F.array()), lambda c: stripped_or_null(c["accession"])),
        lambda a: a.isNotNull(),
    )


def component_summary(df: DataFrame) -> DataFrame:
    """Sorted distinct accessions, their count (else the stated count) and all component synonyms."""
    accessions = F.array_sort(F.array_distinct(own_accessions()))
    synonyms = F.flatten(
        F.transform(
            F.coalesce(F.col("target_components"), F.array()),
            lambda c: F.transform(F.coalesce(c["target_component_synonyms"], F.array()), lambda s: s["component_synonym"]),
        )
    )
    return df.withColumns(
        {
            "uniprot_accessions": F.when(F.size(accessions) > 0, F.array_join(accessions, "|")),
            "component_count": F.when(F.size(accessions) > 0, F.size(accessions).cast("bigint")).otherwise(
                integer_value("component_count")
            ),
            "synonyms": F.filter(synonyms, lambda s: s.isNotNull()),
        }
    )


def flatten_target_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return component_summary(targets(spark, base_dir)).select(
        "target_chembl_id", "uniprot_accessions", "component_count", "synonyms"
    )


def fill_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Accessions and counts, taken from the component table for targets that lack them.

    A target needs filling when its components hold no accession or its count text is blank, 0 or
    unparsable. Only those targets' ids are joined to the component table.
    """
    own = own_accessions()
    stated = integer_value("component_count")
    needs = (F.size(own) == 0) | is_blank("component_count") | stated.isNull() | (stated == 0)
    staged = df.withColumns({"_own": F.array_sort(own), "_stated": stated, "_needs": needs})
    wanted = staged.filter("_needs").select("target_chembl_id").distinct()
    table = (
        components.join(wanted, "target_chembl_id", "left_semi")
        .groupBy("target_chembl_id")
        .agg(F.array_sort(F.collect_list("accession")).alias("_table"))
    )
    joined = staged.join(table, "target_chembl_id", "left")
    table_accessions = F.coalesce(F.col("_table"), F.array().cast("array<string>"))
    return joined.withColumns(
        {
            "accessions": F.when(F.col("_needs"), table_accessions).otherwise(F.col("_own")),
            "component_count": F.when(F.col("_needs"), F.size(table_accessions).cast("bigint")).otherwise(
                F.col("_stated")
            ),
        }
    ).drop("_own", "_stated", "_needs", "_table")


def fill_target_components(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = fill_components(targets(spark, base_dir), read_table(spark, base_dir, "target_component"))
    return filled.select("target_chembl_id", "accessions", "component_count")


def target_classes(components: DataFrame, classes: DataFrame) -> DataFrame:
    """Per target: class names ordered by level then class id (distinct names), and the top class.

    Only protein components count, and only classes that exist in the class table.
    """
    protein = components.filter(F.upper(strip("component_type")) == "PROTEIN").select(
        "target_chembl_id", "component_id", "protein_class_ids"
    ).distinct()
    links = protein.select("target_chembl_id", F.explode("protein_class_ids").alias("protein_class_id")).distinct()
    known = classes.select("protein_class_id", "class_level", "pref_name", "protein_class_desc")
    joined = links.join(known, "protein_class_id")
    entry = F.struct("class_level", "protein_class_id", "pref_name", "protein_class_desc")
    grouped = joined.groupBy("target_chembl_id").agg(F.array_sort(F.collect_list(entry)).alias("_classes"))
    names = F.transform("_classes", lambda c: c["pref_name"])
    distinct_names = F.filter(names, lambda n, i: F.array_position(names, n) == i + 1)
    return grouped.select(
        "target_chembl_id",
        F.array_join(distinct_names, "|").alias("protein_class_list"),
        F.col("_classes")[0]["pref_name"].alias("protein_class_top"),
        F.col("_classes")[0]["protein_class_desc"].alias("_top_desc"),
    )


def classify(df: DataFrame, components: DataFrame, classes: DataFrame) -> DataFrame:
    joined = df.join(target_classes(components, classes), "target_chembl_id", "left")
    return joined.withColumn(
        "protein_class_desc",
        F.when(is_blank("protein_class_desc"), F.col("_top_desc")).otherwise(F.col("protein_class_desc")),
    ).drop("_top_desc")


def classify_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    out = classify(
        targets(spark, base_dir).select("target_chembl_id", "protein_class_desc"),
        read_table(spark, base_dir, "target_component"),
        read_table(spark, base_dir, "protein_class"),
    )
    return out.select("target_chembl_id", "protein_class_list", "protein_class_top", "protein_class_desc")


def class_chains(classes: DataFrame) -> DataFrame:
    """Each class with its chain of classes from the root down to itself, as structs of ``id`` and ``name``.

    Every step joins each unfinished chain to that of the class above it, so chains double in length and the
    steps grow with the logarithm of the depth. A chain ends at a NULL parent or one that does not exist. A
    class that comes up twice in a chain is a cycle, which raises ValueError.
    """
    own = F.array(F.struct(F.col("protein_class_id").alias("id"), F.col("pref_name").alias("name")))
    chains = classes.select("protein_class_id", F.col("parent_id").alias("_up"), own.alias("chain"))
    while True:
        above = chains.select(F.col("protein_class_id").alias("_up"), F.col("_up").alias("_next"), F.col("chain").alias("_above"))
        longer = F.concat(F.coalesce("_above", F.expr("filter(chain, x -> false)")), "chain")
        # Written each time: without that, the plan would double with the chains.
        chains = checkpointed(chains.join(above, "_up", "left").select("protein_class_id", F.col("_next").alias("_up"), longer.alias("chain")))
        repeats = F.size(F.array_distinct("chain.id")) < F.size("chain")
        state = chains.agg(F.coalesce(F.bool_or(repeats), F.lit(False)).alias("cycle"), F.count("_up").alias("open")).first()
        if state.cycle:
            raise ValueError("the parent links of the protein classes form a cycle")
        if not state.open:
            return chains.select("protein_class_id", "chain")


def class_ancestry(classes: DataFrame) -> DataFrame:
    """Each class's pref_names from the root down to itself, by following parent links."""
    return class_chains(classes).select("protein_class_id", F.col("chain.name").alias("ancestors"))


def protein_class_ancestry(spark: SparkSession, base_dir: str) -> DataFrame:
    classes = read_table(spark, base_dir, "protein_class")
    chains = class_ancestry(classes)
    path = F.array_compact(F.array(*[F.col(f"l{i}") for i in range(1, 9)]))
    joined = chains.join(classes.select("protein_class_id", "class_level", path.alias("_path")), "protein_class_id")
    depth = F.size("ancestors").cast("int")
    return joined.select(
        "protein_class_id",
        "ancestors",
        depth.alias("depth"),
        ((F.col("ancestors") == F.col("_path")) & (depth == F.col("class_level"))).alias("consistent"),
    )
