"""Vocabulary jobs: selecting ids, rejecting rows that break the store rules, auditing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.text import stripped_or_null
from assaylake.operators.vocabulary import labelled_terms, rule_breaks, select_ids
from assaylake.sources.tables import read_table

# Activity fields and the dictionaries their values should come from.
AUDITED_FIELDS = (
    ("standard_type", "activity_standard_type"),
    ("standard_units", "activity_units"),
    ("assay_type", "assay_type"),
    ("data_validity_comment", "data_validity_comment"),
    ("standard_relation", "activity_relation"),
)


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vocabulary")


def vocabulary_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_ids(vocabulary(spark, base_dir))


def vocabulary_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rule_breaks(vocabulary(spark, base_dir))


def audit(df: DataFrame, vocab: DataFrame, fields=AUDITED_FIELDS) -> DataFrame:
    """Every observed (field, value) with its count and label: ok, deprecated, alias or new.

    Values are counted per field first (map-side combined), so only distinct values meet the
    vocabulary.
    """
    observed = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.lit(d).alias("dictionary"), stripped_or_null(f).alias("value"))
                    for f, d in fields
                ]
            )
        ).alias("o")
    ).select("o.*")
    counts = observed.filter(F.col("value").isNotNull()).groupBy("field", "dictionary", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    terms = labelled_terms(vocab).withColumnRenamed("term", "value")
    labelled = counts.join(terms, ["dictionary", "value"], "left")
    return labelled.select("field", "value", F.coalesce("label", F.lit("new")).alias("label"), "n")


def vocab_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit(read_table(spark, base_dir, "activity_raw"), vocabulary(spark, base_dir))
