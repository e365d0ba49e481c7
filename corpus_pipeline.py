"""Clean the documents of a corpus and pack them into training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.benchmark_leaks import benchmark_passages
from assaylake.llm.labelled import training_texts
from assaylake.llm.lines import without_repeated_lines
from assaylake.llm.near_duplicates import near_duplicate_groups
from assaylake.llm.packing import pack_documents
from assaylake.llm.storage import stored
from assaylake.llm.toxicity import MOST_LABELS, fit_toxicity_model, toxicity_scores


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All columns of the documents that have none of these ids; those without an id stay."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity_model(docs, stored(training_texts(docs, labels, "toxic", most_rows=MOST_LABELS), "labelled_texts"))
    return _without(docs, toxicity_scores(docs, model).where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out lines that an earlier document or line has, and documents of which nothing else is left."""
    left = without_repeated_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs, percent=80).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return _without(docs, leaks)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay what is left into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
