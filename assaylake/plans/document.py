"""Document jobs: DOIs, authors, text fields, aggregated terms and per-id deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import at_least, integer_value, within
from assaylake.functions.text import as_col, blank_as_null, collapse, escape_pipe, strip, truncate
from assaylake.functions.numbers import number_value
from assaylake.operators.versions import first_per_key
from assaylake.sources.tables import read_table

DOC_KEY = ("document_chembl_id", "fetched_at")
# Resolver prefixes removed from DOIs, in this order, when at the start.
DOI_PREFIXES = ("doi:", "https://doi.org/", "http://dx.doi.org/", "http://doi.org/")
DOI_PATTERN = r"^10\.[0-9]{4,9}/\S+$"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "document_raw")


def clean_doi(c: str | Column) -> Column:
    """Stripped, lower-cased DOI without resolver prefixes; NULL unless well-formed."""
    d = F.lower(strip(c))
    for prefix in DOI_PREFIXES:
        d = F.when(d.startswith(prefix), F.substring(d, len(prefix) + 1, 1 << 30)).otherwise(d)
    return F.when(d.rlike(DOI_PATTERN), d)


def normalize_dois(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents(spark, base_dir).select(*DOC_KEY, clean_doi("doi").alias("doi_clean"))


def author_list(c: str | Column) -> Column:
    """Author names split on ';' or ',', each collapsed and stripped, blanks dropped."""
    pieces = F.transform(F.split(F.coalesce(as_col(c), F.lit("")), "[;,]"), collapse)
    return F.filter(pieces, lambda p: p != F.lit(""))


def normalize_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    names = author_list("authors")
    return documents(spark, base_dir).select(
        *DOC_KEY,
        F.array_join(names, ", ").alias("authors"),
        F.size(names).cast("int").alias("authors_count"),
    )


def clean_document_fields(df: DataFrame) -> DataFrame:
    """Collapse and cut text fields; keep year, PubMed id and source id only within their domains."""
    return df.withColumns(
        {
            "title": blank_as_null(truncate(collapse("title"), 1000)),
            "abstract": blank_as_null(truncate(collapse("abstract"), 5000)),
            "journal": F.coalesce(truncate(collapse("journal"), 255), F.lit("")),
            "year": within(integer_value("year"), 1500, 2100),
            "pubmed_id": at_least(integer_value("pubmed_id"), 1),
            "src_id": at_least(integer_value("src_id"), 1),
        }
    )


def normalize_document_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = clean_document_fields(documents(spark, base_dir))
    return cleaned.select(*DOC_KEY, "title", "abstract", "journal", "year", "pubmed_id", "src_id")


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_stored``: the row's place in storage (file, then row within the Parquet file)."""
    return df.withColumn("_stored", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def aggregate_terms(terms: DataFrame) -> DataFrame:
    """Per document, aligned pipe-joined terms and weights, heaviest first.

    Numeric weights sort descending; non-numeric and NULL weights come last; ties keep stored order.
    ``terms`` must carry ``_stored`` (see ``with_stored_order``). A document's terms are gathered in
    one group, which is bounded by the size of its term list.
    """
    weight = number_value("weight")
    entries = terms.select(
        "document_chembl_id",
        F.struct(
            weight.isNull().alias("_non_numeric"),
            (-weight).alias("_neg_weight"),
            F.col("_stored"),
            F.coalesce(escape_pipe("term"), F.lit("")).alias("term"),
            F.coalesce(escape_pipe(strip("weight")), F.lit("")).alias("weight"),
        ).alias("e"),
    )
    grouped = entries.groupBy("document_chembl_id").agg(F.array_sort(F.collect_list("e")).alias("es"))
    return grouped.select(
        "document_chembl_id",
        F.array_join(F.transform("es", lambda e: e["term"]), "|").alias("term"),
        F.array_join(F.transform("es", lambda e: e["weight"]), "|").alias("weight"),
    )


def document_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_stored_order(read_table(spark, base_dir, "document_term"))


def aggregate_document_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregate_terms(document_terms(spark, base_dir))


def attach_terms(docs: DataFrame, aggregated: DataFrame) -> DataFrame:
    """Each document's aggregated terms and weights; existing values win; '' when it has none."""
    renamed = aggregated.select(
        "document_chembl_id", F.col("term").alias("_term"), F.col("weight").alias("_weight")
    )
    joined = docs.join(renamed, "document_chembl_id", "left")
    current_term = F.col("term") if "term" in docs.columns else F.lit(None).cast("string")
    current_weight = F.col("weight") if "weight" in docs.columns else F.lit(None).cast("string")
    return joined.withColumns(
        {
            "term": F.coalesce(current_term, F.col("_term"), F.lit("")),
            "weight": F.coalesce(current_weight, F.col("_weight"), F.lit("")),
        }
    ).drop("_term", "_weight")


def attach_document_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = documents(spark, base_dir).select(*DOC_KEY)
    return attach_terms(docs, aggregate_document_terms(spark, base_dir)).select(*DOC_KEY, "term", "weight")


def smallest_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the smallest when ordered by every column in table order, NULLs last."""
    return first_per_key(df, [key], [F.col(c).asc_nulls_last() for c in df.columns])


def dedupe_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = smallest_per_key(documents(spark, base_dir), "document_chembl_id")
    return kept.select("document_chembl_id", "journal", "doi", "fetched_at", "load_meta_id")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys in more than one row, the row count, and the sorted names of the columns that differ.

    Keys are counted first; only rows of repeated keys are compared column by column. A column
    differs when it holds more than one distinct value (NULL counting as a value).
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    rows = df.join(repeated.select(key), key, "left_semi")
    others = [c for c in df.columns if c != key]
    distinct_counts = rows.groupBy(key).agg(
        *[F.count_distinct(F.struct(F.col(c))).alias(c) for c in others]
    )
    differing = F.array_compact(F.array(*[F.when(F.col(c) > 1, F.lit(c)) for c in sorted(others)]))
    return repeated.join(distinct_counts.select(key, differing.alias("differing_columns")), key)


def duplicate_document_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_keys(documents(spark, base_dir), "document_chembl_id").select(
        "document_chembl_id", "n_rows", "differing_columns"
    )
