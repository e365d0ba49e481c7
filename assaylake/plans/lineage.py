"""Load lineage: rolling page requests up to loads, invariants and canonical request parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.hashing import FIELD_SEPARATOR
from assaylake.functions.json import canonical_params, is_valid_json
from assaylake.functions.text import is_blank, strip, stripped_or_null
from assaylake.session import work_path
from assaylake.sources.keyed_table import KeyedTable
from assaylake.sources.tables import read_table

STATUSES = ("success", "warning", "error")


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_page")


def load_rollup(page_rows: DataFrame) -> DataFrame:
    """One lineage row per load from its page requests, in a single map-side-combined aggregate.

    Status is error if any page errored, else warning if any page is not a success, else success.
    Release, entity and job come from the lowest page number (that has a release, for release).
    """
    status = F.lower(strip("status"))
    release = stripped_or_null("source_release")
    return page_rows.groupBy("load_meta_id").agg(
        F.min_by(F.col("entity"), F.col("page_no")).alias("entity"),
        F.min_by(F.col("job_id"), F.col("page_no")).alias("job_id"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("records_returned").cast("bigint")).alias("records_fetched"),
        F.sum(F.col("retry_count").cast("bigint")).alias("retry_count"),
        F.when(F.max((status == "error").cast("int")) == 1, "error")
        .when(F.max(F.coalesce(status != "success", F.lit(True)).cast("int")) == 1, "warning")
        .otherwise("success")
        .alias("status"),
        F.min("started_at").alias("request_started_at"),
        F.max("finished_at").alias("request_finished_at"),
        F.max("ingested_at").alias("ingested_at"),
        F.min_by(release, F.when(release.isNotNull(), F.col("page_no"))).alias("source_release"),
        (F.count_distinct(release) > 1).alias("mixed_release"),
    )


def lineage_table(spark: SparkSession, path: str) -> KeyedTable:
    """The lineage table at ``path``: one row per load, however often it is added."""
    return KeyedTable(spark, path, "load_meta_id")


def build_load_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add a lineage row for every load to a lineage table and return it."""
    table = lineage_table(spark, work_path(spark, "load_lineage"))
    table.merge(load_rollup(pages(spark, base_dir)))
    return table.read()


def invariant_violations(page_rows: DataFrame) -> DataFrame:
    """One row per page request and failed check, with its severity."""
    started, finished, ingested = F.col("started_at"), F.col("finished_at"), F.col("ingested_at")
    bad_window = F.coalesce(started > finished, F.lit(False)) | F.coalesce(finished > ingested, F.lit(False))
    status = F.lower(strip("status"))
    checks = F.array_compact(
        F.array(
            F.when(bad_window, F.struct(F.lit("time_window").alias("check"), F.lit("error").alias("severity"))),
            F.when(
                ~F.coalesce(is_valid_json("request_params_json"), F.lit(False)),
                F.struct(F.lit("params_json").alias("check"), F.lit("error").alias("severity")),
            ),
            F.when(
                ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)),
                F.struct(F.lit("status_enum").alias("check"), F.lit("error").alias("severity")),
            ),
            F.when(
                (status == "error") & is_blank("error_message"),
                F.struct(F.lit("error_without_message").alias("check"), F.lit("warning").alias("severity")),
            ),
        )
    )
    return page_rows.select("load_meta_id", "page_no", F.explode(checks).alias("c")).select(
        "load_meta_id", "page_no", "c.check", "c.severity"
    )


def lineage_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    return invariant_violations(pages(spark, base_dir))


def canonical_request(page_rows: DataFrame) -> DataFrame:
    """Canonical parameters and a request hash, so equal requests compare equal."""
    params = canonical_params("request_params_json")
    return page_rows.select(
        "load_meta_id",
        "page_no",
        params.alias("params"),
        F.when(
            params.isNotNull(),
            F.sha2(F.concat(F.col("request_base_url"), F.lit(FIELD_SEPARATOR), params), 256),
        ).alias("request_hash"),
    )


def canonical_request_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return canonical_request(pages(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# The load metadata table

# Columns of the load metadata table, in order.
LOAD_META_COLUMNS = (
    "load_meta_id",
    "source_system",
    "source_release",
    "source_api_version",
    "request_base_url",
    "request_params_json",
    "pagination_meta",
    "request_started_at",
    "request_finished_at",
    "ingested_at",
    "records_fetched",
    "status",
    "error_message_opt",
    "retry_count",
    "job_id",
    "operator",
    "notes",
    "hash_business_key",
    "hash_row",
)
# Fields that identify a load for its business-key hash.
LOAD_BUSINESS_KEY = (
    "source_system",
    "request_base_url",
    "request_params_json",
    "source_release",
    "source_api_version",
    "job_id",
    "operator",
)


def load_meta_rows(page_rows: DataFrame) -> DataFrame:
    """One metadata row per load: source, release and API version, the request with canonical
    parameters, the ordered page events as JSON, counts, status, times and two hashes.

    Per-load values come from the lowest page number; the page events are that load's pages in page
    order (a list bounded by the load's own page count). The business-key hash covers the source,
    request, release, API version, job and operator; the row hash covers every other column too.
    """
    from assaylake.functions.hashing import hash_fields

    status = F.lower(strip("status"))
    event = F.struct(
        F.col("page_no"),
        F.col("page_offset").alias("offset"),
        F.col("page_limit").alias("limit"),
        F.col("records_returned").alias("records"),
        F.col("retry_count").alias("retries"),
        status.alias("status"),
    )
    first = F.struct(
        F.col("page_no").alias("_p"),
        F.lower(strip("source_system")).alias("source_system"),
        stripped_or_null("source_release").alias("source_release"),
        F.col("source_api_version").alias("source_api_version"),
        F.col("request_base_url").alias("request_base_url"),
        canonical_params("request_params_json").alias("request_params_json"),
        F.col("job_id").alias("job_id"),
        F.col("operator").alias("operator"),
    )
    rolled = page_rows.groupBy("load_meta_id").agg(
        F.min(first).alias("_first"),
        F.to_json(F.array_sort(F.collect_list(event))).alias("pagination_meta"),
        F.min("started_at").alias("request_started_at"),
        F.max("finished_at").alias("request_finished_at"),
        F.max("ingested_at").alias("ingested_at"),
        F.sum(F.col("records_returned").cast("bigint")).alias("records_fetched"),
        F.when(F.max((status == "error").cast("int")) == 1, "error")
        .when(F.max(F.coalesce(status != "success", F.lit(True)).cast("int")) == 1, "warning")
        .otherwise("success")
        .alias("status"),
        F.array_join(F.array_sort(F.collect_set(stripped_or_null("error_message"))), "; ").alias("_errors"),
        F.sum(F.col("retry_count").cast("bigint")).alias("retry_count"),
        (F.count_distinct(stripped_or_null("source_release")) > 1).alias("_mixed"),
    )
    out = rolled.select(
        "load_meta_id",
        "_first.source_system",
        "_first.source_release",
        "_first.source_api_version",
        "_first.request_base_url",
        "_first.request_params_json",
        "pagination_meta",
        "request_started_at",
        "request_finished_at",
        "ingested_at",
        "records_fetched",
        "status",
        F.when(F.col("_errors") != "", F.col("_errors")).alias("error_message_opt"),
        "retry_count",
        "_first.job_id",
        "_first.operator",
        F.when(F.col("_mixed"), F.lit("pages name more than one release")).alias("notes"),
    )
    content = [c for c in LOAD_META_COLUMNS if c not in ("load_meta_id", "hash_business_key", "hash_row")]
    return out.withColumns(
        {"hash_business_key": hash_fields(*LOAD_BUSINESS_KEY), "hash_row": hash_fields(*content)}
    ).select(*LOAD_META_COLUMNS)


def load_meta_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load metadata table built from the page requests."""
    return load_meta_rows(pages(spark, base_dir))
