"""Continuous load lineage: page requests roll up to one row per load as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.text import strip
from assaylake.plans.lineage import lineage_table
from assaylake.session import work_path
from assaylake.streaming.activity import landed_stream, run_to_end

LINEAGE_COLUMNS = (
    "load_meta_id",
    "pages",
    "records_fetched",
    "retry_count",
    "status",
    "request_started_at",
    "request_finished_at",
    "ingested_at",
)


def running_rollup(page_stream: DataFrame) -> DataFrame:
    """Per load, running counts, sums, extreme times and status flags, kept in the state store."""
    status = F.lower(strip("status"))
    return page_stream.groupBy("load_meta_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("records_returned").cast("bigint")).alias("records_fetched"),
        F.sum(F.col("retry_count").cast("bigint")).alias("retry_count"),
        F.max((status == "error").cast("int")).alias("_any_error"),
        F.max(F.coalesce(status != "success", F.lit(True)).cast("int")).alias("_any_other"),
        F.min("started_at").alias("request_started_at"),
        F.max("finished_at").alias("request_finished_at"),
        F.max("ingested_at").alias("ingested_at"),
    )


def with_status(rollup: DataFrame) -> DataFrame:
    status = F.when(F.col("_any_error") == 1, "error").when(F.col("_any_other") == 1, "warning").otherwise("success")
    return rollup.withColumn("status", status).select(*LINEAGE_COLUMNS)


def start_load_lineage(spark: SparkSession, base_dir: str, out_dir: str):
    """Start the lineage stream; each batch carries the loads it changed, which replace their rows,
    so pages arriving late for an earlier load update that load's row."""
    table = lineage_table(spark, f"{out_dir}/lineage")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(with_status(batch), source=f"batch {batch_id}")

    return (
        running_rollup(landed_stream(spark, base_dir, "load_page"))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_load_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain per-load lineage rows from streamed page requests, then return the table."""
    out_dir = work_path(spark, "stream_load_lineage")
    run_to_end(start_load_lineage(spark, base_dir, out_dir))
    return lineage_table(spark, f"{out_dir}/lineage").read()
