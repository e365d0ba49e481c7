"""Continuous versions of the activity jobs over landed files as they arrive.

Each job reads new landed files with a declared schema, processes them in micro-batches with a
checkpoint (so a restart resumes after the last committed batch, without loss or double counting),
and maintains its output table under a folder it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.operators.versions import VERSION_ORDER, current_versions
from assaylake.plans.activity import ROW_KEY, SLICE_COLUMNS, SLICE_INPUTS, clean_slice, rejection_reason
from assaylake.functions.text import normalize_id
from assaylake.session import session_with, work_path
from assaylake.sources.keyed_table import KeyedTable
from assaylake.sources.tables import SCHEMAS, read_table


def landed_stream(spark: SparkSession, base_dir: str, table: str, bytes_per_batch: int | None = None) -> DataFrame:
    """New files of one landed table, as a stream with the declared schema.

    The table is a folder of part files, a single file, or several of either that start with its name.
    All files that have landed by the start make one batch, as each batch rewrites the parts of the output
    table that it changes. ``bytes_per_batch`` parts them into several, so that a restart repeats less.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(f"{base_dir.rstrip('/')}/{table}*.parquet")


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------------------------
# Measurement slice, kept current by upsert


def activity_state(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/state", "activity_id")


def start_activity_slice(spark: SparkSession, base_dir: str, out_dir: str, vocabulary: DataFrame):
    """Start the continuous measurement slice; the output table is keyed by activity id.

    The state table holds every activity's current version, cleaned, including incomplete ones, so
    that a newer incomplete version removes an older complete one from the output.
    """
    state = activity_state(spark, out_dir)
    carry = tuple(c for c in VERSION_ORDER if c != "activity_id")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Versions are settled within the batch on the raw rows first, with the same tie-break as
        # the batch job, then across batches by the state merge.
        cleaned = clean_slice(current_versions(batch), vocabulary, carry=carry)
        state.merge(cleaned, [F.col(c).desc() for c in VERSION_ORDER], f"batch {batch_id}", expected=batch.count())

    # Columns are chosen before the stream is cut into batches: a batch is read with all columns that it has.
    return (
        landed_stream(spark, base_dir, "activity_raw")
        .select(*dict.fromkeys(["activity_id", *VERSION_ORDER, *SLICE_INPUTS]))
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_activity_slice(spark: SparkSession, out_dir: str) -> DataFrame:
    return activity_state(spark, out_dir).read().filter("complete").select(*SLICE_COLUMNS)


def stream_activity_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the measurement slice over the landed activity files as a stream, then return its table."""
    out_dir = work_path(spark, "stream_activity_slice")
    run_to_end(start_activity_slice(spark, base_dir, out_dir, read_table(spark, base_dir, "vocabulary")))
    return read_activity_slice(spark, out_dir)


# ---------------------------------------------------------------------------------------------
# Quarantine of incomplete rows, append-only


def with_rejection(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "reason", rejection_reason(normalize_id("assay_chembl_id"), normalize_id("molecule_chembl_id"))
    )


def start_reject_quarantine(spark: SparkSession, base_dir: str, out_dir: str):
    """Part arriving rows into complete ones, which flow on to curation, and quarantined ones with the reason.

    Both are tables in the same output, ``quarantined=false`` and ``quarantined=true``; the file sink
    commits each batch exactly once, recorded in its checkpoint. Each task keeps a file of both open, as it would
    otherwise sort its whole rows by table first.
    """
    session = session_with(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"})
    judged = with_rejection(landed_stream(session, base_dir, "activity_raw"))
    return (
        judged.withColumn("quarantined", F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .partitionBy("quarantined")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def parted_rows(spark: SparkSession, out_dir: str, quarantined: bool) -> DataFrame:
    """The rows that go on to curation, or the quarantined ones."""
    rows = with_rejection(spark.createDataFrame([], SCHEMAS["activity_raw"])).withColumn("quarantined", F.lit(False))
    return spark.read.schema(rows.schema).parquet(f"{out_dir}/rows").filter(F.col("quarantined") == quarantined).drop("quarantined")


def stream_reject_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine streamed activity rows that lack a valid assay or molecule id."""
    out_dir = work_path(spark, "stream_reject_quarantine")
    run_to_end(start_reject_quarantine(spark, base_dir, out_dir))
    return parted_rows(spark, out_dir, True).select(*ROW_KEY, "reason")
