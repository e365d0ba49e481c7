"""Every state of each activity with the time in which it held, so that earlier results can be reproduced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.operators.versions import VERSION_ORDER, first_per_key, newest_first
from assaylake.plans.activity import activities
from assaylake.session import work_path


def states(rows: DataFrame, key: str = "activity_id") -> DataFrame:
    """The states of each record: all its columns, ``state`` (from 1), ``valid_from`` and ``valid_to``.

    Of rows fetched at the same time, the current one by ``newest_first`` counts. A fetch begins a new state
    unless it brought what the fetch before brought; where and when it was landed doesn't matter. The last
    state has no ``valid_to``. Spans of a record have neither gaps nor overlaps.
    """
    content = F.struct(*[c for c in rows.columns if c != key and c not in VERSION_ORDER])
    # All steps need a record's rows together: they are brought there once, by key.
    fetched = first_per_key(rows.repartition(key), [key, "fetched_at"], newest_first(rows, key))
    in_time = Window.partitionBy(key).orderBy("fetched_at")
    new = F.lag("fetched_at").over(in_time).isNull() | ~F.lag(content).over(in_time).eqNullSafe(content)
    begun = fetched.withColumn("_new", new).filter("_new").drop("_new")
    return begun.withColumns(
        {
            "state": F.row_number().over(in_time).cast("bigint"),
            "valid_from": F.col("fetched_at"),
            "valid_to": F.lead("fetched_at").over(in_time),
        }
    )


def as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The records as they were at ``time``, one row per key that had landed by then."""
    at = F.lit(time).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("state", "valid_from", "valid_to")


def activity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The states of all activities, written as a table with all their columns; the main ones are returned."""
    path = work_path(spark, "activity_history")
    history = states(activities(spark, base_dir))
    history.write.parquet(path)
    written = spark.read.schema(history.schema).parquet(path)
    return written.select("activity_id", "state", "valid_from", "valid_to", "load_meta_id", "standard_value", "standard_units")
