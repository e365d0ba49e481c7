"""Picking one version of each record: the current one, the earliest, or the best by priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order that makes a fetched record newer than another: fetch time, then load, page and position.
VERSION_ORDER = ("fetched_at", "load_meta_id", "page_no", "item_pos")


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``.

    ``row_number() = 1`` lets Spark insert a partial per-group limit before the shuffle, so only one
    candidate row per key and map task crosses the network, however many versions a key has.
    ``order`` must end in a unique tie-break for the result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def tie_break_columns(df: DataFrame, key: str, order: Sequence[str]) -> list[str]:
    """The columns that decide between rows equal on key and version: all others, in table order."""
    skip = {key, *order}
    return [f.name for f in df.schema.fields if f.name not in skip and not isinstance(f.dataType, T.MapType)]


def newest_first(df: DataFrame, key: str = "activity_id", order: Sequence[str] = VERSION_ORDER) -> list[Column]:
    """Sort order that puts a key's current version first: the version columns descending, then the
    remaining columns descending (NULLs last), so rows equal on the version still rank the same way
    every run."""
    return [F.col(c).desc_nulls_last() for c in [*order, *tie_break_columns(df, key, order)]]


def version_rank(df: DataFrame, key: str = "activity_id", order: Sequence[str] = VERSION_ORDER) -> Column:
    """A struct whose maximum is the current version (for ``max_by``) and minimum the earliest
    (for ``min_by``), with the same tie-break as ``newest_first``."""
    return F.struct(*[F.col(c) for c in [*order, *tie_break_columns(df, key, order)]])


def current_versions(df: DataFrame, key: str = "activity_id", order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Each key's latest version: greatest fetch time, then load id, page and position, then other columns."""
    return first_per_key(df, [key], newest_first(df, key, order))


def current_values(
    df: DataFrame, columns: Sequence[str], key: str = "activity_id", order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Some ``columns`` of each key's latest version, the same one that ``current_versions`` picks from the whole table.

    Only the key, the version and these columns are shuffled. All others matter only where rows equal on the
    version differ in these columns; the few keys with such rows are looked up once more.
    """
    columns = [c for c in dict.fromkeys(columns) if c != key]
    latest = F.rank().over(Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order]))
    narrow = df.select(key, *order, F.struct(*columns).alias("_row")).withColumn("_rank", latest).filter("_rank = 1")
    settled = narrow.groupBy(key).agg(F.min("_row").alias("_row"), F.max("_row").alias("_other"))
    same = F.col("_row").eqNullSafe(F.col("_other"))
    tied = df.join(settled.filter(~same).select(key), key, "left_semi")
    return settled.filter(same).select(key, "_row.*").unionByName(current_versions(tied, key, order).select(key, *columns))


def earliest_versions(df: DataFrame, key: str = "activity_id", order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Each key's earliest version; ties broken the opposite way to ``current_versions``."""
    oldest = [F.col(c).asc_nulls_first() for c in [*order, *tie_break_columns(df, key, order)]]
    return first_per_key(df, [key], oldest)
