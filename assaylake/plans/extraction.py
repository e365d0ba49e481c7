"""Landing and extracting activities: current versions, id lists, cache reuse, load-by-load upserts,
row numbering, business hashes, lineage ids, provenance and snapshot comparison."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.hashing import hash_fields, uuid5, uuid_namespace
from assaylake.functions.text import is_blank, strip, stripped_or_null
from assaylake.operators.indexing import dense_index
from assaylake.operators.versions import VERSION_ORDER, current_values, current_versions, newest_first, version_rank
from assaylake.plans.activity import activities
from assaylake.session import work_path
from assaylake.sources.keyed_table import KeyedTable, Written, write_counted
from assaylake.sources.tables import read_table

log = logging.getLogger(__name__)

KEY = "activity_id"
VOLATILE_COLUMNS = ("load_meta_id", "page_no", "item_pos", "fetched_at")
ROW_SUBTYPE = "activity"
PIPELINE_NAME = "activity"
PIPELINE_VERSION = "1.7.0"


# ---------------------------------------------------------------------------------------------
# Current versions


def current_with_versions(df: DataFrame, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """Selected columns of each key's current version, and the number of distinct loads that hold the key."""
    versions = df.groupBy(key).agg(F.count_distinct("load_meta_id").alias("versions"))
    return current_values(df, columns, key).join(versions, key).select(*columns, "versions")


def land_activity_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current version per activity, read with the declared schema, with its version count.

    They are also written as a table keyed by activity id, in hash buckets that later loads can update.
    """
    cols = [KEY, "load_meta_id", "page_no", "item_pos", "fetched_at", "standard_value", "data_validity_comment"]
    landed = KeyedTable(spark, work_path(spark, "landed_activities"), KEY)
    acts = activities(spark, base_dir)
    landed.merge(current_with_versions(acts, cols), expected=acts.count())
    return landed.read().select(*cols, "versions")


# ---------------------------------------------------------------------------------------------
# Id lists


def parse_id_entries(entries: DataFrame, column: str = "id") -> DataFrame:
    """Each entry with ``activity_id``: its integer value after stripping, or NULL if unparsable.

    Digits with an optional all-zero fraction (``'12.0'``) are integers; anything else is not.
    """
    s = strip(column)
    parsed = F.when(s.rlike(r"^[0-9]+(\.0+)?$"), F.regexp_extract(s, r"^([0-9]+)", 1).try_cast("bigint"))
    return entries.withColumn("activity_id", parsed)


def requested_ids(entries: DataFrame, column: str = "id") -> DataFrame:
    """Distinct parsed ids of an id list."""
    return parse_id_entries(entries, column).filter(F.col("activity_id").isNotNull()).select("activity_id").distinct()


def write_id_list(entries: DataFrame, path: str, column: str = "id") -> Written:
    """Write the distinct ids of an id list and count them, and its ``unparsable`` entries, on the way."""
    grouped = parse_id_entries(entries, column).groupBy(KEY).agg(F.count(F.lit(1)).alias("entries"))
    parsed = F.col(KEY).isNotNull()
    counts = {"ids": F.count_if(parsed), "unparsable": F.coalesce(F.sum(F.when(~parsed, F.col("entries"))), F.lit(0))}
    written = write_counted(grouped, path, counts)
    log.info("id list: %(ids)d ids, %(unparsable)d unparsable entries", written.counts)
    return Written(written.rows.filter(parsed).select(KEY), written.counts)


def extract_by_ids(acts: DataFrame, ids: DataFrame) -> DataFrame:
    """Current versions of the requested ids, with a placeholder row for every id not found.

    Only rows of requested ids reach the version shuffle (semi-join first).
    """
    fields = ("assay_chembl_id", "standard_value", "activity_comment")
    wanted = acts.select(*dict.fromkeys([KEY, *VERSION_ORDER, *fields])).join(ids, KEY, "left_semi")
    current = current_versions(wanted).select(KEY, *fields)
    joined = ids.join(current.withColumn("_found", F.lit(True)), KEY, "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        KEY,
        found.alias("found"),
        "assay_chembl_id",
        "standard_value",
        F.when(found, F.col("activity_comment")).otherwise(F.lit("Fallback: not found")).alias("activity_comment"),
    )


def write_extraction(extracted: DataFrame, path: str) -> Written:
    """Write an extraction in one pass: found activities, placeholders for the others, and how many of each.

    The placeholders are the table ``found=false`` in the folder, apart from the activities in ``found=true``.
    """
    written = write_counted(extracted, path, {"found": F.count_if("found"), "missing": F.count_if(~F.col("found"))}, split_by="found")
    log.info("extraction: %(found)d activities found, %(missing)d missing", written.counts)
    return written


def first_n_ids(acts: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest distinct ids."""
    return acts.select(KEY).distinct().orderBy(KEY).limit(n)


def first_n_activities_of(acts: DataFrame, n: int = 1000) -> DataFrame:
    ids = first_n_ids(acts, n)
    narrow = acts.select(KEY, *VERSION_ORDER, "standard_value")
    current = current_versions(narrow.join(ids, KEY, "left_semi"))
    return current.select(KEY, "standard_value")


def first_n_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limit a run to the 1000 smallest activity ids, with their current standard value."""
    return first_n_activities_of(activities(spark, base_dir), 1000)


def sample_ids(acts: DataFrame, n: int, seed: str) -> DataFrame:
    """A repeatable sample of exactly ``n`` distinct ids (all if fewer), without replacement.

    Ids are ranked by a hash of the seed and the id, so the choice depends on neither partitioning
    nor input order; ``sample_order`` is the id's rank within the sample by id.
    """
    chosen = acts.select(KEY).distinct().orderBy(F.xxhash64(F.lit(seed), F.col(KEY)), F.col(KEY)).limit(n)
    return dense_index(chosen, KEY, name="sample_order").select(KEY, (F.col("sample_order") + 1).cast("int").alias("sample_order"))


def sample_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable sample of 500 activities, seeded by the pipeline name and version."""
    return sample_ids(activities(spark, base_dir), 500, f"{PIPELINE_NAME}:{PIPELINE_VERSION}")


# ---------------------------------------------------------------------------------------------
# Cache reuse


def page_releases(pages: DataFrame) -> DataFrame:
    return pages.select("load_meta_id", "page_no", stripped_or_null("source_release").alias("release"))


def cache_hits(acts: DataFrame, pages: DataFrame, release: str, as_of: dt.datetime, ttl_seconds: int) -> DataFrame:
    """Per distinct id: whether some stored row of the wanted release is younger than the TTL.

    The time window is applied before the join, and only the page keys of the wanted release take
    part in it.
    """
    as_of_lit = F.lit(as_of).cast("timestamp")
    young = acts.filter(
        (F.col("fetched_at") <= as_of_lit) & (F.col("fetched_at") >= as_of_lit - F.make_interval(secs=F.lit(ttl_seconds)))
    )
    wanted_pages = page_releases(pages).filter(F.col("release") == release).select("load_meta_id", "page_no").distinct()
    usable = young.join(wanted_pages, ["load_meta_id", "page_no"], "left_semi")
    hits = usable.groupBy(KEY).agg(F.max("fetched_at").alias("cached_fetched_at"))
    ids = acts.select(KEY).distinct()
    return ids.join(hits, KEY, "left").select(
        KEY, F.col("cached_fetched_at").isNotNull().alias("cache_hit"), "cached_fetched_at"
    )


CACHE_RELEASE = "r35"
CACHE_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
CACHE_TTL_SECONDS = 86400


def write_incremental_extract(hits: DataFrame, path: str, loaded: KeyedTable | None = None) -> Written:
    """Write which activities stored rows can serve, and the ids still to load, in one pass.

    The ids to load are the table ``cache_hit=false`` in the folder: the id list of the next load. Ids that
    an interrupted run already put into ``loaded`` count as served, so a restart goes on with the rest.
    """
    if loaded is not None and loaded.version():
        done = loaded.read().groupBy(KEY).agg(F.max("fetched_at").alias("_loaded_at"))
        newest = F.greatest("cached_fetched_at", "_loaded_at")
        hits = hits.join(done, KEY, "left").select(KEY, newest.isNotNull().alias("cache_hit"), newest.alias("cached_fetched_at"))
    written = write_counted(hits, path, {"cached": F.count_if("cache_hit"), "to_load": F.count_if(~F.col("cache_hit"))}, split_by="cache_hit")
    log.info("incremental extract: %(cached)d activities cached, %(to_load)d to load", written.counts)
    return written


def stored_activity_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """``cache_hits`` of the landed activities for release r35 and the day before the cut-off."""
    pages = read_table(spark, base_dir, "load_page")
    return cache_hits(activities(spark, base_dir), pages, CACHE_RELEASE, CACHE_AS_OF, CACHE_TTL_SECONDS)


def incremental_activity_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which activities can be served from stored rows of release r35 fetched within a day of the
    cut-off, and which must be loaded again; the latter are also written as the next id list."""
    return write_incremental_extract(stored_activity_hits(spark, base_dir), work_path(spark, "incremental_extract")).rows


def extraction_summary(ids: DataFrame, acts: DataFrame, hits: DataFrame) -> DataFrame:
    """Requested, found, fallback and cached counts and the success rate (found / requested)."""
    present = acts.select(KEY).distinct().withColumn("_found", F.lit(True))
    cached = hits.filter("cache_hit").select(KEY).withColumn("_cached", F.lit(True))
    joined = ids.join(present, KEY, "left").join(cached, KEY, "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(found).alias("found"),
        F.count_if(~found).alias("fallback"),
        F.count_if(found & F.coalesce(F.col("_cached"), F.lit(False))).alias("cached"),
    ).withColumn("success_rate", F.try_divide(F.col("found"), F.col("requested")).cast("double"))


# ---------------------------------------------------------------------------------------------
# Load-by-load upserts into a keyed table


def upsert_loads(incoming: DataFrame, table: KeyedTable) -> int:
    """Merge the loads of ``incoming`` that ``table`` doesn't hold yet; returns the buckets rewritten.

    A stored row is replaced when the incoming one's (fetched_at, load_meta_id, page_no, item_pos) is greater
    or equal. As the newest version wins in any order, all new loads are merged at once.
    """
    return table.merge(incoming, newest_first(incoming, table.key), F.col("load_meta_id"), expected=incoming.count())


def upsert_activity_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every load of the landed activities into a keyed table and return the table."""
    columns = ["load_meta_id", "fetched_at", "standard_value", "standard_units"]
    table = KeyedTable(spark, work_path(spark, "upsert_activity_versions"), KEY)
    upsert_loads(activities(spark, base_dir), table)
    return table.read().select(KEY, *columns)


# ---------------------------------------------------------------------------------------------
# Row numbering, business hashes and lineage ids


def distinct_ids(acts: DataFrame) -> DataFrame:
    return acts.select(KEY).distinct()


def row_index(ids: DataFrame, subtype: str = ROW_SUBTYPE) -> DataFrame:
    """Dense 0-based index in id order and a constant row subtype."""
    return dense_index(ids, KEY).withColumn("row_subtype", F.lit(subtype))


def activity_row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_index(distinct_ids(activities(spark, base_dir))).select(KEY, "row_subtype", "row_index")


def business_hash(df: DataFrame, key_columns: Sequence[str] = (KEY, "row_subtype", "row_index")) -> DataFrame:
    return df.withColumn("hash_business_key", hash_fields(*key_columns))


def activity_business_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    indexed = row_index(distinct_ids(activities(spark, base_dir)))
    return business_hash(indexed).select(KEY, "row_index", "hash_business_key")


def row_hash(df: DataFrame, exclude: Sequence[str] = ("load_meta_id", "hash_row", "hash_business_key")) -> Column:
    """Hash of a row's content: every top-level column except lineage and the hashes themselves."""
    return hash_fields(*[c for c in df.columns if c not in exclude])


def fill_lineage_ids(
    df: DataFrame,
    run_id: str,
    order: Sequence[str],
    name: str = PIPELINE_NAME,
    version: str = PIPELINE_VERSION,
    lineage: str = "load_meta_id",
    hash_col: str = "hash_row",
) -> DataFrame:
    """Give rows with a blank lineage id a version-5 UUID of ``run_id:position:hash_row``.

    ``position`` is the row's 0-based rank among the blank rows by ``order`` (which must be unique);
    the namespace comes from the pipeline name and version. Adds ``synthetic_lineage``.
    """
    blank = is_blank(lineage)
    named = df.filter(~blank).withColumn("synthetic_lineage", F.lit(False))
    blanks = dense_index(df.filter(blank), order, name="_position")
    ns = uuid_namespace(name, version)
    filled = blanks.withColumn(
        lineage,
        uuid5(ns, F.concat_ws(":", F.lit(run_id), F.col("_position").cast("string"), F.col(hash_col))),
    ).withColumn("synthetic_lineage", F.lit(True)).drop("_position")
    return named.unionByName(filled)


def synthetic_lineage_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lineage ids for every landed activity row, minting deterministic ones where they are blank."""
    acts = activities(spark, base_dir)
    hashed = acts.withColumn("hash_row", row_hash(acts.drop("assay", "molecule")))
    filled = fill_lineage_ids(hashed, run_id=f"{PIPELINE_NAME}-run", order=["hash_row", "activity_id", "page_no", "item_pos"])
    return filled.select(KEY, "page_no", "item_pos", "hash_row", "load_meta_id", "synthetic_lineage")


# ---------------------------------------------------------------------------------------------
# Provenance


def provenance(current: DataFrame, pages: DataFrame) -> DataFrame:
    """Source system, release and API version of each row's page request (NULL when none)."""
    page_info = pages.select(
        "load_meta_id",
        "page_no",
        F.replace(F.lower(strip("source_system")), F.lit("-"), F.lit("_")).alias("source"),
        stripped_or_null("source_release").alias("release"),
        F.col("source_api_version").alias("api_version"),
    )
    return current.join(page_info, ["load_meta_id", "page_no"], "left")


def stamp_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    current = current_versions(activities(spark, base_dir).select(KEY, *VERSION_ORDER)).select(KEY, "load_meta_id", "page_no")
    stamped = provenance(current, read_table(spark, base_dir, "load_page"))
    return stamped.select(KEY, "source", "release", "api_version")


# ---------------------------------------------------------------------------------------------
# Comparing two snapshots


def _differing(left: str, right: str, compare: Sequence[str]) -> Column:
    """Sorted names of the columns in which two structs differ; NULL equals NULL."""
    return F.array_compact(
        F.array(*[F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in sorted(compare)])
    )


def compare_tables(a: DataFrame, b: DataFrame, key: str = KEY, volatile: Sequence[str] = VOLATILE_COLUMNS, ranges: int = 4096) -> DataFrame:
    """Keys that two tables with one row per key don't share, or whose rows differ.

    Returns ``key``, ``change`` ('added' if only ``b`` has the key, 'removed' if only ``a`` has it, else
    'changed') and ``changed_columns``, sorted, for rows that both have. ``volatile`` columns are ignored.

    First each table gives one digest per range of key hashes; only rows of the ranges whose digests differ
    are shuffled and compared. Choose more ``ranges`` for larger tables with few differences.
    """
    compare = [c for c in a.columns if c != key and c not in volatile]
    part = F.pmod(F.xxhash64(key), F.lit(ranges)).cast("int")

    def digests(df: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(key, *compare).cast("decimal(38,0)")
        return df.groupBy(part.alias("_range")).agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias(name))

    joined = digests(a, "_a").join(digests(b, "_b"), "_range", "full")
    differ = F.broadcast(joined.filter(~F.col("_a").eqNullSafe(F.col("_b"))).select("_range"))  # at most ``ranges`` numbers

    def suspects(df: DataFrame, name: str) -> DataFrame:
        rows = df.withColumn("_range", part).join(differ, "_range", "left_semi")
        return rows.select(key, F.struct(*compare).alias(name))

    both = suspects(a, "a").join(suspects(b, "b"), key, "full")
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").otherwise("changed")
    columns = F.when(change == "changed", _differing("a", "b", compare))
    found = both.select(key, change.alias("change"), columns.alias("changed_columns"))
    return found.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def diff_snapshots(acts: DataFrame, volatile: Sequence[str] = VOLATILE_COLUMNS) -> DataFrame:
    """Per id, the columns in which its earliest and its current version differ.

    Ids are counted first, and only rows of those landed more than once are shuffled with all columns.
    """
    compare = [c for c in acts.columns if c != KEY and c not in volatile]
    repeated = acts.groupBy(KEY).count().filter("count > 1").select(KEY)
    versions = acts.join(repeated, KEY, "left_semi")
    payload = F.struct(*compare)
    both = versions.groupBy(KEY).agg(
        F.min_by(payload, version_rank(versions)).alias("a"), F.max_by(payload, version_rank(versions)).alias("b")
    )
    return both.select(KEY, _differing("a", "b", compare).alias("changed_columns")).filter(F.size("changed_columns") > 0)


def diff_activity_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that changed between each activity's first and latest landed version."""
    return diff_snapshots(activities(spark, base_dir))
