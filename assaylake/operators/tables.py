"""General table steps: landed page envelopes to records, alias columns, rule-based string cleaning,
canonical join keys, lookups reduced to one row (or one list) per key, and stable sorts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assaylake.functions.numbers import WHOLE_NUMBER
from assaylake.functions.text import as_col, collapse, strip, title_case
from assaylake.operators.versions import first_per_key

# Array fields that may hold a page's records when the entity's own key is absent, in order.
FALLBACK_ITEM_KEYS = ("data", "items", "results")


def scan_pages(
    pages: DataFrame, items_key: str, record_schema: T.StructType | str, text: str = "page", position: str = "item_pos"
) -> DataFrame:
    """Records of landed JSON page envelopes, one row per record, in page order.

    ``pages`` holds one envelope per row in column ``text`` plus any lineage columns (load id, page
    number), which every record keeps. Records are read from the array under ``items_key``, else
    the first of ``data``, ``items``, ``results`` that is present; elements that are not objects
    are skipped. ``position`` names the column holding the record's place in its page's array. Only
    the fields of ``record_schema`` are kept.
    """
    schema = T._parse_datatype_string(record_schema) if isinstance(record_schema, str) else record_schema
    keys = (items_key, *FALLBACK_ITEM_KEYS)
    arrays = F.from_json(F.col(text), "map<string,string>")
    raw_items = F.coalesce(*[F.try_element_at(arrays, F.lit(k)) for k in keys])
    # A text may hold what looks like an object; the parsed values tell which elements are objects.
    texts, values = (F.from_json(raw_items, f"array<{t}>") for t in ("string", "variant"))
    elements = F.zip_with(texts, values, lambda t, v: F.when(F.schema_of_variant(v).startswith("OBJECT"), t))
    lineage = [c for c in pages.columns if c != text]
    exploded = pages.select(*lineage, F.posexplode(elements).alias("_pos", "_record"))
    objects = exploded.filter(F.col("_record").isNotNull())
    return objects.select(
        *lineage, F.col("_pos").cast("int").alias(position), F.from_json("_record", schema).alias("_r")
    ).select(*lineage, position, "_r.*")


def harmonize_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Fill each canonical column that is absent from the first alias column present, and drop the
    aliases. Aliases match exactly, then ignoring case. A canonical column that is present is kept
    as it is (its aliases are still dropped)."""
    out = df
    for canonical, names in aliases.items():
        lower = {c.lower(): c for c in out.columns}
        found = [n for n in names if n in out.columns] or [lower[n.lower()] for n in names if n.lower() in lower]
        if canonical not in out.columns and found:
            out = out.withColumn(canonical, F.col(found[0]))
        out = out.drop(*[f for f in found if f != canonical])
    return out


@dataclass(frozen=True)
class StringRule:
    """How one text column is cleaned, step by step in this order."""

    strip: bool = True
    collapse: bool = False
    upper: bool = False
    lower: bool = False
    title: bool = False
    max_length: int | None = None
    empty_to_null: bool = True


def apply_rule(c: str | Column, rule: StringRule) -> Column:
    v = as_col(c)
    if rule.strip:
        v = strip(v)
    if rule.collapse:
        v = collapse(v)
    if rule.upper:
        v = F.upper(v)
    if rule.lower:
        v = F.lower(v)
    if rule.title:
        v = title_case(v)
    if rule.max_length is not None:
        v = F.substring(v, 1, rule.max_length)
    if rule.empty_to_null:
        v = F.when(v != F.lit(""), v)
    return v


def normalize_strings(
    df: DataFrame, columns: Sequence[str], default: StringRule = StringRule(), overrides: Mapping[str, StringRule] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Clean text columns by a default rule with per-column overrides.

    Returns the cleaned table and one row of statistics per column: values changed and values
    turned into NULL, computed in one aggregate over the input.
    """
    overrides = overrides or {}
    present = [c for c in columns if c in df.columns]
    cleaned = {c: apply_rule(c, overrides.get(c, default)) for c in present}
    stats = df.agg(
        *[
            F.count_if(~F.col(c).eqNullSafe(cleaned[c])).alias(f"{c}__changed")
            for c in present
        ],
        *[F.count_if(F.col(c).isNotNull() & cleaned[c].isNull()).alias(f"{c}__nulled") for c in present],
    )
    long = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__changed").alias("changed"), F.col(f"{c}__nulled").alias("nulled"))
                    for c in present
                ]
            )
        ).alias("s")
    ).select("s.*")
    return df.withColumns(cleaned), long


def canonical_key(c: str | Column) -> Column:
    """A join key that makes ``100``, ``100.0``, ``1e2`` and ``' 100 '`` equal: numbers as plain decimal text
    without needless zeros, other text stripped; blank, NaN and infinities are missing.

    Numbers without an exponent keep all their digits, others as many as a decimal of 38 digits holds.
    """
    s = strip(as_col(c).cast("string"))
    size = F.abs(s.try_cast("double"))
    # As many places as the number's size leaves room for.
    wide = [F.when(size < 10.0 ** (37 - places), s.try_cast(f"decimal(38,{places})").cast("string")) for places in (36, 24, 12, 0)]
    plain = F.when(s.rlike("[eE]"), F.coalesce(*wide)).otherwise(s)
    whole = F.regexp_replace(F.regexp_extract(plain, r"^[+-]?([0-9]*)", 1), "^0+", "")
    fraction = F.regexp_replace(F.regexp_extract(plain, r"\.([0-9]*)$", 1), "0+$", "")
    digits = F.concat(F.when(whole == "", "0").otherwise(whole), F.when(fraction == "", "").otherwise(F.concat(F.lit("."), fraction)))
    number = F.when(F.startswith(s, F.lit("-")) & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    return (
        F.when(s.rlike(WHOLE_NUMBER), number)
        .when(s.rlike(r"(?i)^[+-]?(nan|inf|infinity)$"), F.lit(None))
        .when(s != F.lit(""), s)
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    fields: Sequence[str],
    priority: Sequence[Column] | None = None,
    as_list: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Left join of ``fields`` from ``right`` by canonical keys, keeping every left row once.

    ``right`` is first reduced to one row per key (the first by ``priority``, which should end in a
    unique column) or, with ``as_list``, to one array of field structs per key sorted by field
    values. NULL keys never match.
    """
    keyed = right.withColumn("_lk", canonical_key(right_key)).filter(F.col("_lk").isNotNull())
    if as_list:
        reduced = keyed.groupBy("_lk").agg(
            F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias(as_list)
        )
        out_fields = [as_list]
    else:
        order = list(priority) if priority else [F.col(f).asc_nulls_last() for f in fields]
        reduced = first_per_key(keyed, ["_lk"], order).select("_lk", *[F.col(f).alias(f"{prefix}{f}") for f in fields])
        out_fields = [f"{prefix}{f}" for f in fields]
    joined = left.withColumn("_lk", canonical_key(left_key)).join(reduced, "_lk", "left")
    return joined.drop("_lk").select(*left.columns, *out_fields)


@dataclass(frozen=True)
class SortKey:
    column: str
    ascending: bool = True
    nulls_last: bool = True


def stable_sort(df: DataFrame, keys: Sequence[SortKey | str], unique: str | None = None) -> DataFrame:
    """Sort by several keys, each with its own direction and NULL placement; ties keep a fixed order
    through ``unique``, a column that tells rows apart. A missing key is an error."""
    missing = [k if isinstance(k, str) else k.column for k in keys if (k if isinstance(k, str) else k.column) not in df.columns]
    if missing:
        raise KeyError(f"sort keys not in the table: {missing}")
    order = []
    for k in keys:
        k = SortKey(k) if isinstance(k, str) else k
        c = F.col(k.column)
        if k.ascending:
            order.append(c.asc_nulls_last() if k.nulls_last else c.asc_nulls_first())
        else:
            order.append(c.desc_nulls_last() if k.nulls_last else c.desc_nulls_first())
    if unique is not None:
        order.append(F.col(unique).asc())
    return df.orderBy(*order)
