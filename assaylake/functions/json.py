"""JSON text: typed property items, canonical key-sorted JSON and request parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import as_col, strip

# Text fields of one measurement property item, in item order.
ITEM_TEXT_FIELDS = ("type", "relation", "units", "value", "text_value")
ITEM_TYPE = (
    "struct<type:string,relation:string,units:string,value:string,text_value:string,"
    "result_flag:boolean>"
)
_ITEM_TEXT_TYPE = (
    "struct<type:string,relation:string,units:string,value:string,text_value:string,"
    "result_flag:string>"
)
# Reader options under which only double quotes delimit strings.
STRICT = {"allowSingleQuotes": "false"}


def is_valid_json(c: str | Column) -> Column:
    """Whether the text is exactly one JSON value, give or take white space around it.

    Spark's reader stops after the first value. Put in an array before a closing mark, a value with
    anything after it no longer parses or no longer stands right before the mark.
    """
    framed = F.from_json(F.concat(F.lit("["), strip(c), F.lit(',"end"]')), "array<string>", STRICT)
    return F.coalesce(F.slice(framed, 2, 2) == F.array(F.lit("end")), F.lit(False))


def is_json_object(c: str | Column) -> Column:
    return F.coalesce(F.startswith(strip(c), F.lit("{")) & is_valid_json(c), F.lit(False))


def is_json_array(c: str | Column) -> Column:
    return F.coalesce(F.startswith(strip(c), F.lit("[")) & is_valid_json(c), F.lit(False))


def _result_flag(c: Column) -> Column:
    v = F.lower(c)
    return F.when(v.isin("1", "true"), F.lit(True)).when(v.isin("0", "false"), F.lit(False))


def _item_of_object(o: Column) -> Column:
    fields = [o[f].alias(f) for f in ITEM_TEXT_FIELDS]
    return F.when(o.isNotNull(), F.struct(*fields, _result_flag(o["result_flag"]).alias("result_flag")))


def _item_of_text(t: Column) -> Column:
    absent = [F.lit(None).cast("string").alias(f) for f in ITEM_TEXT_FIELDS[:-1]]
    return F.struct(*absent, t.alias("text_value"), F.lit(None).cast("boolean").alias("result_flag"))


def property_items(c: str | Column) -> Column:
    """Typed measurement property items of a JSON property text.

    A JSON array gives its elements in order and a lone object one item; a string element or
    non-JSON text gives an item with only ``text_value``; NULL elements are dropped; blank, NULL and
    ``[]`` give an empty array. ``result_flag`` is true for 1/true, false for 0/false, else NULL.
    """
    t = as_col(c)
    s = strip(t)
    # Objects alone are the usual case and are read in one go; any other element makes this NULL.
    objects = F.transform(F.from_json(s, f"array<{_ITEM_TEXT_TYPE}>", STRICT), _item_of_object)
    # Among mixed elements, a string may hold what looks like an object: only the parsed value tells.
    listed = F.when(F.startswith(s, F.lit("[")), s).otherwise(F.concat(F.lit("["), s, F.lit("]")))
    texts = F.from_json(listed, "array<string>", STRICT)
    are_objects = F.coalesce(
        F.transform(F.from_json(listed, "array<variant>", STRICT), lambda v: F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))),
        F.transform(texts, is_json_object),
    )
    mixed = F.zip_with(
        texts,
        are_objects,
        lambda e, is_object: F.when(is_object, _item_of_object(F.from_json(e, _ITEM_TEXT_TYPE, STRICT))).when(e.isNotNull(), _item_of_text(e)),
    )
    items = F.when(is_valid_json(s), F.coalesce(objects, mixed)).when(s != F.lit(""), F.array(_item_of_text(t)))
    return F.coalesce(F.array_compact(items), F.array()).cast(f"array<{ITEM_TYPE}>")


def item_identity(item: Column) -> Column:
    """The fields that decide whether two property items repeat each other (all but the flag)."""
    return F.struct(*[item[f].alias(f) for f in ITEM_TEXT_FIELDS])


def dedupe_items(items: Column, keys: Column | None = None) -> Column:
    """Keep the first of items equal on every field but ``result_flag``, in order.

    ``array_position`` compares structs with NULL equal to NULL, so an item is kept exactly when its
    identity first occurs at its own position. ``keys`` may hold the identities of the items.
    """
    keys = F.transform(items, item_identity) if keys is None else keys
    return F.filter(items, lambda _, i: F.array_position(keys, F.get(keys, i)) == i + 1)


def with_distinct_items(df: DataFrame, properties: str, name: str) -> DataFrame:
    """Add ``name``: the deduplicated items of the JSON property text in the column ``properties``.

    Items and identities are columns of their own on the way: within one expression, the text would be
    parsed again for every item.
    """
    items, keys = f"{name}_parsed", f"{name}_keys"
    parsed = df.withColumn(items, property_items(properties))
    keyed = parsed.withColumn(keys, F.transform(items, item_identity))
    return keyed.withColumn(name, dedupe_items(F.col(items), F.col(keys))).drop(items, keys)


def canonical_json_object(c: str | Column) -> Column:
    """Compact JSON of a JSON object with keys ascending at every level; NULL for anything else.

    Spark's variant type stores object keys sorted, so rendering a parsed variant yields the
    canonical form; null members are kept. An object that repeats a key has no canonical form: NULL.
    """
    s = strip(c)
    return F.when(is_json_object(s), F.to_json(F.try_parse_json(s)))


def canonical_params(c: str | Column) -> Column:
    """A JSON object's members as a compact key-sorted JSON object of strings, else NULL.

    Every value becomes a JSON string, so ``25`` and ``"25"`` give the same text. Of a repeated key
    the last value counts.
    """
    s = strip(c)
    members = F.from_json(s, "map<string,string>", STRICT)
    later_first = F.reverse(F.map_keys(members))
    last_of_key = F.filter(
        F.map_entries(members), lambda e, i: F.array_position(later_first, e["key"]) == F.size(later_first) - i
    )
    return F.when(is_json_object(s), F.to_json(F.map_from_entries(F.array_sort(last_of_key))))
