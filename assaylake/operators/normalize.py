"""Whole-table normalization of identifier, measurement, relation, unit and flag columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import non_negative_number
from assaylake.functions.text import as_col, normalize_id, strip

# Relation symbols that are kept; anything else becomes NULL.
ALLOWED_RELATIONS = ("=", "<", ">", "~")
# Unicode relation symbols and their ASCII spellings.
RELATION_SYMBOLS = {"≤": "<=", "≥": ">=", "≠": "~"}

# Unit spellings (compared ignoring case, as whole values) and their canonical labels.
UNIT_SYNONYMS = {
    "nanomolar": "nM",
    "nmol": "nM",
    "nm": "nM",
    "µm": "μM",
    "um": "μM",
    "micromolar": "μM",
    "microm": "μM",
    "umol": "μM",
    "millimolar": "mM",
    "millim": "mM",
    "mmol": "mM",
    "percent": "%",
    "pct": "%",
    "ratios": "ratio",
}


def relation(c: str | Column, allowed: Iterable[str] = ALLOWED_RELATIONS) -> Column:
    """Stripped relation with Unicode symbols spelled in ASCII; NULL unless in ``allowed``."""
    r = strip(c)
    for symbol, ascii_form in RELATION_SYMBOLS.items():
        r = F.replace(r, F.lit(symbol), F.lit(ascii_form))
    return F.when(r.isin(*allowed), r)


def unit_label(c: str | Column, synonyms: Mapping[str, str] = UNIT_SYNONYMS) -> Column:
    """Canonical unit label for a whole-value synonym (ignoring case); other values stay stripped."""
    s = strip(c)
    mapping = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.lower(s)), s)


def with_columns_applied(df: DataFrame, columns: Iterable[str], fn) -> DataFrame:
    """Replace each named column by ``fn(column)``."""
    return df.withColumns({c: fn(F.col(c)) for c in columns})


def normalize_identifiers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return with_columns_applied(df, columns, normalize_id)


def parse_measurements(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return with_columns_applied(df, columns, non_negative_number)


def normalize_relations(df: DataFrame, columns: Iterable[str], allowed: Iterable[str] = ALLOWED_RELATIONS) -> DataFrame:
    allowed = tuple(allowed)
    return with_columns_applied(df, columns, lambda c: relation(c, allowed))


def normalize_units(df: DataFrame, columns: Iterable[str], synonyms: Mapping[str, str] = UNIT_SYNONYMS) -> DataFrame:
    return with_columns_applied(df, columns, lambda c: unit_label(c, synonyms))


def zero_one_flag(c: str | Column) -> Column:
    """The value when it is 0 or 1, else NULL."""
    c = as_col(c)
    return F.when(c.isin(0, 1), c)


def restrict_to_ids(df: DataFrame, column: str, ids: DataFrame, id_column: str = "id") -> DataFrame:
    """Strip ``column`` and keep it only where it equals (case-sensitively) one of ``ids``.

    ``ids`` is made distinct so the join never adds rows.
    """
    allowed = ids.select(F.col(id_column).alias("_allowed_id")).distinct()
    stripped = df.withColumn(column, strip(column))
    joined = stripped.join(allowed, F.col(column) == F.col("_allowed_id"), "left")
    return joined.withColumn(column, F.when(F.col("_allowed_id").isNotNull(), F.col(column))).drop("_allowed_id")
