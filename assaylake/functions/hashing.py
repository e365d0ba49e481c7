"""Deterministic hashes and name-based UUIDs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assaylake.functions.text import as_col, strip

# Unit separator placed between hashed fields.
FIELD_SEPARATOR = "\u001f"


def sha256_text(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text of a value."""
    return F.sha2(as_col(c).cast("string"), 256)


def canonical_field(c: str | Column) -> Column:
    """A field as hashed: text stripped and lower-cased, NULL as empty text."""
    return F.coalesce(F.lower(strip(as_col(c).cast("string"))), F.lit(""))


def hash_fields(*cols: str | Column) -> Column:
    """SHA-256 of the canonical fields joined by U+001F.

    Each field is coalesced to ``''`` first: ``concat_ws`` skips NULLs, which would shift fields.
    """
    return F.sha2(F.concat_ws(FIELD_SEPARATOR, *[canonical_field(c) for c in cols]), 256)


def _exact_texts(c: Column, kind: T.DataType) -> list[Column]:
    """Texts that are equal for two values of one type only if these are equal in SQL."""
    if isinstance(kind, T.StructType):
        return [c.isNull().cast("string"), *[t for f in kind.fields for t in _exact_texts(c.getField(f.name), f.dataType)]]
    if isinstance(kind, T.TimestampType):
        return [F.unix_micros(c).cast("string")]
    if isinstance(kind, T.DoubleType | T.FloatType):
        return [F.when(c == 0, "0.0").otherwise(c.cast("string"))]  # also -0.0
    if isinstance(kind, T.ArrayType | T.MapType):
        raise TypeError(f"no exact text for {kind.simpleString()}")
    return [c.cast("string")]


def exact_digest(df: DataFrame) -> Column:
    """SHA-256 (binary) of a row as it is, unlike ``hash_fields``: rows share it only if all columns are equal.

    Each value is preceded by its length, so that neighbours can't run into each other; NULL is ``-``.
    """
    texts = [t for f in df.schema.fields for t in _exact_texts(F.col(f.name), f.dataType)]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def uuid_namespace(name: str, version: str) -> str:
    """Namespace UUID for one pipeline name and version, as 32 hex digits."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"assaylake:{name}:{version}").hex


def uuid5(namespace_hex: str, name: Column) -> Column:
    """RFC 4122 version-5 UUID of ``name`` (text) in the namespace, computed by Spark.

    SHA-1 of namespace bytes followed by the UTF-8 name; the version nibble is set to 5 and the
    variant bits to 10.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(name.cast("string"), "UTF-8")))
    variant = F.lower(
        F.conv(
            (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8).cast("string"),
            10,
            16,
        )
    )
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
