"""Reading numbers out of dirty text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.functions.text import WHITESPACE, as_col, strip

# A number: optional sign, digits with an optional fraction, optional exponent.
NUMBER = r"[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"
# Text that is entirely one number, also allowing a bare fraction such as ``.5``.
WHOLE_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def first_number(c: str | Column) -> Column:
    """The first number in the text once commas and whitespace are removed, as a double.

    ``'10-20'`` gives 10, ``'1,234.5'`` gives 1234.5, ``'1e-05'`` gives 0.00001; text without
    digits (``'NaN'``, ``'inf'``, ``''``) gives NULL.
    """
    compact = F.regexp_replace(as_col(c), rf"(?:,|{WHITESPACE})+", "")
    found = F.regexp_extract(compact, NUMBER, 0)
    return F.when(found != F.lit(""), found.try_cast("double"))


def non_negative_number(c: str | Column) -> Column:
    """``first_number``, NULL when negative."""
    v = first_number(c)
    return F.when(v >= F.lit(0.0), v)


def number_value(c: str | Column) -> Column:
    """The stripped text as a double when it is entirely one number, else NULL.

    Guards against Spark reading ``'1d'`` or ``'NaN'`` as doubles.
    """
    s = strip(c)
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("double"))


def integer_value(c: str | Column) -> Column:
    """The text read as a whole number (``'9606.0'`` is 9606); non-integral or unparsable is NULL."""
    s = strip(as_col(c).cast("string"))
    # Digits without a real fraction are read exactly; a double would round long ones.
    plain = F.regexp_extract(s, r"^([+-]?[0-9]+)(?:\.0*)?$", 1)
    d = number_value(s)
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(2.0**53))
    return F.when(plain != F.lit(""), plain.try_cast("bigint")).when(whole, d.try_cast("bigint"))


def at_least(c: Column, low: int) -> Column:
    return F.when(c >= F.lit(low), c)


def within(c: Column, low: int, high: int) -> Column:
    return F.when(c.between(low, high), c)


def nan_as_null(c: str | Column) -> Column:
    c = as_col(c)
    return F.when(~F.isnan(c), c)
