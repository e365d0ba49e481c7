"""Text cleaning: Unicode-aware stripping, whitespace collapsing, title case and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when stripping: the Unicode whitespace set
# (tab to carriage return, file/group/record/unit separators, space, next line, no-break space,
# ogham space, en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space).
WHITESPACE = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Printable ASCII characters, the most common ones, are ruled out before the ranges are tried one by one.
WHITESPACE_RUN = rf"[[^!-~]&&{WHITESPACE}]+"

CHEMBL_ID_PATTERN = r"^CHEMBL[0-9]+\z"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same whitespace set as characters, for trimming without a regular expression.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Spark's one-argument ``trim`` only removes spaces; given a set of characters it removes any of
    them from both ends, which is several times cheaper than a regular expression.
    """
    return F.trim(as_col(c), F.lit(WHITESPACE_CHARS))


def collapse(c: str | Column) -> Column:
    """Turn every whitespace run into one space, then strip."""
    return strip(F.regexp_replace(as_col(c), WHITESPACE_RUN, " "))


def blank_as_null(c: str | Column) -> Column:
    """NULL for the empty text; other values unchanged."""
    c = as_col(c)
    return F.when(c != F.lit(""), c)


def stripped_or_null(c: str | Column) -> Column:
    """Stripped text, NULL when blank."""
    return blank_as_null(strip(c))


def is_blank(c: str | Column) -> Column:
    """True when NULL or only whitespace."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def normalize_id(c: str | Column, pattern: str = CHEMBL_ID_PATTERN) -> Column:
    """Stripped, upper-cased identifier if it matches ``pattern``, else NULL."""
    u = F.upper(strip(c))
    return F.when(u.rlike(pattern), u)


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``initcap`` only starts words after spaces; this also capitalizes after digits, hyphens and
    apostrophes, splitting the text into letter and non-letter runs. Plain letters and spaces, which most
    texts consist of, don't need that.
    """
    pieces = F.regexp_extract_all(as_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    plain = as_col(c).rlike(r"^[A-Za-z ]*\z")
    return F.when(plain, F.initcap(as_col(c))).when(as_col(c).isNotNull(), F.array_join(cased, ""))


def truncate(c: str | Column, length: int) -> Column:
    return F.substring(as_col(c), 1, length)


def flag_text_true(c: str | Column) -> Column:
    """True when the stripped, lower-cased text is ``1`` or ``true``; otherwise false (NULL too)."""
    v = F.lower(strip(c))
    return F.coalesce(v.isin("1", "true"), F.lit(False))


def bao_id(c: str | Column) -> Column:
    """``BAO_nnnnnnn`` from ``BAO_n``, ``BAO:n`` or seven bare digits (stripped, upper-cased)."""
    u = F.upper(strip(c))
    digits = F.regexp_extract(u, r"^(?:BAO[_:])?([0-9]{7})$", 1)
    return F.when(digits != F.lit(""), F.concat(F.lit("BAO_"), digits))


def escape_cell(c: str | Column) -> Column:
    """Escape backslash, pipe and slash with a backslash for pipe-and-slash serialized tables."""
    return F.regexp_replace(as_col(c), r"([\\|/])", r"\\$1")


def escape_pipe(c: str | Column) -> Column:
    """Escape backslash and pipe with a backslash."""
    return F.regexp_replace(as_col(c), r"([\\|])", r"\\$1")


def truthy(c: str | Column) -> Column:
    """A loose boolean: true/1/yes/on/y and any other non-zero number are true; false/0/no/off/n
    are false (stripped, any case); anything else, NULL included, is NULL."""
    v = F.lower(strip(as_col(c).cast("string")))
    num = F.when(v.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), v.try_cast("double"))
    return (
        F.when(v.isin("true", "1", "yes", "on", "y"), F.lit(True))
        .when(v.isin("false", "0", "no", "off", "n"), F.lit(False))
        .when(num.isNotNull(), num != F.lit(0.0))
    )
