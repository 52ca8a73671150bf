"""Text tests and clean-up.

Blank means NULL, the empty string or only white space. White space is Unicode white space: the ASCII
controls tab, line feed, vertical tab, form feed, carriage return, the separators 0x1C-0x1F, NEL (0x85) and
every Unicode space or line/paragraph separator (category Z, which includes the no-break space); the same set
Python's ``str.isspace`` accepts. Patterns are written so that Java regular expressions (Spark) and RE2 read them
the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The same white space as individual code points: tab..carriage return, 0x1C-0x1F, space, NEL, no-break space,
# ogham space mark, en quad..hair space, line and paragraph separators, narrow no-break, medium math, ideographic.
WHITESPACE_CODEPOINTS = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
                         *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)
DIGITS_PATTERN = r"\A[0-9]+\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
PLAIN_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' and white-space-only text; never NULL itself."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def is_not_blank(c: Column | str) -> Column:
    """Negation of :func:`is_blank`; never NULL."""
    return ~is_blank(c)


def blank_to_null(c: Column | str) -> Column:
    """Blank text becomes NULL; every other value is kept exactly (not trimmed)."""
    c = _col(c)
    return F.when(strip_ws(c) != F.lit(""), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike plain ``trim`` which removes spaces only).

    Uses ``trim`` with the white-space character set: code-generated, no regular expression per value.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Trim white space and turn blank into NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def digits_to_int(c: Column | str, type_name: str = "int") -> Column:
    """Integer value of text made of ASCII digits only; anything else, or an overflow, is NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast(type_name))


def col_named(name: str) -> Column:
    """Column by its literal name, even when the name holds dots, hyphens or spaces (backtick-quoted)."""
    return F.col("`" + name.replace("`", "``") + "`")
