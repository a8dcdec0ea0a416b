"""Load-time cleansing expressions.

Each function maps a Column to a Column and stays inside Spark's generated
code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """NULL for an empty string or one made only of white space; other values unchanged.

    Values are never trimmed: ' a ' stays ' a '.
    """
    return F.when(~c.rlike(r"^\s*$"), c)


def truncate_utf8(c: Column, width: int) -> Column:
    """Cut a string to its longest prefix of whole UTF-8 characters within ``width`` bytes.

    A cut can land inside a multi-byte character (at most three continuation
    bytes), so the first valid prefix among width, width-1, width-2 and
    width-3 bytes is taken. Strings that already fit are returned as they are.
    """
    raw = F.encode(c, "UTF-8")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, width - k).cast("string"))
        for k in range(4)
        if width - k >= 0
    ]
    return F.when(F.octet_length(c) <= width, c).otherwise(F.coalesce(*candidates))


def over_width(c: Column, width: int) -> Column:
    """True when the UTF-8 encoding of ``c`` is longer than ``width`` bytes."""
    return F.octet_length(c) > width


def round_half_away(c: Column, precision: int = 18, scale: int = 0) -> Column:
    """Round a number half away from zero to ``decimal(precision, scale)``.

    2.5 becomes 3 and -2.5 becomes -3; NULL stays NULL. ``round`` on a double
    uses HALF_UP over the exact binary value, which is half away from zero.
    """
    return F.round(c.cast("double"), scale).cast(f"decimal({precision},{scale})")


def int_text(c: Column) -> Column:
    """Integer held as decimal text; '' (and blanks) give NULL, other text must parse."""
    return blank_to_null(c.cast("string")).cast("int")
