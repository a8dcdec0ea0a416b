"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space and U+0009 to U+000D.
ASCII_SPACE = " \t\n\x0b\f\r"

# Stands for a missing document id: below every id a table holds.
NO_ID = -(1 << 63)


def named(name: str) -> Column:
    """The column ``name``, whatever characters the name has."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused(df: DataFrame, *names: str) -> list[str]:
    """Working names close to ``names`` that clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


def id_or_none(name: str) -> Column:
    """The document id as a long; rows without one share the id ``NO_ID``."""
    return F.coalesce(named(name).cast("long"), F.lit(NO_ID))


def text_or_empty(name: str) -> Column:
    return F.coalesce(named(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
