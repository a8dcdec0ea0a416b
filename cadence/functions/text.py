"""Text predicates and splitters used by the analytical queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mentions(c: Column, word: str) -> Column:
    """Three-valued test that the lower-cased text contains ``word``.

    True or false, and NULL when the text is NULL. Lower-casing is per
    character, so a look-alike letter from another script does not match.
    """
    return F.instr(F.lower(c), word) > 0


def location_states(location: Column) -> Column:
    """State codes of a metro-area location 'City[-City], ST[-ST]'.

    The states are the part after the last ', ', split on '-'. Returns an
    array; NULL for a NULL location.
    """
    states = F.substring_index(location, ", ", -1)
    return F.split(states, "-")
