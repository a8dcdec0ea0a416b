"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def session_second_key(session_id: Column, start_time: Column) -> Column:
    """Lower-case hex MD5 of the session id followed directly by 'yyyy-MM-dd HH:mm:ss'.

    NULL when either part is NULL (``concat`` propagates NULL, unlike
    ``concat_ws``). Session 583 at 2018-11-11 02:33:56 gives
    '77d31340d5470e86d34f32f422716bfd'.
    """
    text = F.concat(session_id.cast("string"), F.date_format(start_time, "yyyy-MM-dd HH:mm:ss"))
    return F.md5(text)


def sparse_id(offset: Column | int = 0) -> Column:
    """Unique, non-negative 64-bit id per row, dense within a partition only.

    Each partition numbers its rows inside its own range; no single task sees all
    rows. A task that runs again may number its rows in another order, so add ids that
    are stored in the task that writes them (``TableStore.overwrite`` does with ``number``).
    ``offset`` shifts every id, e.g. to continue above a stored maximum.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return F.monotonically_increasing_id() + off.cast("long")
