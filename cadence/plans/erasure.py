"""Erase listeners from the stored lake tables.

Only months that hold an erased listener are rewritten, so the cost follows the data that
is erased. What stays of those months is first written in full to a folder beside the
tables and replaces them from there. A run that breaks off in between leaves that folder,
and the next run puts it in place before it does anything else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.sinks import TableStore
from cadence.plans import lake

KEPT = "_erasure"
PARTS = {"users": (lake.USERS_SCHEMA, ()), "songplays": (lake.SONGPLAYS_SCHEMA, lake.SONGPLAYS_PARTITIONS)}
MONTH = "year int, month int"


def cancelled_listeners(logs: DataFrame) -> DataFrame:
    """Ids of listeners who cancelled their account, as one column ``user_id``."""
    return logs.where((F.col("auth") == "Cancelled") & (F.col("userId") != "")).select(
        F.col("userId").alias("user_id")).distinct()


def _replace(store: TableStore, table: str) -> None:
    """Replace the listed months by what stays of them, then forget the list and the copy.

    Months that keep no row end up empty. Doing this again changes nothing, so a run that was cut
    off here is finished by repeating it.
    """
    schema, layout = PARTS[table]
    kept, pending = store.read(f"{KEPT}/{table}", schema), f"{KEPT}/{table}_months"
    if layout:
        store.replace_slices(table, kept, layout)
        filled = kept.select(*layout).distinct()
        # At most one row per month of the service's history.
        for month in store.read(pending, MONTH).join(filled, list(layout), "left_anti").collect():
            folder = "/".join(f"{c}={month[c]}" for c in layout)
            store.overwrite(f"{table}/{folder}", kept.drop(*layout).limit(0))
    else:
        store.overwrite(table, kept)
    store.create_empty(pending, MONTH)
    store.create_empty(f"{KEPT}/{table}", schema)


def erase_listeners(store: TableStore, listeners: DataFrame) -> DataFrame:
    """Remove every users and songplays row of the ``user_id`` values in ``listeners``; returns the plays left.

    Rows without an id stay. Months without such rows keep their files, replaced files are
    removed, and a repeated run changes nothing. Nothing else may write to the tables meanwhile,
    nor between a run that broke off and its repetition.
    """
    listeners = listeners.select("user_id").distinct()
    for table, (schema, layout) in PARTS.items():
        pending = f"{KEPT}/{table}_months"
        if not store.read(pending, MONTH).isEmpty():
            _replace(store, table)
        stored = store.read(table, schema)
        held = stored.join(listeners, "user_id", "left_semi")
        # An unpartitioned table counts as one month without a date.
        months = held.select(*(F.col(c) if layout else F.lit(None).cast("int").alias(c) for c in ("year", "month"))
                             ).distinct().collect()
        if not months:
            continue
        if layout:
            stored = stored.where(reduce(lambda a, b: a | b, [
                F.col("year").eqNullSafe(m.year) & F.col("month").eqNullSafe(m.month) for m in months]))
        store.overwrite(f"{KEPT}/{table}", stored.join(listeners, "user_id", "left_anti").select(stored.columns))
        store.overwrite(pending, stored.sparkSession.createDataFrame(months, MONTH).coalesce(1))
        _replace(store, table)
    return store.read("songplays", lake.SONGPLAYS_SCHEMA)
