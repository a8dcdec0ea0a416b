"""Conform raw columns to a declared staging schema.

A schema is a list of ``Field(name, kind)``. Kinds:

* ``text``: string; ``width`` bytes (None for unbounded)
* ``int``, ``bigint``, ``double``: numbers; text input is parsed, blanks give NULL
* ``decimal``: ``decimal(18, scale)``, rounded half away from zero
* ``millis_ntz``: epoch milliseconds to UTC wall-clock ``timestamp_ntz``

Text handling is chosen per load:

* ``blanks_as_null``: '' and white-space-only values become NULL
* ``overflow``: what a value wider than its column does: ``"truncate"`` cuts it to
  whole UTF-8 characters within the width, ``"fail"`` makes the load fail
  (see ``width_violations``), ``"keep"`` leaves it as it is.

Everything is one ``select`` of built-in expressions, so it fuses with the scan
into a single generated-code stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.calendar import millis_to_wallclock
from cadence.functions.cleansing import blank_to_null, over_width, round_half_away, truncate_utf8


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    width: int | None = None
    scale: int = 0

    @property
    def spark_type(self) -> str:
        return {
            "text": "string",
            "int": "int",
            "bigint": "bigint",
            "double": "double",
            "decimal": f"decimal(18,{self.scale})",
            "millis_ntz": "timestamp_ntz",
        }[self.kind]


def _numeric_input(c: Column, dtype: T.DataType) -> Column:
    """Numbers pass through; text is parsed after blanks become NULL."""
    if isinstance(dtype, T.StringType):
        return blank_to_null(c)
    return c


def conform_column(c: Column, dtype: T.DataType, field: Field, *, blanks_as_null: bool,
                   overflow: str) -> Column:
    kind = field.kind
    if kind == "text":
        out = c.cast("string")
        if blanks_as_null:
            out = blank_to_null(out)
        if field.width is not None and overflow == "truncate":
            out = truncate_utf8(out, field.width)
        return out
    src = _numeric_input(c, dtype)
    if kind in ("int", "bigint"):
        if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
            src = round_half_away(src, 38, 0)
        return src.cast(kind)
    if kind == "double":
        return src.cast("double")
    if kind == "decimal":
        return round_half_away(src, 18, field.scale)
    if kind == "millis_ntz":
        return millis_to_wallclock(src.cast("long"))
    raise ValueError(f"unknown kind {kind!r} for {field.name}")


def conform(df: DataFrame, fields: list[Field], *, blanks_as_null: bool = False,
            overflow: str = "keep", keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``fields`` from ``df`` (matched by name, any case) with their declared types.

    ``keep`` names columns passed through unchanged ahead of the fields.
    """
    if overflow not in ("truncate", "fail", "keep"):
        raise ValueError(f"overflow must be truncate, fail or keep, not {overflow!r}")
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    names = {c.lower(): c for c in df.columns if c not in keep}
    if blanks_as_null:
        # Blank text becomes NULL in its own projection, so the truncation below
        # refers to the cleaned column instead of repeating the blank test.
        text = {names[f.name.lower()] for f in fields
                if f.kind == "text" and f.name.lower() in names}
        df = df.select(*[blank_to_null(F.col(f"`{c}`").cast("string")).alias(c) if c in text
                         else F.col(f"`{c}`") for c in df.columns])
    cols = [F.col(f"`{k}`") for k in keep]
    for field in fields:
        key = field.name.lower()
        if key not in names:
            cols.append(F.lit(None).cast(field.spark_type).alias(field.name))
            continue
        c = conform_column(F.col(f"`{names[key]}`"), types[key], field,
                           blanks_as_null=False, overflow=overflow)
        cols.append(c.cast(field.spark_type).alias(field.name))
    return df.select(*cols)


def width_violations(df: DataFrame, fields: list[Field], table: str) -> DataFrame:
    """Per text column with a width: how many values are wider than it, in one pass.

    Returns (table_name, column_name, over_width_rows, max_bytes), one row per
    bounded text column, including those with no violation.
    """
    bounded = [f for f in fields if f.kind == "text" and f.width is not None]
    if not bounded:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, over_width_rows bigint, max_bytes int")
    aggs = []
    for f in bounded:
        aggs.append(F.count_if(over_width(F.col(f"`{f.name}`"), f.width)).alias(f"o_{f.name}"))
        aggs.append(F.max(F.octet_length(F.col(f"`{f.name}`"))).alias(f"m_{f.name}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', o_{f.name}, m_{f.name}" for f in bounded)
    return wide.selectExpr(
        f"stack({len(bounded)}, {stack}) as (column_name, over_width_rows, max_bytes)"
    ).select(F.lit(table).alias("table_name"), "column_name", "over_width_rows", "max_bytes")


def ddl(fields: list[Field]) -> str:
    """The fields as a Spark DDL schema string."""
    return ", ".join(f"`{f.name}` {f.spark_type}" for f in fields)
