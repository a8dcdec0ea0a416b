"""Map records to staging columns through a list of JSON paths.

The i-th path feeds the i-th staging column. A path that names a top-level key
(``$['userId']`` or ``$.userId``) is resolved as a column of the input, so the
Parquet or JSON reader prunes and pushes down as usual. Any other path (nested
keys, array indexes) is evaluated with ``get_json_object`` over the record
rendered as JSON. A path that finds nothing gives NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOP_LEVEL = re.compile(r"""^\$(?:\[['"]([^'"\]]+)['"]\]|\.([A-Za-z_][A-Za-z0-9_]*))$""")


def top_level_key(path: str) -> str | None:
    """The key a path names when it is a single top-level step, else None."""
    m = _TOP_LEVEL.match(path.strip())
    if not m:
        return None
    return m.group(1) or m.group(2)


def extract_by_paths(df: DataFrame, paths: list[str], names: list[str],
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One column per path, named by ``names`` in the same order, after the ``keep`` columns.

    Keys match input columns whatever their case. Values keep the input's
    types for top-level keys and come back as JSON text otherwise.
    """
    if len(paths) != len(names):
        raise ValueError(f"{len(paths)} paths for {len(names)} columns")
    by_lower = {c.lower(): c for c in df.columns}
    record: Column | None = None
    cols: list[Column] = [F.col(f"`{k}`") for k in keep]
    for path, name in zip(paths, names):
        key = top_level_key(path)
        if key is not None:
            src = by_lower.get(key.lower())
            cols.append((F.col(f"`{src}`") if src else F.lit(None).cast("string")).alias(name))
            continue
        if record is None:
            record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in keep]))
        cols.append(F.get_json_object(record, path).alias(name))
    return df.select(*cols)
