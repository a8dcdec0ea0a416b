"""Run a function over Arrow batches, keeping the caller's columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def with_batch_columns(df: DataFrame, added: str,
                       prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
                       drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the columns of the schema text ``added``, computed batch by batch in Python.

    ``prepare`` runs once in every task (to load a model, say) and returns the
    function that turns a batch into the new columns. ``drop`` names input
    columns that the function reads but the result leaves out.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *compute(batch)],
                names=[f.name for f in (*kept, *new.fields)])

    return df.mapInArrow(run, T.StructType([*kept, *new.fields]))
