"""Runs a Python function over Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_ROWS = 512


def map_slices(
    df: DataFrame,
    make: Callable[[], Callable[[dict[str, pa.Array]], dict[str, object]]],
    schema: str | StructType,
    rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply a function to ``df`` a few hundred rows at a time, inside the tasks.

    ``make`` is called once per task and returns the function; it takes the
    slice's columns as Arrow arrays and returns the output columns by name.
    Neither input nor output of more than ``rows`` rows is held in Python at
    once besides Spark's own batch, so very long texts stay within memory.
    """
    out = _parse_datatype_string(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(out)
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                columns = apply(dict(zip(part.schema.names, part.columns, strict=True)))
                arrays = [
                    v if isinstance(v, pa.Array) else pa.array(v, type=f.type)
                    for f, v in ((f, columns[f.name]) for f in arrow)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, out)
