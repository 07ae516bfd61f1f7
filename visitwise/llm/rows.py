"""Python generators over the rows of a partition, passed in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 2000


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def map_rows(df: DataFrame, generator: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``generator`` makes of each partition's rows, read and returned as tuples in order; memory is bounded by a batch."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in generator(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            held.append(row)
            if len(held) == ROWS_PER_BATCH:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, schema)
