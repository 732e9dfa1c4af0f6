"""Run a Python function over every text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A task works on so many bytes of text at a time, so that long texts don't add up in memory.
PIECE_BYTES = 8 << 20


def scan_texts(
    docs: DataFrame,
    function: Callable[[], Callable[[list, list[bytes]], dict[str, object]]],
    schema: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply a function to lists of keys and UTF-8 texts; it returns the columns of ``schema``.

    ``function`` is called once in each task and returns the function proper,
    so that a task can load a model first. A null text arrives as an empty
    one. Only the two named columns are read.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = None
        for batch in batches:
            apply = apply or function()
            start, held = 0, 0
            sizes = pa.compute.binary_length(batch.column(1)).to_pylist()
            for i, size in enumerate(sizes, 1):
                held += size
                if held >= PIECE_BYTES or i == len(sizes):
                    part = batch.slice(start, i - start)
                    columns = apply(part.column(0).to_pylist(), part.column(1).to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[f.name], f.type) for f in fields], schema=fields
                    )
                    start, held = i, 0

    columns = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return columns.mapInArrow(run, schema)
