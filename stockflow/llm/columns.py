"""Adding columns computed from a text column, whole rows passing through."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Bytes of text that a kernel works on at once; longer texts come alone.
SLICE_BYTES = 1 << 20


def add_from_text(df: DataFrame, column: str, make: Callable, fields: list[T.StructField]) -> DataFrame:
    """Add ``fields`` to ``df``, computed from the string column ``column``.

    ``make()`` runs once per task and returns a function from a string array
    (nulls replaced by empty texts) to one Arrow array per field. A column of
    ``df`` that has the name of a new field is replaced.
    """
    names = {f.name for f in fields}
    kept = df.select(*[c for c in df.columns if c not in names])
    place = kept.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if batch.num_rows:
                new = compute(batch.column(place).fill_null(""))
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *[f.name for f in fields]])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *fields]))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into slices of about ``limit`` bytes.

    Yields the first row's place, the UTF-8 bytes of the slice and the row
    offsets in them (one more than there are rows). No text is ever cut.
    """
    wide = pa.types.is_large_string(texts.type)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def long_array(values: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.int64))
