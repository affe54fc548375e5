"""Row-wise Python transformations for work that cannot be vectorised, such as parsing and alignment."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_BYTES = 1 << 21
_MAX_BATCH_ROWS = 256


def map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``. Keys not in ``schema`` are dropped, and missing fields are null.

    Rows are transferred as Arrow batches, and only a few megabytes are held as Python objects at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_output_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows_per_slice = 1 + len(batch) * _MAX_BATCH_BYTES // (1 + batch.nbytes)
            for start in range(0, len(batch), rows_per_slice):
                for row in batch.slice(start, rows_per_slice).to_pylist():
                    yield from func(row)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in iter_output_rows(batches):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, (bytes, str))
            )
            if buffer_size >= _MAX_BATCH_BYTES or len(buffer) >= _MAX_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
