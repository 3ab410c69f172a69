"""Utilities for running NumPy code over Arrow batches of text, in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.columns import with_struct_fields

SLICE_BYTES = 1 << 20
# Fixed per-row overhead, which caps the row count of a slice even when all texts are empty.
_ROW_BYTES = 256


def iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices of ``columns``, each about ``slice_bytes`` of the first column."""
    first_column = columns[0]
    if pa.types.is_list(first_column.type):
        row_sizes = pc.list_value_length(first_column).to_numpy() * np.int64(
            first_column.type.value_type.byte_width
        )
    else:
        row_sizes = pc.binary_length(first_column).to_numpy()
    starts = find_run_starts(np.cumsum(row_sizes + _ROW_BYTES) // slice_bytes)
    for start, stop in zip(starts, [*starts[1:], len(first_column)]):
        yield [column[start:stop] for column in columns]


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``inputs``.

    Only the input columns are serialized to Python. The first input must not be null.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def compute_slice(columns: list[pa.Array]) -> pa.Array:
        results = [
            pa.array(values, f.type) for values, f in zip(compute(*columns), fields)
        ]
        return pa.StructArray.from_arrays(results, fields=fields)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_slice(chunk) for chunk in iter_slices(columns, slice_bytes)]
        )

    return with_struct_fields(
        df, F.arrow_udf(compute_batch, output_schema)(*inputs), output_schema.names
    )


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker reuses its copy and caches across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes of ``texts``, and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array, without copying the data."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
