"""Helpers for running NumPy and Arrow kernels over full texts in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gangway.llm.rows import with_struct_fields
from gangway.session import BATCH_BYTES_SETTING, DEFAULT_SETTINGS

# Approximate size of a kernel's first input per call, in bytes or list elements. Larger rows are never split.
SLICE_SIZE = 2 << 20

# Takes one Arrow array per input column and returns one array per output column.
Kernel = Callable[..., Sequence[Any]]


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    kernel_factory: Callable[[], Kernel],
) -> DataFrame:
    """Add the ``schema`` columns to ``df``, computed row-wise by a kernel that ``kernel_factory`` creates per task."""
    set_default_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for columns in iter_slices(batch.flatten()):
                yield to_record_batch(kernel(*columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its output.
    kernel_udf = arrow_udf(compute, spark_schema).asNondeterministic()
    return with_struct_fields(
        df,
        kernel_udf(struct(*(column.alias(str(i)) for i, column in enumerate(inputs)))),
        spark_schema.names,
    )


def flat_map_batches(df: DataFrame, schema: str, kernel: Kernel) -> DataFrame:
    """Apply ``kernel`` to the columns of ``df``, producing zero or more rows of ``schema`` per input row."""
    set_default_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_slices(batch.columns):
                yield to_record_batch(kernel(*columns), arrow_schema)

    return df.mapInArrow(compute, schema)


def set_default_batch_size(spark: SparkSession) -> None:
    """Apply the ``build_session`` batch size if none is set. The setting must persist because plans run lazily."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_SETTINGS[BATCH_BYTES_SETTING])


def to_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with exactly the given schema."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. This is several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit contiguous segments of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def iter_slices(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Yield row slices of ``columns`` of about ``SLICE_SIZE`` each, measured on the first column."""
    length_fn = (
        pc.list_value_length
        if pa.types.is_nested(columns[0].type)
        else pc.binary_length
    )
    sizes = length_fn(columns[0]).fill_null(0).to_numpy()
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // SLICE_SIZE).tolist()
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield [column[start:end] for column in columns]
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
