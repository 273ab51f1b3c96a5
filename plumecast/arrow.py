"""Helpers for applying NumPy functions to array columns inside Spark tasks.

Arrays are passed to functions as NumPy views with nulls as NaN. NaN results are converted back to null.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_ROWS_PER_CALL = 256
_BYTES_PER_CALL = 8 * 2**20
_BYTES_PER_SUM = 128 * 2**20


def to_numpy(column: pa.Array | pa.ChunkedArray) -> Sequence:
    """Convert an Arrow column to NumPy. Each list becomes an array, and each nested list a list of arrays."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = to_numpy(column.flatten())
    end_offsets = column.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
    return [values[start:end] for start, end in pairwise([0, *end_offsets])]


def numpy_to_arrow(rows: Sequence, kind: pa.DataType) -> pa.Array:
    """Build an Arrow column of type `kind` from scalars, or from arrays with one axis per list nesting level."""
    list_types = []
    while pa.types.is_list(kind):
        list_types.append(kind)
        kind = kind.value_type
    if not list_types:
        return pa.array(rows, kind, from_pandas=True)

    shapes = np.zeros((len(rows), len(list_types)), dtype=np.int64)
    for shape, row in zip(shapes, rows):
        shape[: np.ndim(row)] = np.shape(row)
    column = pa.array(
        np.concatenate(rows, axis=None) if len(rows) else [], kind, from_pandas=True
    )
    for axis, list_type in reversed(list(enumerate(list_types))):
        lengths = shapes[:, axis].repeat(shapes[:, :axis].prod(axis=1))
        column = pa.ListArray.from_arrays(
            pa.array(np.pad(lengths.cumsum(), (1, 0)), pa.int32()),
            column,
            type=list_type,
        )
    return column


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays with their shapes and dtypes into one binary value, for data read only by downstream tasks."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(packed)) as arrays:
        return list(arrays.values())


def map_batches(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    *,
    reads: Sequence[str],
    returns: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` in batches and return the `keep` columns plus the output columns declared in `returns`.

    `func` receives the `reads` columns for up to a few hundred rows and must return one tuple per row.
    """
    result_schema = StructType.fromDDL(returns)
    schema = StructType([df.schema[name] for name in keep] + result_schema.fields)
    types = [to_arrow_type(field.dataType) for field in result_schema]
    names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_call = min(
                _ROWS_PER_CALL,
                1 + batch.num_rows * _BYTES_PER_CALL // max(batch.nbytes, 1),
            )
            for start in range(0, batch.num_rows, rows_per_call):
                rows = batch.slice(start, rows_per_call)
                for results in _chunk_results(
                    func(*(to_numpy(rows[name]) for name in reads))
                ):
                    columns = [
                        numpy_to_arrow(values, dtype)
                        for values, dtype in zip(zip(*results), types, strict=True)
                    ]
                    yield pa.record_batch(
                        [rows[name][: len(results)] for name in keep] + columns,
                        names=names,
                    )
                    rows = rows.slice(len(results))
                if rows.num_rows:
                    raise ValueError(
                        f"the function gave no result for {rows.num_rows} rows"
                    )

    return df.select(*dict.fromkeys([*keep, *reads])).mapInArrow(
        process_partition, schema
    )


def _chunk_results(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield results in chunks of a few megabytes, since they can be much larger than their input rows."""
    chunk, chunk_bytes = [], 0
    for result in results:
        chunk.append(result)
        chunk_bytes += sum(getattr(value, "nbytes", 0) for value in result)
        if chunk_bytes >= _BYTES_PER_CALL:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    *,
    reads: Sequence[str],
    returns: str,
    keep: Sequence[str],
) -> DataFrame:
    """Like `map_batches`, but call `func` once per row. A row typically holds an entire series."""
    return map_batches(
        df,
        lambda *columns: map(func, *columns),
        reads=reads,
        returns=returns,
        keep=keep,
    )


def sum_partitions(
    df: DataFrame, partition_func: Callable[[Iterator[list]], np.ndarray], size: int
) -> np.ndarray:
    """Sum a vector of length `size` across the partitions of a materialized DataFrame.

    `partition_func` computes the partial sum of one partition, passed as batches of columns. Partial sums
    are combined by tree aggregation, so no process holds more than about 128 MB of them, and in partition
    order, so the total does not depend on task completion order.
    """
    fan_in = max(4, _BYTES_PER_SUM // (8 * max(size, 1)))
    schema = "part long, share binary"

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = partition_func(
            [to_numpy(column) for column in batch.columns] for batch in batches
        )
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "share": [partial.astype(float).tobytes()],
            }
        )

    def sum_partials(partials: pa.Table) -> np.ndarray:
        return sum(
            (
                np.frombuffer(value.as_buffer())
                for value in partials.sort_by("part")["share"]
            ),
            np.zeros(size),
        )

    def merge_partials(key: tuple, partials: pa.Table) -> pa.Table:
        return pa.table(
            {"part": [key[0].as_py()], "share": [sum_partials(partials).tobytes()]}
        )

    partials_df = df.mapInArrow(aggregate_partition, schema)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > fan_in:
        partials_df = partials_df.groupBy(floor(col("part") / fan_in)).applyInArrow(
            merge_partials, schema
        )
        num_partials = math.ceil(num_partials / fan_in)
    return sum_partials(partials_df.toArrow())
