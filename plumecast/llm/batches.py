"""Worker-side helpers for Arrow batches: chunking, word splitting and model caching."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

TEXT_BATCH_BYTES = 2 * 2**20
_ROW_BYTES = 64


class WorkerCache:
    """Cache an object that is built once per Python worker from a broadcast source and reused across tasks."""

    def __init__(self, spark: SparkSession, source: Any, factory: Callable[[Any], Any]):
        self._slot = spark.sparkContext.broadcast({"source": source})
        self._build = factory

    def get(self) -> Any:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split entries into contiguous slices whose total weight, excluding the last entry, is below `limit`."""
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `target_bytes` of `text` to bound the size of derived arrays."""
    for batch in batches:
        for row_slice in slices_by_weight(
            byte_sizes(batch["text"]) + _ROW_BYTES, target_bytes
        ):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = TEXT_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to chunks of texts, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = slices_by_weight(byte_sizes(texts) + _ROW_BYTES, target_bytes)
        return pa.concat_arrays(
            [func(texts[row_slice].fill_null("")) for row_slice in slices]
        )

    return arrow_udf(apply, return_type)


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)
    return np.frombuffer(data or b"", np.uint8)[
        offsets[texts.offset] : offsets[texts.offset + len(texts)]
    ]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.arange(len(sizes)).repeat(sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(sizes), np.result_type(values.dtype, np.int64))
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def find_indices(keys: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each key in the much larger `values` array, or -1 if absent. Keys must be distinct."""
    key_indices = pc.index_in(values, keys.cast(values.type)).fill_null(-1).to_numpy()
    match_positions = np.flatnonzero(key_indices >= 0)
    indices = np.full(len(keys), -1)
    indices[key_indices[match_positions]] = match_positions
    return indices
