"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from plumecast.execution import estimate_input_splits, task_count
from plumecast.llm.batches import split_text_batches
from plumecast.llm.corpus import select_texts
from plumecast.llm.tokenizing import ID_TYPE, ids_to_binary, broadcast_encoder

_NUMERIC_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_SEQUENCES_PER_STREAM = 2**32
_SEQUENCES_PER_BATCH = 256
_TEXT_BYTES = 4 * 2**20
_UNAVAILABLE = 2**40


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def best_fill_level(level_counts: np.ndarray, size: int) -> int:
    """Return the fill level where adding a piece minimizes the sum of squared `level_counts`; 0 opens a new window.

    `level_counts[h]` is the number of open windows holding h tokens, excluding empty and full windows. Ties
    go to the highest level.
    """
    max_level = len(level_counts) - 1 - size
    candidate_counts = level_counts[: max_level + 1]
    cost_delta = np.where(candidate_counts > 0, 1 - 2 * candidate_counts, _UNAVAILABLE)
    cost_delta[0] = 0
    cost_delta[:max_level] += 2 * level_counts[size:-1] + 1
    return max_level - int(cost_delta[::-1].argmin())


def fill_windows(
    documents: Iterable[Piece], capacity: int, min_gap: int | None
) -> Iterator[list[Piece]]:
    """Pack documents in input order, yielding each window as soon as it is full."""
    level_counts = np.zeros(capacity + 1, np.int64)
    open_windows: dict[int, list[list[Piece]]] = defaultdict(list)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        level = best_fill_level(level_counts, len(piece.ids))
        window = open_windows[level].pop() if level else []
        level_counts[level] -= level > 0
        # Copy the ids so the source batch can be freed.
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == capacity:
            yield window
        else:
            open_windows[level].append(window)
            level_counts[level] += 1
    remaining = [
        window
        for level in sorted(open_windows, reverse=True)
        for window in open_windows[level]
    ]
    yield from (
        remaining
        if min_gap is None
        else _fill_window_gaps(deque(remaining), capacity, min_gap)
    )


def _fill_window_gaps(
    windows: deque[list[Piece]], capacity: int, min_gap: int
) -> Iterator[list[Piece]]:
    """Fill gaps in the fullest windows with pieces split from the emptiest. `windows` must be sorted fullest first."""
    while windows:
        window = windows.popleft()
        gap = capacity - sum(len(piece.ids) for piece in window)
        while gap >= min_gap and windows:
            head, tail = windows[-1].pop().cut(gap)
            window.append(head)
            gap -= len(head.ids)
            if len(tail.ids):
                windows[-1].append(tail)
            elif not windows[-1]:
                windows.pop()
        yield window


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    documents_per_stream: int = 4096,
    min_gap: int | None = 16,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece with its position.

    Documents are hash-partitioned into streams by id and text, and each stream is packed in id order, so the
    result is independent of the input partitioning and the cluster. Each task processes about one input split's
    worth of streams. A document is split only if it exceeds `capacity`, or to fill gaps of at least `min_gap`
    tokens at the end of a stream. Pass `min_gap=None` to leave gaps unfilled.

    Output columns: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset`, and `ids` as little-endian
    unsigned 32-bit integers. All rows are packed, including duplicates and rows with a null id. A null or empty
    text is encoded as just `end_id`. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or (min_gap is not None and min_gap < 1):
        raise ValueError("capacity and min_gap must be positive")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    num_streams = max(1, math.ceil(documents.count() / documents_per_stream))
    streams_per_task = max(
        1,
        num_streams
        // max(task_count(documents.sparkSession), estimate_input_splits(documents)),
    )
    num_tasks = math.ceil(num_streams / streams_per_task)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        for batch in split_text_batches(batches, _TEXT_BYTES):
            ids, sizes = encoder.get().encode(batch["text"], end_id)
            token_arrays = np.split(ids, np.cumsum(sizes)[:-1])
            for stream, doc_id, tokens in zip(
                batch["stream"].to_pylist(), batch["doc_id"].to_pylist(), token_arrays
            ):
                yield stream, Piece(doc_id, len(tokens), 0, tokens)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream, entries in groupby(tokenize_batches(batches), itemgetter(0)):
            windows = fill_windows(map(itemgetter(1), entries), capacity, min_gap)
            yield from map(
                _to_record_batch,
                batched(
                    enumerate(windows, stream * _SEQUENCES_PER_STREAM),
                    _SEQUENCES_PER_BATCH,
                ),
            )

    return (
        select_texts(documents)
        .withColumn(
            "stream", pmod(xxhash64("doc_id", "text"), lit(num_streams)).cast("int")
        )
        .repartitionById(num_tasks, col("stream") % num_tasks)
        .sortWithinPartitions("stream", "doc_id", "text")
        .mapInArrow(
            pack_partition,
            ", ".join([*(f"`{name}` long" for name in _NUMERIC_COLUMNS), "ids binary"]),
        )
    )


def _to_record_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows, token_arrays = [], []
    for sequence_id, window in sequences:
        offset = 0
        for piece in window:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    len(piece.ids),
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            token_arrays.append(piece.ids)
            offset += len(piece.ids)
    columns = {
        name: pa.array(values, pa.int64())
        for name, values in zip(_NUMERIC_COLUMNS, zip(*rows))
    }
    return pa.record_batch(
        columns
        | {
            "ids": ids_to_binary(
                np.concatenate(token_arrays), columns["length"].to_numpy()
            )
        }
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble pieces into training sequences with columns `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    Each sequence is padded to `capacity` unless its length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = rpad(
        ids, length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
