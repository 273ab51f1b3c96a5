"""Detect duplicate texts by range-partitioning on text prefixes and building a radix trie per range.

A row's partition key concatenates a text prefix, the text's SHA-256 and a salt. Range boundaries are the shortest
prefixes that distinguish adjacent keys in a sample, so they adapt to the corpus: short where texts are sparse and
longer where they are dense, extending into the digest when many texts share the whole prefix, and into the salt when
copies of a single text exceed one range. Sampling only balances the partitions; it does not affect the result.
"""

import math
import os
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    least,
    lit,
    lpad,
    octet_length,
    pmod,
    rand,
    rpad,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from plumecast.execution import materialize, task_count
from plumecast.llm.corpus import text_or_empty
from plumecast.llm.radix_trie import RadixTrie

_HEAD_BYTES, _SALT_BYTES = 128, 8
# Per-row memory overhead in a trie, excluding the text.
_ROW_BYTES = 512
_MAX_RANGES = 2**15
_MAX_SAMPLE = 2**18
_SAMPLE_PER_RANGE = 64
_RANGE_ASSIGNMENT_TYPE = pa.struct({"range": pa.int32(), "split_text": pa.int32()})


def flag_duplicates(
    documents: DataFrame, payload: Column, trie_bytes: int = 32 * 2**20
) -> DataFrame:
    """Return each row's `doc_id`, `payload` (as `facts`) and `is_repeat`: whether a smaller id has the same text.

    Texts are shuffled once and compared in full in tries of about `trie_bytes`, treating null as empty. If a hot
    text is split across tries, its minimum id is aggregated afterwards. Rows with a null id are never flagged and
    never cause others to be, and rows that share an id are not duplicates of each other.
    """
    rows = documents.select(
        col("doc_id").cast("long"), text_or_empty(), payload.alias("facts")
    )
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 1
    target_ranges = min(
        max(task_count(rows.sparkSession), math.ceil(total_bytes / trie_bytes)),
        _MAX_RANGES,
    )
    is_sampled = rand(0) < row_bytes / total_bytes * min(
        target_ranges * _SAMPLE_PER_RANGE, _MAX_SAMPLE
    )
    bounds = prefix_bounds(
        rows.drop("facts").filter(is_sampled).select(_key()).toArrow()[0].to_pylist(),
        target_ranges,
    )
    num_ranges = len(bounds) + 1
    broadcast_bounds = rows.sparkSession.sparkContext.broadcast(bounds)

    def assign_ranges(keys: pa.Array) -> pa.Array:
        return pa.array(
            [_assign_range(key, broadcast_bounds.value) for key in keys.to_pylist()],
            _RANGE_ASSIGNMENT_TYPE,
        )

    # When the range count is capped at _MAX_RANGES, each range is processed in multiple tries.
    trie_id = pmod(
        xxhash64("text"), lit(math.ceil(total_bytes / target_ranges / trie_bytes))
    )
    assigned = rows.withColumn(
        "place", arrow_udf(assign_ranges, "range int, split_text int")(_key())
    )
    assigned = assigned.select(
        "doc_id",
        "facts",
        "place.split_text",
        "text",
        "place.range",
        trie_id.alias("trie"),
    )
    schema = StructType(assigned.schema.fields[:3]).add("first_id", LongType())
    with_first_ids = materialize(
        assigned.repartitionById(num_ranges, "range")
        .groupBy("range", "trie")
        .applyInArrow(_append_first_ids, schema)
    )

    # Small enough to broadcast: at most one row per range boundary.
    global_min_ids = (
        with_first_ids.filter("split_text IS NOT NULL")
        .groupBy("split_text")
        .agg(F.min("first_id").alias("agreed_id"))
    )
    is_duplicate = coalesce(
        col("doc_id") > least("first_id", "agreed_id"), lit(False)
    ).alias("is_repeat")
    return with_first_ids.join(broadcast(global_min_ids), "split_text", "left").select(
        "doc_id", "facts", is_duplicate
    )


def prefix_bounds(sample: list[bytes], num_ranges: int) -> list[bytes]:
    """Return the shortest prefixes that split fixed-length keys into roughly equal ranges."""
    keys = sorted(sample)
    split_indices = {len(keys) * i // num_ranges for i in range(num_ranges)} - {0}
    return sorted(
        {
            keys[i][: len(os.path.commonprefix(keys[i - 1 : i + 1])) + 1]
            for i in split_indices
        }
    )


def _key() -> Column:
    text = col("text").cast("binary")
    salt = unhex(
        lpad(F.hex(xxhash64("doc_id", spark_partition_id())), 2 * _SALT_BYTES, "0")
    )
    return concat(rpad(text, _HEAD_BYTES, lit(b"\0")), unhex(sha2(text, 256)), salt)


def _assign_range(key: bytes, bounds: list[bytes]) -> tuple[int, int | None]:
    """Return the key's range and, if salting can split its text across ranges, the first of them as the text's id."""
    unsalted_key = key[:-_SALT_BYTES]
    first = bisect_right(bounds, unsalted_key)
    last = bisect_right(bounds, unsalted_key + b"\xff" * _SALT_BYTES)
    return bisect_right(bounds, key, first, last), first if first < last else None


def _append_first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, buffered = RadixTrie(), []
    for batch in batches:
        for text, doc_id in zip(
            batch["text"].cast(pa.large_binary()).to_pylist(),
            batch["doc_id"].to_pylist(),
        ):
            trie.insert(text, doc_id)
        # `take` copies the rows, so the buffer they share with the texts can be freed.
        buffered.append(
            batch.select(["doc_id", "facts", "split_text"]).take(
                pa.arange(0, len(batch))
            )
        )

    first_ids = [None] * trie.size
    for rows, first_id in trie.terminals():
        for row in rows:
            first_ids[row] = first_id
    yield from pa.Table.from_batches(buffered).append_column(
        "first_id", pa.array(first_ids, pa.int64())
    ).to_batches()
