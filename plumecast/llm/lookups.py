"""Count keys extracted from texts, such as words, and sum their values from a large lookup table per text.

Both operations accept multiple key extractors, so models that are used together share one pass over the texts.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from plumecast.execution import materialize, shuffle_join, skew_join
from plumecast.llm.batches import (
    to_list_array,
    list_sizes,
    find_indices,
    segment_sums,
    split_text_batches,
)

KeysOf = Callable[[pa.Array], pa.ListArray]

_PENDING_COUNTS = 2**20
_MAX_KEY_BYTES = 64


class Lookup(NamedTuple):
    """A key extractor and the sources used to look up each key's values.

    `frequent` holds `key` and the value columns for a bounded number of keys. It is broadcast and resolves
    most occurrences map-side. All other keys are shuffled: `look_up` receives a DataFrame of distinct
    `key`s and must return values for all of them. Results do not depend on which keys are in `frequent`.
    """

    keys_of: KeysOf
    frequent: pa.Table
    look_up: Callable[[DataFrame], DataFrame]


def count_keys(texts: DataFrame, *extractors: KeysOf) -> list[DataFrame]:
    """Return a materialized (`key`, `count`) DataFrame per extractor applied to `text`, pre-aggregating map-side."""
    named_extractors = {f"key_{i}": extract for i, extract in enumerate(extractors)}
    key_types = {
        name: extract(pa.array([""])).type.value_type
        for name, extract in named_extractors.items()
    }
    schema = pa.schema(key_types | {"count": pa.int64()})

    def merge_counts(name: str, chunks: list[pa.StructArray]) -> list[pa.RecordBatch]:
        counts = pa.Table.from_struct_array(pa.chunked_array(chunks))
        totals = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        null_columns = {
            column: pa.nulls(len(totals), key_type)
            for column, key_type in key_types.items()
        }
        return pa.table(
            null_columns | {name: totals["values"], "count": totals["counts_sum"]}
        ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = defaultdict(list)
        for batch in split_text_batches(batches):
            for name, extract in named_extractors.items():
                pending[name].append(extract(batch["text"]).flatten().value_counts())
                if sum(map(len, pending[name])) > _PENDING_COUNTS:
                    yield from merge_counts(name, pending.pop(name))
        for name, chunks in pending.items():
            yield from merge_counts(name, chunks)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, from_arrow_schema(schema)
    )
    totals = materialize(
        partial_counts.groupBy(*named_extractors).agg(F.sum("count").alias("count"))
    )
    counts_by_extractor = [
        totals.select(F.col(name).alias("key"), "count").dropna()
        for name in named_extractors
    ]
    return (
        counts_by_extractor
        if len(extractors) == 1
        else list(map(materialize, counts_by_extractor))
    )


def select_frequent_keys(counts: DataFrame, max_keys: int) -> DataFrame:
    """Return frequent short keys, using the lowest power-of-two count threshold that selects at most `max_keys`."""
    short_keys = counts.where(
        octet_length(F.col("key").cast("string")) <= _MAX_KEY_BYTES
    )
    log2_count = floor(log2("count"))
    total_keys, min_bucket = 0, 64
    for bucket, num_keys in sorted(
        short_keys.groupBy(log2_count).agg(count("*")).collect(), reverse=True
    ):
        if (total_keys := total_keys + num_keys) > max_keys:
            break
        min_bucket = bucket
    return short_keys.where(log2_count >= min_bucket)


def sum_lookup_values(df: DataFrame, **lookups: Lookup) -> DataFrame:
    """Replace `text` with one struct per lookup, holding the key count (`keys`) and the sum of each value column."""
    passthrough_cols = [name for name in df.columns if name != "text"]
    sc = df.sparkSession.sparkContext
    extractors = {name: lookup.keys_of for name, lookup in lookups.items()}
    frequent_bc = sc.broadcast(
        {name: lookup.frequent.combine_chunks() for name, lookup in lookups.items()}
    )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sums = {
                name: _resolve_frequent_keys(
                    extract(batch["text"]), frequent_bc.value[name]
                )
                for name, extract in extractors.items()
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | sums
            )

    result_types = {
        name: _resolve_frequent_keys(
            lookup.keys_of(pa.array([""])), lookup.frequent[:0]
        ).type
        for name, lookup in lookups.items()
    }
    schema = StructType(
        [df.schema[name] for name in passthrough_cols]
        + from_arrow_schema(pa.schema(result_types)).fields
    )
    partial_sums = materialize(
        df.mapInArrow(resolve_partition, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    result = partial_sums.withColumns(
        {name: F.col(name).dropFields("rare") for name in lookups}
    )
    for name, lookup in lookups.items():
        value_cols = [col for col in lookup.frequent.column_names if col != "key"]
        rare_keys = partial_sums.select("row", explode(f"{name}.rare").alias("key"))
        key_counts = materialize(rare_keys.groupBy("key").count())
        rare_values = skew_join(
            rare_keys,
            lookup.look_up(key_counts.select("key")),
            ["key"],
            salt_by=["row"],
            key_counts=key_counts,
        )
        rare_sums = rare_values.groupBy("row").agg(
            struct(*(F.sum(col).alias(col) for col in value_cols)).alias("rest")
        )
        totals = (
            (F.col(name)[col] + coalesce(f"rest.{col}", lit(0))).alias(col)
            for col in value_cols
        )
        joined = shuffle_join(result, rare_sums, ["row"], "left")
        result = joined.withColumn(name, struct(f"{name}.keys", *totals)).drop("rest")
    return result.drop("row")


def _resolve_frequent_keys(
    key_lists: pa.ListArray, frequent: pa.Table
) -> pa.StructArray:
    """Return each list's key count (`keys`), the value sums of its frequent keys, and its unresolved keys (`rare`)."""
    sizes = list_sizes(key_lists)
    keys = key_lists.flatten()
    encoded = keys.dictionary_encode()
    indices = find_indices(encoded.dictionary, frequent["key"].combine_chunks())
    codes = encoded.indices.to_numpy()
    is_rare = (indices < 0).take(codes)
    # Keys missing from `frequent` have index -1, which selects the appended zero.
    values = {
        name: np.append(frequent[name].to_numpy(), 0)
        for name in frequent.column_names
        if name != "key"
    }
    sums = {
        name: segment_sums(column[indices].take(codes), sizes)
        for name, column in values.items()
    }
    rare_keys = to_list_array(keys.filter(is_rare), segment_sums(is_rare, sizes))
    return pa.record_batch({"keys": sizes, **sums, "rare": rare_keys}).to_struct_array()
