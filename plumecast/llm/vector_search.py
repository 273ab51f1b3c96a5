"""Exact top-k inner product search over integer vectors.

1. Candidates and queries are range-partitioned together by the signs of their components, which tends to co-locate
   similar vectors. Each partition becomes an index shard, which gives the local queries an initial threshold.
2. The queries run against every shard in groups of bounded size. Blocks that cannot reach a query's threshold are
   pruned, and tasks emit only the hits that meet it.
3. A window selects each query's top hits across all shards.

Nothing is broadcast or collected, vector pairs are never materialized as rows, and partitioning on id spreads a
frequent vector across shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plumecast.arrow import pack_arrays, unpack_arrays
from plumecast.execution import materialize, task_count
from plumecast.functions.arrays import array_sum, is_number_array
from plumecast.llm.batches import list_sizes
from plumecast.llm.vector_blocks import SearchResult, Bar, Shard

_QUERIES_PER_BATCH = 2048
_MAX_WAVES = 16
# Each index row holds either a shard or a query with its threshold.
_INDEX_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "shard": pa.binary(),
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.int64()),
        "bar_score": pa.int64(),
        "bar_id": pa.int64(),
    }
)
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "version", "vec_id", "score"], pa.int64())
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and a quantized `vector` of floor(scale * x) for each component x of `embedding`.

    Embeddings that are null or contain a null or non-finite component are dropped. If a vector's inner product
    with itself would overflow 64 bits, it cannot be scored and an error is raised with its id.
    """
    embedding = col("embedding").cast("array<double>")
    vector = transform(embedding, lambda x: floor(x * scale))
    fits_int64 = array_sum(embedding, lambda x: (F.abs(x) * scale + 1) ** 2) < 2.0**63
    error = raise_error(
        format_string(
            "the scores of vector %d exceed 64 bits; lower the scale", "vec_id"
        )
    )
    valid_embeddings = embeddings.where(is_number_array(embedding, size(embedding)))
    return valid_embeddings.select(
        "vec_id", when(fits_int64, vector).otherwise(error).alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_size: int = 32,
    shard_components: int = 2**22,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` candidates, or all if there are fewer.

    Both inputs need `vec_id` and `vector`; other columns are ignored. Ties go to the smaller id, and candidates with
    the query's id are excluded. Rows with a null id or vector are dropped and the rest are deduplicated on both
    columns, so different vectors that share an id are treated separately. Shorter vectors are zero-padded. If either
    input is empty, so is the result. A task holds about `shard_components` vector components from each side; neither
    that nor `block_size` affects the result.
    """
    if min(k, block_size, shard_components) < 1:
        raise ValueError("k, block_size and shard_components must be positive")
    vectors = _prepare_vectors(queries, is_query=True).union(
        _prepare_vectors(candidates, is_query=False)
    )
    num_rows, num_queries, dim = vectors.agg(
        count("*"), count_if("is_query"), F.max(size("vector"))
    ).first()
    num_tasks = task_count(vectors.sparkSession)
    rows_per_task = max(1, shard_components // (dim or 1))
    index = _build_index(
        vectors.distinct(),
        max(num_tasks, math.ceil(num_rows / rows_per_task)),
        k,
        block_size,
    )
    num_partitions = max(1, index.rdd.getNumPartitions())
    num_groups = max(1, math.ceil(num_queries / rows_per_task))

    def search_tile(tile: pa.Table) -> pa.Table:
        hit_batches = []
        for packed in tile["shard"].drop_null().to_pylist():
            for batch, (hits, _, _) in _search_shard(
                Shard(*unpack_arrays(packed)), tile.filter(tile["shard"].is_null()), k
            ):
                query_keys = [
                    batch[name].take(hits.queries) for name in ("vec_id", "version")
                ]
                hit_batches.append(
                    pa.record_batch(
                        [*query_keys, hits.ids, hits.scores], schema=_HITS_SCHEMA
                    )
                )
        return pa.Table.from_batches(hit_batches, _HITS_SCHEMA)

    first_tile = pmod("version", lit(num_groups)) * num_partitions
    query_tiles = sequence(first_tile, first_tile + num_partitions - 1)
    shard_tiles = sequence(
        "part", lit(num_groups * num_partitions - 1), lit(num_partitions)
    )
    by_score = Window.partitionBy("query_id", "version").orderBy(
        desc("score"), "vec_id"
    )
    return (
        index.withColumn("version", xxhash64("vec_id", "vector"))
        .withColumn(
            "tile",
            explode(when(col("shard").isNull(), query_tiles).otherwise(shard_tiles)),
        )
        .repartition(min(num_groups * num_partitions, _MAX_WAVES * num_tasks), "tile")
        .groupBy("tile")
        .applyInArrow(search_tile, from_arrow_schema(_HITS_SCHEMA))
        .select(
            "query_id", row_number().over(by_score).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _prepare_vectors(vectors: DataFrame, *, is_query: bool) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.dropna().withColumn("is_query", lit(is_query))


def _build_index(
    vectors: DataFrame, num_partitions: int, k: int, block_size: int
) -> DataFrame:
    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).sort_by("vec_id")
        candidates, queries = table.filter(pc.invert(table["is_query"])), table.filter(
            table["is_query"]
        )
        queries = pa.Table.from_batches(
            [_query_rows(queries, Bar.lowest(len(queries)))]
        )
        if not len(candidates):
            yield from queries.to_batches()
            return
        shard = Shard.build(
            candidates["vec_id"].to_numpy(),
            _to_matrix(candidates["vector"].combine_chunks()),
            block_size,
        )
        shard_row = {
            "part": TaskContext.get().partitionId(),
            "shard": pack_arrays(*shard),
        }
        yield pa.RecordBatch.from_pylist([shard_row], _INDEX_SCHEMA)
        yield from (
            _query_rows(pa.table(batch), result.bar)
            for batch, result in _search_shard(shard, queries, k)
        )

    signs = aggregate(
        F.slice("vector", 1, 63),
        lit(0).cast("long"),
        lambda bits, x: 2 * bits + (x < 0).cast("int"),
    )
    partitioned = vectors.withColumn("signs", signs).repartitionByRange(
        num_partitions, "signs", "vec_id", xxhash64("vector")
    )
    return materialize(
        partitioned.mapInArrow(build_shard, from_arrow_schema(_INDEX_SCHEMA))
    )


def _query_rows(queries: pa.Table, threshold: Bar) -> pa.RecordBatch:
    null_cols = [
        pa.nulls(len(queries), _INDEX_SCHEMA.field(name).type)
        for name in ("part", "shard")
    ]
    query_cols = [
        queries[name].combine_chunks().cast(_INDEX_SCHEMA.field(name).type)
        for name in ("vec_id", "vector")
    ]
    return pa.record_batch([*null_cols, *query_cols, *threshold], schema=_INDEX_SCHEMA)


def _search_shard(
    shard: Shard, queries: pa.Table, k: int
) -> Iterator[tuple[pa.RecordBatch, SearchResult]]:
    for batch in filter(len, queries.combine_chunks().to_batches(_QUERIES_PER_BATCH)):
        threshold = Bar(batch["bar_score"].to_numpy(), batch["bar_id"].to_numpy())
        yield batch, shard.search(
            batch["vec_id"].to_numpy(), _to_matrix(batch["vector"]), k, threshold
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix
