"""Spark execution helpers: partitioning, checkpointing and skew joins."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from plumecast.session import is_local, get_shared_dir

# Hot keys are salted into chunks of at most a quarter of the average row count per task.
_CHUNKS_PER_TASK = 4
# Each task emits up to this many of its most frequent keys. Any other key has under 0.05% of the rows.
_MAX_HOT_KEYS = 2048
_MAX_WAVES = 16
# A measurement takes about 8 bytes in Parquet, but hundreds in a hash table or a sort.
_BYTES_PER_FINE_PART = 4 * 2**20


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage.

    This is one per core or, on a cluster, the configured number of shuffle partitions if that is higher.
    """
    shuffle_partitions = (
        None
        if is_local(spark)
        else spark.conf.get("spark.sql.shuffle.partitions", None)
    )
    return max(int(shuffle_partitions or 1), spark.sparkContext.defaultParallelism)


def repartition_by_input_size(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` into about one partition per split of the largest input.

    Adaptive query execution sizes partitions by bytes, so it would coalesce small rows into a few tasks even
    when each needs a model fit or expands a thousandfold. An explicit partition count prevents that. The count
    is rounded up to full waves of `task_count` tasks and capped at `_MAX_WAVES` waves, since more partitions
    would only fragment the shuffle without improving load balance.
    """
    num_tasks = task_count(frame.sparkSession)
    return frame.repartition(
        num_tasks
        * min(math.ceil(estimate_input_splits(frame) / num_tasks), _MAX_WAVES),
        *keys,
    )


def repartition_for_memory(
    frame: DataFrame, *keys: Column | str, at_least: int = 1, growth: float = 1
) -> DataFrame:
    """Like `repartition_by_input_size`, but for measurements that are much larger in task memory than on disk.

    Uses one partition per few megabytes of input, multiplied by `growth` for rows that expand further, with a
    minimum of `at_least`. The partition count is uncapped, which keeps partition size bounded.
    """
    num_tasks = task_count(frame.sparkSession)
    num_partitions = max(
        growth * estimate_input_splits(frame, _BYTES_PER_FINE_PART), at_least
    )
    return frame.repartition(num_tasks * math.ceil(num_partitions / num_tasks), *keys)


def estimate_input_splits(frame: DataFrame, max_bytes: float = math.inf) -> int:
    """Estimate the number of splits in the largest table or checkpoint that `frame` reads.

    Each split is at most `max_bytes`. Does not trigger a Spark job.
    """
    split_bytes = min(
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        max_bytes,
    )
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    split_counts = [1]
    for leaf in map(leaves.apply, range(leaves.size())):
        match leaf.nodeName():
            case "LogicalRelation" if (
                leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
            ):
                split_counts.append(
                    math.ceil(leaf.relation().sizeInBytes() / split_bytes)
                )
            case "LogicalRDD":
                split_counts.append(leaf.rdd().getNumPartitions())
    return max(split_counts)


def spread(frame: DataFrame, splits_per_core: float = 1) -> DataFrame:
    """Round-robin repartition a scan that has too few splits to use all cores. Large inputs are not shuffled."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(num_cores)
        if frame.rdd.getNumPartitions() <= splits_per_core * num_cores
        else frame
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_leanly(frame: DataFrame) -> DataFrame:
    """Materialize `frame` and delete its upstream shuffle files, which Spark would otherwise keep until driver GC."""
    checkpointed = materialize(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


class TemporaryMaterialization:
    """A materialized `frame` whose checkpoint can be deleted once the job no longer needs it."""

    def __init__(self, frame: DataFrame):
        self.frame = materialize_leanly(frame)
        self._own_folder = (
            self.frame._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )

    def release(self) -> None:
        """Delete this object's checkpoint. `frame` must not be read afterwards."""
        sc = self.frame.sparkSession.sparkContext
        checkpoint_path = sc._jvm.org.apache.hadoop.fs.Path(self._own_folder)
        checkpoint_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


def materialize_by(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition, sort and materialize input that a model reads in multiple passes.

    Rows are evenly partitioned and sorted by their unique `keys`, so the model's floating-point sums are
    exactly reproducible regardless of how the source was ordered or partitioned.
    """
    return materialize_leanly(
        repartition_by_input_size(frame, *keys).sortWithinPartitions(*keys)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the actions inside the block; lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def evaluate_once(frame: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of re-evaluating it.

    Predicate pushdown inlines a projected expression into every filter on it, but not a generator's output.
    """
    return frame.withColumn(name, explode(array(column)))


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both scale with the input.

    Spark's size estimates assume one element per array and one row per explode, so without the hint it may
    underestimate a large side and broadcast it.
    """
    return left.join(right.hint("merge"), list(keys), how)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    count_now: bool = False,
) -> DataFrame:
    """Inner or left join `facts` to a `lookup` with one row per key, salting hot keys to handle skew.

    The plan first counts fact rows per join key; pass the `count` per key as `key_counts` if it is known.
    Fact rows with a hot key are salted by the hash of `salt_by`, and only those keys' lookup rows are
    replicated. The broadcast holds just two numbers per hot key, with at most four hot keys per task.
    With `count_now`, hot keys are computed eagerly and the shuffle files from counting them are deleted.
    """
    key_hash = xxhash64(*keys).alias("_key")
    num_salts = coalesce("_salts", lit(1))
    counts = facts.withColumn("count", lit(1)) if key_counts is None else key_counts
    hot_keys = _find_hot_keys(counts.select(key_hash, "count"))
    hot_keys = broadcast(materialize_leanly(hot_keys) if count_now else hot_keys)

    def salt_and_repartition(frame: DataFrame, salt: Column) -> DataFrame:
        joined = frame.select("*", key_hash).join(hot_keys, "_key", "left")
        return repartition_by_input_size(
            joined.withColumn("_salt", salt).drop("_key", "_salts"), *keys, "_salt"
        )

    return shuffle_join(
        salt_and_repartition(facts, pmod(xxhash64(*salt_by), num_salts)),
        salt_and_repartition(lookup, explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the keys whose row count exceeds one chunk, with the number of salt buckets each needs in `_salts`."""
    num_chunks = _CHUNKS_PER_TASK * task_count(counts.sparkSession)
    # The null key accumulates the grand total, so it is always among the top keys.
    with_total_key = counts.withColumn("_key", explode(array("_key", lit(None))))
    key_sizes = with_total_key.groupBy("_key").agg(F.sum("count").alias("size"))
    top_keys = key_sizes.orderBy(desc("size"), "_key").limit(
        min(num_chunks, _MAX_HOT_KEYS) + 1
    )
    return (
        top_keys.agg(
            collect_list(struct("_key", "size")).alias("keys"),
            F.max("size").alias("total"),
        )
        .select(inline("keys"), "total")
        .select(
            "_key", ceil(try_divide(col("size") * num_chunks, "total")).alias("_salts")
        )
        .filter(col("_key").isNotNull() & (col("_salts") > 1))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
