"""Exact percentiles for groups too large for a single task, using distributed selection.

Each requested rank has a *bracket*: a value range known to contain it. Each pass splits the bracket into equal-width
buckets, counts them with map-side aggregation, and narrows the bracket to the values in the bucket containing the rank.
Values outside all brackets are filtered out, so a pass typically retains 1% of the rows or less. No group is ever sorted.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from plumecast.execution import materialize, skew_join

_BRACKET_COLUMNS = ("n", "rank", "before", "low", "high")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], levels: Sequence[float], num_buckets: int = 1024
) -> DataFrame:
    """Return the count `n` and linearly interpolated `percentiles` of each group's finite `value`s.

    Keys and values must be non-null. `num_buckets` affects the number of passes, but not the result.
    """
    if num_buckets < 2 or not all(0 <= level <= 1 for level in levels):
        raise ValueError(
            "levels must lie from 0 to 1, and there must be two buckets or more"
        )
    positions = [(col("n") - 1) * level for level in levels]
    ranks = array_distinct(
        array(
            *(
                round_fn(position)
                for position in positions
                for round_fn in (floor, ceil)
            )
        )
    )
    value_counts_df = materialize(df.groupBy(*keys, "value").count())
    group_stats_df = value_counts_df.groupBy(*keys).agg(
        F.sum("count").alias("n"), *_min_max_aggregates()
    )
    brackets_df = materialize(
        group_stats_df.withColumn("before", lit(0).cast("long")).withColumn(
            "rank", explode(ranks)
        )
    )

    resolved_dfs = [brackets_df.filter("low = high")]
    while not (unresolved_df := brackets_df.filter("low < high")).isEmpty():
        candidates_df = materialize(
            _filter_to_brackets(value_counts_df, unresolved_df, keys)
        )
        value_counts_df = candidates_df.drop("brackets")
        brackets_df = materialize(_narrow_brackets(candidates_df, keys, num_buckets))
        resolved_dfs.append(brackets_df.filter("low = high"))

    def interpolate_percentile(position: Column) -> Column:
        lower = col("by_rank")[floor(position)]
        upper = col("by_rank")[ceil(position)]
        return lower + (upper - lower) * (position - floor(position))

    value_by_rank = map_from_entries(collect_list(struct("rank", "low"))).alias(
        "by_rank"
    )
    order_stats_df = (
        reduce(DataFrame.unionByName, resolved_dfs)
        .groupBy(*keys, "n")
        .agg(value_by_rank)
    )
    return order_stats_df.select(
        *keys, "n", array(*map(interpolate_percentile, positions)).alias("percentiles")
    )


def _min_max_aggregates() -> tuple[Column, Column]:
    return F.min("value").alias("low"), F.max("value").alias("high")


def _filter_to_brackets(
    value_counts: DataFrame, brackets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter to values within at least one of their group's brackets, and add the matching `brackets`."""
    group_brackets_df = brackets.groupBy(*keys).agg(
        collect_list(struct(*_BRACKET_COLUMNS)).alias("brackets")
    )
    matches = F.filter(
        "brackets",
        lambda bracket: col("value").between(bracket["low"], bracket["high"]),
    )
    return (
        skew_join(value_counts, group_brackets_df, keys, salt_by=["value"])
        .withColumn("brackets", matches)
        .filter("size(brackets) > 0")
    )


def _narrow_brackets(
    candidates: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return the brackets for the next pass. The maximum gets its own bucket, which ensures every bracket shrinks."""
    value = col("value")
    low = col("low")
    high = col("high")
    # Halve the operands before subtracting to avoid overflow.
    fraction = coalesce(try_divide(value / 2 - low / 2, high / 2 - low / 2), lit(0))
    bucket = (
        when(value == high, num_buckets + 1)
        .otherwise(floor(fraction * num_buckets))
        .alias("bucket")
    )
    grouped = candidates.select(*keys, "value", "count", inline("brackets")).groupBy(
        *keys, "n", "rank", "before", bucket
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys, "rank").orderBy("bucket")
    )
    return (
        grouped.agg(F.sum("count").alias("size"), *_min_max_aggregates())
        .withColumn("before", col("before") + cumulative_count - col("size"))
        .filter("before <= rank AND rank < before + size")
        .select(*keys, *_BRACKET_COLUMNS)
    )
