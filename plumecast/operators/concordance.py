"""Kendall's tau-b between a station's targets, computed by sorting instead of comparing all step pairs (Knight, 1966)."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    rank,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from plumecast.arrow import map_rows
from plumecast.functions.numbers import stable_round

_PAIR_KEYS = ("station", "target_a", "target_b")


def concordance(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Compute Kendall's tau-b per station and target pair, over the `n` steps where both targets are non-null.

    Returns the counts of `concordant`, `discordant` and tied (`ties_a`, `ties_b`) step pairs, along with `tau_b`,
    which is null if either target is constant. Values are tied if they are equal to nine decimal places.
    """
    means = col("values")

    def build_pair(i: int, j: int) -> Column:
        value_pair = struct(
            stable_round(means[i]).alias("a"), stable_round(means[j]).alias("b")
        )
        name_cols = lit(targets[i]).alias("target_a"), lit(targets[j]).alias("target_b")
        return struct(
            *name_cols,
            when(means[i].isNotNull() & means[j].isNotNull(), value_pair).alias("both")
        )

    def count_preceding_ties(column: str) -> Column:
        window = Window.partitionBy(*_PAIR_KEYS).orderBy(column)
        return when(
            col("both").isNotNull(), row_number().over(window) - rank().over(window)
        ).otherwise(0)

    pairs = array(
        *itertools.starmap(build_pair, itertools.combinations(range(len(targets)), 2))
    )
    ties = {
        "ties_a": count_preceding_ties("both.a"),
        "ties_b": count_preceding_ties("both.b"),
        "ties_both": count_preceding_ties("both"),
    }
    # Once the steps are sorted by a and then b, the discordant pairs are the inversions of b.
    b_sorted_by_a = sort_array(collect_list("both"))["b"].alias("sequence")
    aggregated_df = (
        df.select("station", inline(pairs))
        .withColumns(ties)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count("both").alias("n"),
            *(F.sum(name).alias(name) for name in ties),
            b_sorted_by_a
        )
    )
    keep_cols = [*_PAIR_KEYS, "n", *ties]
    counts_df = map_rows(
        aggregated_df,
        lambda b: (count_inversions(b),),
        reads=["sequence"],
        returns="discordant long",
        keep=keep_cols,
    )

    total_pairs = expr("n * (n - 1) DIV 2")
    concordant = (
        total_pairs
        - col("ties_a")
        - col("ties_b")
        + col("ties_both")
        - col("discordant")
    )
    denominator = sqrt(
        (total_pairs - col("ties_a")).cast("double") * (total_pairs - col("ties_b"))
    )
    tau = try_divide(concordant - col("discordant"), denominator).alias("tau_b")
    return counts_df.select(
        *_PAIR_KEYS,
        "n",
        concordant.alias("concordant"),
        "discordant",
        "ties_a",
        "ties_b",
        tau
    )


def count_inversions(values: np.ndarray) -> int:
    """Count the pairs in which the earlier value is larger, in O(n log n) time.

    Partitions the ranks one bit at a time, most significant bit first. Among ranks with the same higher bits,
    each 0 bit adds one inversion per preceding 1 bit.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    count = 0
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        is_one = ranks >> bit & 1 == 1
        ones_before = is_one.cumsum() - is_one
        ones_before_group = np.maximum.accumulate(
            ones_before * (np.diff(ranks >> bit + 1, prepend=-1) != 0)
        )
        count += int((ones_before - ones_before_group)[~is_one].sum())
        ranks = np.concatenate([ranks[~is_one], ranks[is_one]])
    return count
