"""Exact ranking of new measurements against arbitrarily long histories."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from plumecast.execution import materialize, skew_join
from plumecast.operators.series import SERIES_KEYS, series_window

_MIN_PAGE_SIZE = 1023


def with_count_at_most(
    df: DataFrame, output_col: str, array_col: str, max_size: int, strict: bool = False
) -> DataFrame:
    """Add the number of elements in the sorted `array_col` that are <= `value` (< `value` if `strict`).

    Uses an unrolled binary search with one projection per iteration. Unlike a higher-order function,
    this stays in whole-stage codegen, where a joined array is read in place instead of copied per row.
    """
    comparison = "<" if strict else "<="
    columns = df.columns
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_size.bit_length())):
        candidate = f"{output_col} + {1 << bit}"
        condition = f"get({array_col}, {candidate} - 1) {comparison} value"
        df = df.selectExpr(
            *columns, f"IF({condition}, {candidate}, {output_col}) AS {output_col}"
        )
    return df


@dataclass(frozen=True)
class HistoryRanks:
    """A paged index of each series' sorted distinct historical values, with cumulative counts.

    `pages` has one row per series and page. `directory` has one row per series and maps a value to its
    page and the number of measurements before that page. No task has to hold an entire history.
    """

    directory: DataFrame
    pages: DataFrame
    page_size: int
    most_pages: int

    @classmethod
    def of(
        cls, measurements: DataFrame, page_size: int | None = None
    ) -> "HistoryRanks":
        """Build the rank index on `value` for each series, aggregating duplicates before sorting.

        The default page size grows with the square root of the longest history, which keeps both the
        pages and the directory small.
        """
        sort_cols = [*SERIES_KEYS, "value"]
        # Range partitioning spreads a long history across tasks while keeping row IDs in value order.
        value_counts = measurements.groupBy(*sort_cols).agg(F.count("*").alias("n"))
        numbered = materialize(
            value_counts.orderBy(*sort_cols).withColumn(
                "number", monotonically_increasing_id()
            )
        )
        if page_size is None:
            max_distinct = (
                numbered.groupBy(*SERIES_KEYS).count().agg(F.max("count")).first()[0]
                or 0
            )
            page_size = max(_MIN_PAGE_SIZE, math.isqrt(max_distinct))
        numbered = numbered.withColumn("page", expr(f"number DIV {page_size}"))
        running_count = F.sum("n").over(
            Window.partitionBy(*SERIES_KEYS, "page").orderBy("value")
        )
        pages = materialize(
            numbered.withColumn("running", running_count)
            .groupBy(*SERIES_KEYS, "page")
            .agg(sort_array(collect_list(struct("value", "running"))).alias("entries"))
            .selectExpr(
                *SERIES_KEYS, "page", "entries.value AS levels", "entries.running"
            )
        )
        page_headers = sort_array(collect_list(struct("page", "lowest", "before")))
        directory = materialize(
            pages.selectExpr(
                *SERIES_KEYS,
                "page",
                "levels[0] AS lowest",
                "element_at(running, -1) AS n",
            )
            .withColumn(
                "before", F.sum("n").over(series_window().orderBy("page")) - col("n")
            )
            .groupBy(*SERIES_KEYS)
            .agg(F.sum("n").alias("n"), page_headers.alias("heads"))
            .selectExpr("*", "heads.lowest")
        )
        return cls(
            directory,
            pages,
            page_size,
            directory.agg(F.max(size("heads"))).first()[0] or 0,
        )

    def count(self, probes: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Add each probe's history size `n` and the counts of measurements `at_most` and `at_least` its `value`.

        `id_cols` identify a probe row and are used to salt the joins for skewed series.
        """
        with_page_header = skew_join(
            probes, self.directory, SERIES_KEYS, salt_by=id_cols, how="left"
        )
        with_page_header = with_count_at_most(
            with_page_header, "found", "lowest", self.most_pages
        ).selectExpr(
            *probes.columns,
            "coalesce(n, 0L) AS n",
            "inline(array(get(heads, found - 1)))",
        )
        with_page = skew_join(
            materialize(with_page_header),
            self.pages,
            [*SERIES_KEYS, "page"],
            salt_by=id_cols,
            how="left",
        )
        num_smaller = "IF(get(levels, found - 1) = value, found - 1, found)"
        return with_count_at_most(
            with_page, "found", "levels", self.page_size
        ).selectExpr(
            *probes.columns,
            "n",
            "coalesce(before + get(running, found - 1), 0L) AS at_most",
            f"n - coalesce(before, 0L) - coalesce(get(running, {num_smaller} - 1), 0L) AS at_least",
        )


def detect_tail_alerts(
    probes: DataFrame,
    history: HistoryRanks,
    id_cols: Sequence[str],
    contamination: float,
) -> DataFrame:
    """Add empirical tail probabilities and an outlier `alert` flag, counting each probe as part of its history."""
    tail_probs = history.count(probes, id_cols).selectExpr(
        *probes.columns,
        "(1 + at_most) / (n + 1) AS left_share",
        "(1 + at_least) / (n + 1) AS right_share",
    )
    return tail_probs.withColumn(
        "alert", least("left_share", "right_share") < contamination / 2
    )
