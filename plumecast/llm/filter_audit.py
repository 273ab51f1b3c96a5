"""Audit what each document filter removes under every possible filter ordering.

Each document is reduced to a bitmask of the filters it fails. Masks are counted per group within each task, and
the metrics for all orderings are derived from this small aggregate, so the documents are never filtered per ordering.
"""

import itertools
import json
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    when,
)

from plumecast.execution import repartition_by_input_size, shuffle_join
from plumecast.llm.text_ranges import flag_duplicates

# Seven filters already produce 5,040 permutations.
_MAX_FILTERS = 7
_STEPS = "array<struct<filter_order string, step int, own int, earlier int>>"


def heuristic_filters(text: Column) -> dict[str, Column]:
    """Return the failure conditions: A (too short), B (repetitive), C (too much uppercase), D (contains markup)."""
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    return {
        "A": size(words) < 200,
        "B": 100 * size(array_distinct(words)).cast("long")
        < 50 * size(words).cast("long"),
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 2 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    dedup_filter: str,
    group_col: Column,
) -> DataFrame:
    """Return document counts per `part` (the value of `group_col`), `filter_order` and `step`, including zeros.

    `filters` maps single-letter names to failure conditions; a null result passes. `dedup_filter` names an extra
    filter that fails a document if any document with a smaller id has the same text, even one that is filtered out.

    - `kept` and `removed`: documents remaining after this step, and documents removed by it
    - `redundant`: documents that fail this step's filter but were already removed
    - `unique_fails`: documents that fail only this step's filter
    - `good_lost` and `toxic_lost`: documents removed by this step with `quality` or `toxic` 1 in any `labels` row
    - `shapley`: documents removed by this step's filter, summed over all orderings

    All rows are counted, including duplicates and rows with a null id, and texts are never truncated. A null text
    or group is treated as an empty string. Other columns are ignored, and empty input produces empty output.
    """
    filter_names = "".join([*filters, dedup_filter])
    if (
        not len(filters) + 1
        == len(filter_names)
        == len(set(filter_names))
        <= _MAX_FILTERS
    ):
        raise ValueError(
            f"name at most {_MAX_FILTERS} filters, each by a letter of its own"
        )
    bits = (
        coalesce(fails, lit(False)).cast("int") * 2**bit
        for bit, fails in enumerate(filters.values())
    )
    metadata = struct(
        coalesce(group_col.cast("string"), lit("")).alias("part"),
        sum(bits, lit(0)).alias("mask"),
    )
    mask = col("facts.mask") + col("is_repeat").cast("int") * 2 ** len(filters)
    masks = flag_duplicates(documents, metadata).select(
        "doc_id", "facts.part", mask.alias("mask")
    )
    return _summarize_by_filter_order(_count_masks(masks, labels), filter_names)


def _count_masks(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total (`n`), `good` and `toxic` documents per `part` and `mask`."""
    label_flags = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    labelled = shuffle_join(
        masks.groupBy("doc_id", "part", "mask").count(), label_flags, ["doc_id"], "left"
    )
    label_counts = [
        F.sum(when(col(name), col("count")).otherwise(0)).alias(name)
        for name in ("good", "toxic")
    ]
    return labelled.groupBy("part", "mask").agg(
        F.sum("count").alias("n"), *label_counts
    )


def _summarize_by_filter_order(counts: DataFrame, filter_names: str) -> DataFrame:
    def to_mask(names: tuple[str, ...]) -> int:
        return sum(2 ** filter_names.index(name) for name in names)

    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": to_mask(order[i : i + 1]),
            "earlier": to_mask(order[:i]),
        }
        for order in itertools.permutations(filter_names)
        for i in range(len(filter_names))
    ]

    def sum_if(
        predicate: Callable[[Column], Column],
        value: Callable[[Column], Column] = lambda cell: cell.n,
    ) -> Column:
        cells = F.filter("cells", lambda cell: predicate(cell.mask))
        return aggregate(
            cells, lit(0).cast("long"), lambda acc, cell: acc + value(cell)
        )

    def fails(mask: Column, filter_col: str = "own") -> Column:
        return mask.bitwiseAND(col(filter_col)) != 0

    def is_removed(mask: Column) -> Column:
        return fails(mask) & ~fails(mask, "earlier")

    def shapley_contribution(cell: Column) -> Column:
        """Count removals over all orderings. Each filter a document fails is its first failure equally often."""
        return cell.n * (math.factorial(len(filter_names)) / bit_count(cell.mask)).cast(
            "long"
        )

    # The collected list is bounded: each group has at most one cell per mask.
    cells = collect_list(struct("mask", "n", "good", "toxic")).alias("cells")
    grouped = repartition_by_input_size(counts, "part").groupBy("part").agg(cells)
    return grouped.select(
        "*", inline(from_json(lit(json.dumps(steps)), _STEPS))
    ).select(
        "part",
        "filter_order",
        "step",
        sum_if(lambda mask: ~fails(mask) & ~fails(mask, "earlier")).alias("kept"),
        sum_if(is_removed).alias("removed"),
        sum_if(lambda mask: fails(mask) & fails(mask, "earlier")).alias("redundant"),
        sum_if(lambda mask: mask == col("own")).alias("unique_fails"),
        sum_if(is_removed, lambda cell: cell.good).alias("good_lost"),
        sum_if(is_removed, lambda cell: cell.toxic).alias("toxic_lost"),
        sum_if(fails, shapley_contribution).alias("shapley"),
    )
