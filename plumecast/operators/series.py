"""Conversions between the long and array layouts of resampled data.

A *series* is one target at one station. *Cells* are the long format, with one row per series and `step`,
used for window functions and aggregations. A *series table* has one row per series, with arrays whose
index 0 corresponds to `first_step`, and is used by models. In both layouts, series length is bounded by
the calendar regardless of the number of raw readings, so a series always fits in one task and the work
scales with the number of series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from plumecast.calendars import Calendar
from plumecast.execution import evaluate_once
from plumecast.functions.arrays import literal_array, nulls

SERIES_KEYS = ("station", "target")


def series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS)


def ordered_series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("step")


def target_index(targets: Sequence[str]) -> Column:
    """Return the zero-based index of the row's `target` in `targets`."""
    return (array_position(literal_array(targets), col("target")) - 1).cast("int")


def with_knots(series: DataFrame, knots: Column) -> DataFrame:
    """Set `knots` and derive `first_step` and `last_step` from its endpoints (null if there are no knots)."""
    return evaluate_once(series, "knots", knots).withColumns(
        {
            "first_step": expr("get(knots, 0).step"),
            "last_step": expr("try_element_at(knots, -1).step"),
        }
    )


def filter_by_min_span(series: DataFrame, min_steps: int = 1) -> DataFrame:
    """Keep series whose knots span at least `min_steps` steps."""
    return series.filter(col("last_step") - col("first_step") + 1 >= min_steps)


def pack_series(cells: DataFrame, *columns: str) -> DataFrame:
    """Collect cells into a series table. The input must have no missing steps."""
    grouped = cells.groupBy(*SERIES_KEYS).agg(
        sort_array(collect_list(struct("step", *columns))).alias("rows")
    )
    return grouped.selectExpr(
        *SERIES_KEYS,
        "rows[0].step AS first_step",
        *(f"rows.{name}" for name in columns),
    )


def unpack_series(
    series: DataFrame, *columns: str, keep: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Explode array columns into cells, padding shorter arrays with nulls. The arrays themselves must not be null."""
    cells = series.select(
        *keep, "first_step", posexplode(arrays_zip(*columns)).alias("offset", "cell")
    )
    return cells.selectExpr(*keep, "first_step + offset AS step", "cell.*")


def align_to_calendar(
    series: DataFrame, calendar: Calendar, *columns: str
) -> DataFrame:
    """Pad the given arrays with nulls so that all series cover exactly the calendar."""
    left_padding = coalesce(col("first_step") - calendar.first, lit(0))
    padded = {
        name: concat(
            nulls(left_padding),
            name,
            nulls(calendar.length - left_padding - size(name)),
        )
        for name in columns
    }
    return series.withColumns(padded | {"first_step": lit(calendar.first)})


def build_station_tables(
    series: DataFrame, column: str, targets: Sequence[str]
) -> DataFrame:
    """Build a `table` for each station with one array per target, trimmed to the steps shared by all targets.

    Stations with a missing target or no overlapping steps are dropped.
    """
    target_struct = struct(
        target_index(targets), "first_step", col(column).alias("values")
    )
    stations = series.groupBy("station").agg(
        sort_array(collect_list(when(size(column) > 0, target_struct))).alias(
            "members"
        ),
        F.max("first_step").alias("first_step"),
        F.min(col("first_step") + size(column)).alias("end_step"),
    )
    return stations.filter(
        f"size(members) = {len(targets)} AND end_step > first_step"
    ).selectExpr(
        "station",
        "first_step",
        "transform(members, m -> slice(m.values, first_step - m.first_step + 1, end_step - first_step)) AS table",
    )
