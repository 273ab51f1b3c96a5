"""Descriptive statistics for the raw feed, series and stations."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_remove,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    covar_pop,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    rank,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from plumecast.execution import repartition_by_input_size, evaluate_once
from plumecast.functions.arrays import array_mean, indices, let, sorted_percentile
from plumecast.functions.numbers import FLOAT_TOLERANCE, finite, stable_round
from plumecast.functions.text import series_name
from plumecast.operators.scaling import SKETCH_ACCURACY, standardized
from plumecast.operators.series import (
    SERIES_KEYS,
    ordered_series_window,
    target_index,
    series_window,
)

_FIVE_NUMBER_SUMMARY = ("minimum", "q1", "median", "q3", "maximum")


def build_series_catalog(cells: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return each series' name, target category, non-null count, first and last observed steps, and gap statistics."""
    observed_step = when(col("value").isNotNull(), col("step"))
    previous_step = F.max(observed_step).over(
        ordered_series_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = cells.withColumns(
        {
            "known": observed_step,
            "gap": coalesce(observed_step - previous_step - 1, lit(0)).cast("bigint"),
        }
    )
    return gaps_df.groupBy(*SERIES_KEYS).agg(
        series_name().alias("series_name"),
        target_index(targets).alias("primary_cat"),
        F.count("known").alias("n_values"),
        F.min("known").alias("first_step"),
        F.max("known").alias("last_step"),
        F.sum("gap").alias("gap_steps"),
        F.max("gap").alias("longest_gap"),
    )


def profile_series(
    series: DataFrame, column: str = "knots.value", keep: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute counts, mode, moments and quartiles per series from an array column, which must not contain nulls."""
    values = col("values")
    rounded_values = col("levels")
    count = size("values").cast("bigint")
    mean = col("mean")

    def central_moment(order: int) -> Column:
        return array_mean(
            values,
            lambda value: math.prod([value - mean] * (order - 1), start=value - mean),
        )

    def encode_run(start: Column, i: Column) -> Column:
        run_length = coalesce(get("starts", i + 1), size(values)) - start
        return struct(
            (-run_length).alias("rarity"), rounded_values[start].alias("level")
        )

    # Sorting groups equal values into runs, one per distinct value. The longest run gives the mode.
    intermediate_cols = {
        "values": sort_array(column),
        "levels": transform(values, lambda value: stable_round(value)),
        "starts": F.filter(
            indices(size(values)),
            lambda i: ~rounded_values[i].eqNullSafe(get(rounded_values, i - 1)),
        ),
        "mean": array_mean(values),
        "variance": central_moment(2),
    }
    for name, column in intermediate_cols.items():
        series = evaluate_once(series, name, column)
    variance = col("variance")
    sd = sqrt(try_divide(variance * count, count - 1))
    return series.select(
        *keep,
        count.alias("n_values"),
        size(F.filter(rounded_values, lambda value: value < 0))
        .cast("bigint")
        .alias("n_negative"),
        size("starts").cast("bigint").alias("n_distinct"),
        (count - size(array_remove(rounded_values, 0.0))).alias("n_zeros"),
        array_min(transform("starts", encode_run))["level"].alias("mode"),
        mean,
        sd.alias("sd"),
        *(
            sorted_percentile(values, i / 4).alias(name)
            for i, name in enumerate(_FIVE_NUMBER_SUMMARY)
        ),
        when(sd >= FLOAT_TOLERANCE, central_moment(3) / variance**1.5).alias(
            "skewness"
        ),
        when(sd >= FLOAT_TOLERANCE, central_moment(4) / variance**2 - 3).alias(
            "kurtosis"
        ),
    )


def with_station_correlations(
    series: DataFrame, column: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add each series' Pearson correlation with every target at the same station.

    `output_cols` maps targets to column names. The arrays must be aligned and contain no nulls. The correlation
    is null if either series is missing or constant.
    """
    values = col(column)
    sd = let(
        array_mean(values),
        lambda mean: sqrt(array_mean(values, lambda x: (x - mean) * (x - mean))),
    )
    standardized_df = evaluate_once(
        series, "unit", when(sd >= FLOAT_TOLERANCE, standardized(values))
    )
    stations_df = repartition_by_input_size(standardized_df, "station").withColumn(
        "siblings",
        map_from_entries(
            collect_list(struct("target", "unit")).over(Window.partitionBy("station"))
        ),
    )

    def correlate(target: str) -> Column:
        return array_mean(zip_with("unit", col("siblings")[target], lambda x, y: x * y))

    return stations_df.withColumns(
        {name: correlate(target) for target, name in output_cols.items()}
    ).drop("unit", "siblings")


def histograms(cells: DataFrame, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram over each series' range, omitting empty bins.

    A value on the edge between two bins is assigned to the upper bin.
    """
    bounds_df = cells.filter("value IS NOT NULL").withColumns(
        {
            "minimum": F.min("value").over(series_window()),
            "maximum": F.max("value").over(series_window()),
        }
    )
    value_range = col("maximum") - col("minimum")
    bin_width = value_range / bins
    clamped_index = least(
        floor(stable_round((col("value") - col("minimum")) / bin_width, 6)),
        lit(bins - 1),
    )
    bin_index = (
        when(value_range < FLOAT_TOLERANCE, 0).otherwise(clamped_index).cast("int")
    )
    counts_df = bounds_df.groupBy(
        *SERIES_KEYS, bin_index.alias("bin"), "minimum", bin_width.alias("width")
    ).count()
    return counts_df.selectExpr(
        *SERIES_KEYS,
        "bin",
        "minimum + bin * width AS bin_start",
        "minimum + bin * width + width AS bin_end",
        "count AS n",
    )


def compute_correlations(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Compute Pearson, Spearman and 1 - Pearson^2 per station and target pair, over steps where both are non-null."""
    keys = ["station", "target_a", "target_b"]
    means = col("values")

    def build_pair(i: int, j: int) -> Column:
        both_present = means[i].isNotNull() & means[j].isNotNull()
        name_cols = lit(targets[i]).alias("target_a"), lit(targets[j]).alias("target_b")
        return struct(
            *name_cols,
            when(both_present, means[i]).alias("a"),
            when(both_present, means[j]).alias("b"),
        )

    def average_rank(name: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(asc_nulls_last(f"level_{name}"))
        return when(
            col(name).isNotNull(),
            (rank().over(window) + F.count(name).over(window)) / 2,
        )

    def correlate(x: str, y: str) -> Column:
        is_defined = (F.count("a") >= 3) & (
            least(stddev_pop("a"), stddev_pop("b")) >= FLOAT_TOLERANCE
        )
        return when(
            is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    pairs = array(
        *itertools.starmap(build_pair, itertools.combinations(range(len(targets)), 2))
    )
    return (
        df.select("station", inline(pairs))
        .withColumns({f"level_{name}": stable_round(col(name)) for name in "ab"})
        .withColumns({f"rank_{name}": average_rank(name) for name in "ab"})
        .groupBy(*keys)
        .agg(
            F.count("a").alias("n"),
            correlate("a", "b").alias("pearson"),
            correlate("rank_a", "rank_b").alias("spearman"),
        )
        .withColumn("distance", F.abs(1 - col("pearson") ** 2))
    )


def summarize_stations(
    df: DataFrame, num_targets: int, calendar_length: int
) -> DataFrame:
    """Count missing cells and complete, empty and duplicate rows in each station's step-by-target table."""
    rounded_values = array(
        *(stable_round(col("values")[i]) for i in range(num_targets))
    )
    row_counts_df = (
        df.groupBy("station", rounded_values.alias("line"))
        .count()
        .withColumn("known", size(array_compact("line")))
    )
    return row_counts_df.groupBy("station").agg(
        expr(f"{calendar_length}L AS n_days"),
        expr(f"{calendar_length * num_targets} - sum(count * known) AS missing_cells"),
        expr(f"sum(IF(known = {num_targets}, count, 0)) AS complete_days"),
        expr(f"{calendar_length} - sum(IF(known > 0, count, 0)) AS empty_days"),
        expr("sum(IF(known > 0, count - 1, 0)) AS duplicate_days"),
    )


def compute_approx_profile(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Profile each measure in the raw feed with exact counts and moments, and approximate distinct counts and percentiles.

    Runs in a single scan, and each task shuffles only its sketches.
    """

    def estimate_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column))

    def summarize_measure(name: str) -> Column:
        value = col(name)
        percentiles = percentile_approx(value, [0.05, 0.5, 0.95], SKETCH_ACCURACY)
        return struct(
            lit(name).alias("measure"),
            F.count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_missing"),
            avg(value).alias("mean"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            estimate_distinct(when(value.isNotNull(), xxhash64(value))).alias(
                "n_distinct"
            ),
            estimate_distinct(when(value.isNotNull(), col("station"))).alias(
                "n_stations"
            ),
            *(
                percentiles[i].alias(label)
                for i, label in enumerate(["p05", "p50", "p95"])
            ),
        )

    station_hash = when(col("station").isNotNull(), xxhash64("station"))
    cleaned_df = readings.select(
        station_hash.alias("station"),
        *(finite(col(name)).alias(name) for name in measures),
    )
    return cleaned_df.agg(
        array(*map(summarize_measure, measures)).alias("summaries")
    ).select(inline_outer("summaries"))
