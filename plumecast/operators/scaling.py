"""Per-series scaling and inverse scaling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline_outer,
    lit,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    transform,
)

from plumecast.execution import evaluate_once
from plumecast.functions.arrays import array_mean, let, sorted_percentile
from plumecast.functions.numbers import denoised, usable_scale
from plumecast.operators.metrics import BOUNDS
from plumecast.operators.order_statistics import exact_percentiles
from plumecast.operators.series import SERIES_KEYS
from plumecast.settings import TARGETS

# The relative rank error of a quantile sketch is at most 1 / accuracy.
SKETCH_ACCURACY = 2_500


def with_robust_scaler(
    series: DataFrame,
    values: Column | str = "knots.value",
    fallback_scale: Column | float = 1.0,
) -> DataFrame:
    """Add each series' `center` (median) and `scale` (IQR), computed from an array with no nulls.

    Series with zero IQR use `fallback_scale`. Both columns are null for empty series.
    """

    def fit_scaler(sorted_values: Column) -> Column:
        q1, median, q3 = (
            sorted_percentile(sorted_values, level) for level in (0.25, 0.5, 0.75)
        )
        return struct(
            median.alias("center"), usable_scale(q3 - q1, fallback_scale).alias("scale")
        )

    return evaluate_once(series, "scaler", let(sort_array(values), fit_scaler)).select(
        *series.columns, "scaler.*"
    )


def scaled(values: Column | str) -> Column:
    """Scale an array by subtracting the row's `center` and dividing by its `scale`."""
    return transform(
        values, lambda value: denoised((value - col("center")) / col("scale"))
    )


def unscale(value: Column) -> Column:
    """Convert a scaled value back to its original units."""
    return value * col("scale") + col("center")


def unscale_bounds() -> list[Column]:
    """Convert the `low`, `median` and `high` columns back to their original units."""
    return [unscale(col(name)).alias(name) for name in BOUNDS]


def standardized(
    values: Column | str, population: Column | str | None = None
) -> Column:
    """Z-score an array using the mean and population standard deviation of `population` (default: `values`)."""

    def standardize(non_null_values: Column) -> Column:
        def compute_z_scores(mean: Column) -> Column:
            stddev = sqrt(
                array_mean(
                    non_null_values, lambda value: (value - mean) * (value - mean)
                )
            )
            scale = let(stddev, usable_scale)
            return let(
                scale,
                lambda divisor: transform(
                    values, lambda value: (value - mean) / divisor
                ),
            )

        return let(array_mean(non_null_values), compute_z_scores)

    return let(array_compact(values if population is None else population), standardize)


def fit_approx_robust_scaler(
    observations: DataFrame, targets: Mapping[str, str] = TARGETS
) -> DataFrame:
    """Compute n, q1, center, q3 and scale per series from raw measurements, using mergeable bounded-size sketches."""

    def build_target_stats(target: str, value_col: str) -> Column:
        quartiles = percentile_approx(value_col, [0.25, 0.5, 0.75], SKETCH_ACCURACY)
        quartile_cols = (
            quartiles[i].alias(name) for i, name in enumerate(["q1", "center", "q3"])
        )
        return struct(
            lit(target).alias("target"), count(value_col).alias("n"), *quartile_cols
        )

    stations = observations.groupBy("station").agg(
        array(*map(build_target_stats, targets, targets.values())).alias("sketches")
    )
    series = stations.select("station", inline_outer("sketches")).filter("n > 0")
    return series.withColumn("scale", usable_scale(col("q3") - col("q1")))


def fit_exact_robust_scaler(measurements: DataFrame) -> DataFrame:
    """Compute the columns of `fit_approx_robust_scaler` exactly, from one row per series and raw `value`."""
    quartile_cols = (
        col("percentiles")[i].alias(name)
        for i, name in enumerate(["q1", "center", "q3"])
    )
    series = exact_percentiles(measurements, SERIES_KEYS, [0.25, 0.5, 0.75]).select(
        *SERIES_KEYS, "n", *quartile_cols
    )
    return series.withColumn("scale", usable_scale(col("q3") - col("q1")))
