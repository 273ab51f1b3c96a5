"""Diagnostics for the weight and gradient tensors saved while training a recurrent network."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from plumecast.arrow import map_rows
from plumecast.execution import repartition_by_input_size, evaluate_once
from plumecast.functions.arrays import array_mean
from plumecast.functions.numbers import normal_density

DUMP_KEYS = ("job_name", "tensor_name", "step")

_ELEMENTS_PER_CHUNK = 2048


def select_recurrent_tensors(dumps: DataFrame, layer: str = "lstm") -> DataFrame:
    """Select the recurrent layers' weights and gradients, with their `kind`, finite `values` and statistics.

    Dumps are not deduplicated here, so the same logic works for batch and streaming DataFrames.
    """
    name = col("tensor_name")
    layer_dumps = dumps.filter(
        name.contains(layer) & (name.contains("gradient") | name.contains("weight"))
    )
    elements = coalesce("elements", array())
    tensors = evaluate_once(
        layer_dumps,
        "values",
        F.filter(elements, lambda element: F.abs(element) < math.inf),
    )
    values, mean = col("values"), col("mean")
    return evaluate_once(tensors, "mean", array_mean(values)).select(
        *DUMP_KEYS,
        when(name.contains("gradient"), "gradient").otherwise("weight").alias("kind"),
        size(values).cast("bigint").alias("n"),
        (size(elements) - size(values)).cast("bigint").alias("n_bad"),
        mean,
        array_mean(values, lambda value: (value - mean) * (value - mean)).alias(
            "variance"
        ),
        array_min(values).alias("minimum"),
        array_max(values).alias("maximum"),
        values,
    )


def compute_step_statistics(dumps: DataFrame) -> DataFrame:
    """Return statistics deduplicated by job, tensor and step. Tensor values are dropped before the shuffle."""
    return (
        select_recurrent_tensors(dumps).drop("values").dropDuplicates(list(DUMP_KEYS))
    )


def _filter_non_constant(tensors: DataFrame, kind: str) -> DataFrame:
    return tensors.filter(
        (col("kind") == kind) & expr("step > 0 AND maximum > minimum")
    )


def _grid_coordinate(num_points: int) -> Column:
    return expr(f"minimum + point * (maximum - minimum) / {num_points}")


def compute_normal_curves(
    dumps: DataFrame, kind: str = "gradient", num_points: int = 500
) -> DataFrame:
    """Evaluate a fitted normal density at `num_points` evenly spaced points per non-constant tensor after step 0."""
    grid = repartition_by_input_size(
        _filter_non_constant(compute_step_statistics(dumps), kind), *DUMP_KEYS
    ).withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
    density = normal_density(_grid_coordinate(num_points), col("mean"), col("variance"))
    return grid.select(
        *DUMP_KEYS,
        "point",
        _grid_coordinate(num_points).alias("x"),
        density.alias("density"),
    )


def estimate_kernel_densities(
    dumps: DataFrame, kind: str = "weight", num_points: int = 500
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth for each non-constant tensor after step 0.

    All finite elements are used. Large tensors are split into chunks that are evaluated in parallel,
    and the partial densities are summed.
    """

    def compute_partial_density(
        values: np.ndarray, n: int, minimum: float, maximum: float, bandwidth: float
    ) -> tuple:
        grid = minimum + np.arange(num_points) * (maximum - minimum) / num_points
        exponents = -0.5 * (np.subtract.outer(grid, values) / bandwidth) ** 2
        return (
            np.exp(exponents, out=exponents).sum(axis=1)
            / (n * bandwidth * math.sqrt(2 * math.pi)),
        )

    group_cols = [*DUMP_KEYS, "minimum", "maximum"]
    chunk_starts = sequence(lit(1), size("values"), lit(_ELEMENTS_PER_CHUNK))
    slices = transform(
        chunk_starts, lambda start: F.slice("values", start, _ELEMENTS_PER_CHUNK)
    )
    chunks = _filter_non_constant(select_recurrent_tensors(dumps), kind).select(
        *group_cols,
        "n",
        expr("sqrt(variance * n / (n - 1)) * pow(n, -0.2D) AS bandwidth"),
        posexplode(slices).alias("chunk", "piece"),
    )
    partial_densities = map_rows(
        repartition_by_input_size(
            chunks.dropDuplicates([*DUMP_KEYS, "chunk"]), *DUMP_KEYS, "chunk"
        ),
        compute_partial_density,
        reads=["piece", "n", "minimum", "maximum", "bandwidth"],
        returns="shares array<double>",
        keep=group_cols,
    )
    total_density = aggregate(
        collect_list("shares"),
        array_repeat(lit(0.0), num_points),
        lambda acc, partial: zip_with(acc, partial, lambda a, b: a + b),
    )
    curves = (
        repartition_by_input_size(partial_densities, *DUMP_KEYS)
        .groupBy(*group_cols)
        .agg(total_density.alias("densities"))
    )
    exploded = curves.select(
        *group_cols, posexplode_outer("densities").alias("point", "density")
    )
    return exploded.select(
        *DUMP_KEYS, "point", _grid_coordinate(num_points).alias("x"), "density"
    )
