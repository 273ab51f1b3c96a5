"""Interpolation between the knots of a series. Values are never extrapolated beyond the first or last knot.

A *gap* is the interval after knot `i`, described by that knot's `step` and `value`, the distance `width` to the
next knot and the slope `secant` between them. Each method is a *curve*: an expression for the value `run` steps
into a gap. Curves are evaluated within the series' row and only in gaps, so no shuffle or sort is needed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from plumecast.arrow import map_rows
from plumecast.execution import evaluate_once
from plumecast.functions.arrays import array_sum, let, nulls
from plumecast.functions.numbers import FLOAT_TOLERANCE
from plumecast.operators.splines import natural_slopes, smoothing_spline
from plumecast.settings import FILL_METHODS

# A single polynomial through more knots than this oscillates too much to be useful (Runge's phenomenon).
MAX_GLOBAL_KNOTS = 20

Curve = Callable[[Column, Column], Column]


def interpolate(
    series: DataFrame, method: str = "linear", order: int = 3, into: str = "filled"
) -> DataFrame:
    """Interpolate `knots` into the array column `into`, with one value per step from the first knot to the last.

    `method` is a key of FILL_METHODS; `order` is the degree of `polynomial` and `spline`. The global polynomial
    methods `krogh` and `barycentric` leave gaps null in series with more than MAX_GLOBAL_KNOTS knots.
    """
    if method not in FILL_METHODS or order not in range(1, 6):
        raise ValueError(
            f"method must be one of {list(FILL_METHODS)} and order 1 to 5, not {method!r} and {order!r}"
        )
    prepared_df, curve = _prepare_curve(series, FILL_METHODS[method], order)
    return evaluate_once(prepared_df, into, _evaluate_curve(curve)).select(
        *series.columns, into
    )


def with_values(series: DataFrame) -> DataFrame:
    """Expand `knots` into the dense array column `value`, with nulls for missing steps."""

    def expand_segment(knot: Column, i: Column) -> Column:
        return array_prepend(nulls(coalesce(_width(i), lit(1)) - 1), knot["value"])

    return series.withColumn("value", flatten(transform("knots", expand_segment)))


def _prepare_curve(
    series: DataFrame, curve_name: str, order: int
) -> tuple[DataFrame, Curve]:
    """Return the series with any helper columns the named curve requires, along with the curve itself."""
    match curve_name:
        case "linear":
            return series, lambda gap, run: gap["value"] + gap["secant"] * run
        case "previous":
            return series, lambda gap, run: gap["value"]
        case "nearest":
            return series, _nearest
        case "quadratic":
            return series, partial(_local_polynomial, 2)
        case "local_polynomial":
            return series, partial(_local_polynomial, order)
        case "global_polynomial":
            return series, _global_polynomial
        case "monotone_cubic":
            return (
                evaluate_once(series, "slopes", _local_slopes(_monotone_slopes)),
                _hermite,
            )
        case "akima":
            return (
                evaluate_once(series, "slopes", _local_slopes(_akima_slopes)),
                _hermite,
            )
        case "natural_spline":
            return _solve(series, "slopes", natural_slopes), _hermite
    smoothed_df = _solve(series, "smoothed", partial(smoothing_spline, degree=order))
    return (
        smoothed_df,
        lambda gap, run: col("smoothed")[gap["step"] + run - col("first_step")],
    )


def _evaluate_curve(curve: Curve) -> Column:
    def interpolate_segment(knot: Column, i: Column) -> Column:
        width, value = _width(i), knot["value"]
        gap_fields = {
            "i": i,
            "step": knot["step"],
            "value": value,
            "width": width,
            "secant": _secant(i),
        }
        gap_struct = struct(*(field.alias(name) for name, field in gap_fields.items()))
        interpolated = let(
            gap_struct,
            lambda gap: transform(
                sequence(lit(1), width - 1), lambda run: curve(gap, run)
            ),
        )
        return when(width > 1, array_prepend(interpolated, value)).otherwise(
            array(value)
        )

    return flatten(transform("knots", interpolate_segment))


def _solve(series: DataFrame, into: str, solver: Callable) -> DataFrame:
    return map_rows(
        series.selectExpr(
            "*", "knots.step AS knot_steps", "knots.value AS knot_values"
        ),
        lambda steps, values: (solver(steps.astype(float), values),),
        reads=["knot_steps", "knot_values"],
        returns=f"{into} array<double>",
        keep=series.columns,
    )


def _step(i: Column) -> Column:
    return get("knots", i)["step"]


def _knot_value(i: Column) -> Column:
    return get("knots", i)["value"]


def _width(i: Column) -> Column:
    return _step(i + 1) - _step(i)


def _secant(i: Column) -> Column:
    return (_knot_value(i + 1) - _knot_value(i)) / _width(i)


def _nearest(gap: Column, run: Column) -> Column:
    return when(2 * run <= gap["width"], gap["value"]).otherwise(
        _knot_value(gap["i"] + 1)
    )


def _lagrange(points: Column, step: Column, offset: Column) -> Column:
    """Evaluate the Lagrange polynomial through `points` at `step`.

    Computing relative to `offset` keeps a constant series free of rounding error.
    """

    def compute_term(point: Column) -> Column:
        def compute_factor(other: Column) -> Column:
            return coalesce(
                try_divide(step - other["step"], point["step"] - other["step"]),
                lit(1.0),
            )

        return aggregate(
            points,
            point["value"] - offset,
            lambda product, other: product * compute_factor(other),
        )

    return offset + array_sum(points, compute_term)


def _local_polynomial(degree: int, gap: Column, run: Column) -> Column:
    step = gap["step"] + run
    candidates = transform(
        F.slice("knots", greatest(gap["i"] - degree, lit(0)) + 1, 2 * degree + 2),
        lambda knot: struct(
            F.abs(knot["step"] - step),
            knot["step"].alias("step"),
            knot["value"].alias("value"),
        ),
    )
    nearest_knots = F.slice(sort_array(candidates), 1, degree + 1)
    return let(nearest_knots, lambda points: _lagrange(points, step, gap["value"]))


def _global_polynomial(gap: Column, run: Column) -> Column:
    return when(
        size("knots") <= MAX_GLOBAL_KNOTS,
        _lagrange(col("knots"), gap["step"] + run, gap["value"]),
    )


def _hermite(gap: Column, run: Column) -> Column:
    """Evaluate the cubic Hermite polynomial for two knots' values and `slopes`, as a linear term plus a correction."""
    fraction = run / gap["width"]
    secant = gap["secant"]
    slopes = col("slopes")
    correction = (1 - fraction) * (slopes[gap["i"]] - secant) - fraction * (
        slopes[gap["i"] + 1] - secant
    )
    return gap["value"] + run * (secant + (1 - fraction) * correction)


def _local_slopes(slope_fn: Callable[[Column], Column]) -> Column:
    """Compute each knot's slope by applying `slope_fn` to the secants. With only two knots, both use their secant."""
    secants = transform(sequence(lit(0), size("knots") - 2), _secant)
    return when(size("knots") > 2, let(secants, slope_fn)).otherwise(
        array_repeat(_secant(lit(0)), 2)
    )


def _monotone_slopes(secants: Column) -> Column:
    """Compute slopes as weighted harmonic means of the secants, zero at local extrema (Fritsch and Butland, 1984)."""

    def interior_slope(i: Column) -> Column:
        left, right = secants[i - 1], secants[i]
        weight = (1 + _width(i) / (_step(i + 1) - _step(i - 1))) / 3
        return when(
            left * right > 0, try_divide(lit(1), weight / left + (1 - weight) / right)
        ).otherwise(0.0)

    def endpoint_slope(end_idx: Column, adjacent_idx: Column) -> Column:
        secant = secants[end_idx]
        slope = secant + (secant - secants[adjacent_idx]) * _width(end_idx) / (
            _width(end_idx) + _width(adjacent_idx)
        )
        sign = signum(secant)
        return sign * least(greatest(sign * slope, lit(0.0)), 3 * F.abs(secant))

    last_idx = size(secants) - 1
    interior_slopes = transform(sequence(lit(1), last_idx), interior_slope)
    return concat(
        array(endpoint_slope(lit(0), lit(1))),
        interior_slopes,
        array(endpoint_slope(last_idx, last_idx - 1)),
    )


def _akima_slopes(secants: Column) -> Column:
    """Average each knot's adjacent secants, weighting each by the slope change on the opposite side (Akima, 1970)."""

    def extrapolate(values: Column) -> Column:
        next_value = 2 * element_at(values, -1) - element_at(values, -2)
        return concat(array(2 * values[0] - values[1]), values, array(next_value))

    def compute_slopes(padded_secants: Column) -> Column:
        def compute_slope(knot: Column, i: Column) -> Column:
            a, b, c, d = (padded_secants[i + offset] for offset in range(4))
            left_delta = F.abs(b - a)
            right_delta = F.abs(d - c)
            total_delta = right_delta + left_delta
            return when(total_delta < FLOAT_TOLERANCE, (b + c) / 2).otherwise(
                (right_delta * b + left_delta * c) / total_delta
            )

        return transform("knots", compute_slope)

    return let(let(extrapolate(secants), extrapolate), compute_slopes)
