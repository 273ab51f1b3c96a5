"""Test gap-filling methods against reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from plumecast.operators.interpolation import interpolate
from plumecast.operators.splines import smoothing_spline
from plumecast.plans import gaps
from plumecast.settings import FILL_METHODS
from tests import brute_force
from tests.brute_force import lagrange_interpolate, interpolate_with, knn_impute
from tests.building import network, fill_linear, wide


@pytest.mark.parametrize(
    "job, column, method",
    [
        (gaps.interpolate_cubic_spline, "filled", brute_force.natural_spline),
        (gaps.interpolate_monotone_cubic, "filled", brute_force.monotone_cubic),
        (gaps.interpolate_akima, "filled", brute_force.akima),
        (
            gaps.interpolate_local_polynomial,
            "filled_quadratic",
            brute_force.make_local_interpolator(3),
        ),
        (
            gaps.interpolate_local_polynomial,
            "filled_cubic",
            brute_force.make_local_interpolator(4),
        ),
    ],
)
def test_interpolation_matches_reference(spark, network_dir, job, column, method):
    result = job(spark, network_dir).toPandas()
    assert_allclose(wide(result, "value"), network())
    assert_allclose(
        wide(result, column), interpolate_with(method), rtol=1e-9, atol=1e-9
    )


def test_global_polynomial_skips_series_with_too_many_knots(spark, network_dir):
    result = gaps.interpolate_global_polynomial(spark, network_dir).toPandas()
    expected = interpolate_with(
        lambda x, y: lambda time: (
            lagrange_interpolate(x, y, time) if len(x) <= 20 else np.nan
        )
    )
    assert_allclose(wide(result, "filled"), expected, rtol=1e-8)
    assert (wide(result, "refused") == (network().count() > 20)).all(axis=None)


def test_all_fill_methods_on_linear_series(spark):
    knots = [(step, 2.0 * step) for step in (0, 1, 5, 6, 8, 9, 10)]
    series_df = spark.createDataFrame(
        [(0, knots)], "first_step int, knots array<struct<step: int, value: double>>"
    )
    expected_step_fills = {"previous": [2, 2, 2], "nearest": [2, 2, 10]}
    for curve, method in {
        curve: method for method, curve in FILL_METHODS.items()
    }.items():
        (row,) = interpolate(series_df, method, order=5).collect()
        assert_allclose(
            row.filled[2:5], expected_step_fills.get(curve, [4, 6, 8]), err_msg=method
        )
    with pytest.raises(ValueError):
        interpolate(series_df, "spline", order=6)


@pytest.mark.parametrize("degree", [1, 2, 3, 4, 5])
def test_smoothing_spline_outperforms_linear_interpolation_on_noisy_data(degree):
    rng = np.random.default_rng(0)
    time = np.arange(400.0)
    signal = np.sin(time / 20)
    observed = (rng.random(400) < 0.6) | np.isin(time, [0, 399])
    noisy = (signal + rng.normal(scale=0.3, size=400))[observed]
    smoothed = smoothing_spline(time[observed], noisy, degree)
    assert np.std((smoothed - signal)[~observed]) < 0.6 * np.std(
        (np.interp(time, time[observed], noisy) - signal)[~observed]
    )
    assert_allclose(
        smoothing_spline(time[observed], 1000 * noisy, degree),
        1000 * smoothed,
        atol=1e-6,
    )


def test_smoothing_spline_does_not_oversmooth_long_random_walk():
    rng = np.random.default_rng(0)
    time = np.arange(3000.0)
    walk = rng.normal(size=3000).cumsum()
    observed = (rng.random(3000) < 0.9) | np.isin(time, [0, 2999])
    smoothed = smoothing_spline(time[observed], walk[observed], 3)
    linear = np.interp(time, time[observed], walk[observed])
    assert np.std((smoothed - walk)[~observed]) < 1.1 * np.std(
        (linear - walk)[~observed]
    )


def test_smoothing_spline_job_preserves_values_and_fills_only_interior_gaps(
    spark, network_dir
):
    filled = wide(gaps.interpolate_smoothing_spline(spark, network_dir), "filled")
    assert_allclose(filled.where(network().notna()), network())
    assert filled.notna().equals(fill_linear(network()).notna())


def test_knn_imputation_matches_brute_force(spark, network_dir):
    result = gaps.knn_impute_days(spark, network_dir).toPandas()
    assert_allclose(wide(result, "value"), network())
    assert_allclose(wide(result, "imputed"), knn_impute(network()), rtol=1e-9)
