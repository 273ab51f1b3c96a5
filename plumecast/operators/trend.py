"""Per-series least-squares model with a piecewise-linear trend, Fourier seasonality and optional autoregression.

Uses the decomposition of Taylor and Letham (2018). The model is linear in its parameters, so a single
solve per series finds the optimum that gradient descent would only approximate.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from plumecast.arrow import map_batches, map_rows
from plumecast.execution import repartition_by_input_size, repartition_for_memory
from plumecast.operators.series import SERIES_KEYS, filter_by_min_span
from plumecast.settings import TrendSettings


class _Season(NamedTuple):
    name: str
    period: float
    harmonics: int
    automatic_above: int


class _Terms(NamedTuple):
    """Model terms to fit for a series, in addition to the intercept."""

    slope: bool = False
    changepoints: int = 0
    lags: int = 0
    seasons: tuple[_Season, ...] = ()


# Three harmonics of a 7-day period are equivalent to day-of-week dummy variables.
_SEASONS = {
    "H": (
        _Season("daily", 24, 6, 47),
        _Season("weekly", 168, 4, 335),
        _Season("yearly", 8766, 6, 17520),
    ),
    "D": (_Season("weekly", 7, 3, 13), _Season("yearly", 365.25, 6, 730)),
    "W": (_Season("yearly", 365.25 / 7, 6, 104),),
    "M": (_Season("yearly", 12, 6, 24),),
}

# Below four weeks of history, daily series get a mean-only model and `forecast_trend` skips series of any frequency.
_STEPS_PER_FOUR_WEEKS = {"H": 672, "D": 28, "W": 4, "M": 1}
_STEPS_PER_TERM, _STEPS_PER_LAG = 2, 4

_RANK_TOLERANCE = 1e-11


def with_trend_curve(
    series: DataFrame,
    horizon: Column,
    frequency: str = "D",
    settings: TrendSettings = TrendSettings(),
    keep: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the `keep` columns, `first_step` and a `curve` array fitted to `filled` and extended by `horizon` steps.

    With lags, the curve holds one-step-ahead estimates. It is null for the initial steps and is forecast
    recursively past the end of the series. Collinear terms, as in a constant series, are handled safely.

    Short series use only the terms their length supports: a slope given at least four steps, each seasonality
    with two full periods, one lag per four steps, and as many changepoints as leave two steps per term. Use
    `select_trend_terms` to inspect the selected terms.
    """

    def fit_batch(batch: list[np.ndarray], horizons: np.ndarray) -> Iterator[tuple]:
        lengths = [len(values) + int(steps) for values, steps in zip(batch, horizons)]
        return zip(
            map(_make_curve_fitter(frequency, settings, max(lengths)), batch, lengths)
        )

    return map_batches(
        series.withColumn("ahead", horizon),
        fit_batch,
        reads=["filled", "ahead"],
        returns="curve array<double>",
        keep=[*keep, "first_step"],
    )


def forecast_trend(
    series: DataFrame,
    horizon: int,
    frequency: str = "D",
    settings: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Forecast each sufficiently long series from its knots, returning an `estimate` per `horizon` and `step`.

    Gaps are linearly interpolated inside the task, so only the knots and the forecast are serialized between
    the JVM and Python. The filled series and its fitted curve are many times larger at hourly frequency.
    """

    def forecast_batch(
        batch_offsets: list[np.ndarray], batch_values: list[np.ndarray]
    ) -> Iterator[tuple]:
        fit_curve = _make_curve_fitter(
            frequency,
            settings,
            max(offsets[-1] for offsets in batch_offsets) + 1 + horizon,
        )
        for offsets, values in zip(batch_offsets, batch_values):
            filled = np.interp(np.arange(offsets[-1] + 1), offsets, values)
            yield (fit_curve(filled, len(filled) + horizon)[len(filled) :].copy(),)

    knots = repartition_for_memory(
        filter_by_min_span(series, _STEPS_PER_FOUR_WEEKS[frequency]), *SERIES_KEYS
    ).selectExpr(
        *SERIES_KEYS,
        "last_step",
        "transform(knots, knot -> knot.step - first_step) AS offsets",
        "knots.value"
    )
    keep = [*SERIES_KEYS, "last_step"]
    forecasts = map_batches(
        knots,
        forecast_batch,
        reads=["offsets", "value"],
        returns="estimates array<double>",
        keep=keep,
    )
    return _explode_horizons(forecasts)


def forecast_direct_multistep(
    series: DataFrame,
    horizon: int,
    frequency: str = "D",
    settings: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Forecast each series with a separate model per horizon, returning an `estimate` per `horizon` and `step`.

    The model for horizon h takes its lags from the latest `filled` values available h steps earlier, so estimates
    are never used as inputs. Falls back to the mean if a series is too short to give a training sample for h.
    """

    def forecast_batch(batch: list[np.ndarray]) -> Iterator[tuple]:
        build_design = _make_design_builder(
            frequency, settings, max(map(len, batch)) + horizon
        )
        for values in batch:
            terms, lags = build_design(len(values), len(values) + horizon)
            yield (
                np.array(
                    [
                        _forecast_at_horizon(terms, values, lags, h)
                        for h in range(1, horizon + 1)
                    ]
                ),
            )

    keep = [*SERIES_KEYS, "last_step"]
    repartitioned_df = repartition_by_input_size(series, *SERIES_KEYS)
    forecasts = map_batches(
        repartitioned_df,
        forecast_batch,
        reads=["filled"],
        returns="estimates array<double>",
        keep=keep,
    )
    return _explode_horizons(forecasts)


def select_trend_terms(
    series: DataFrame, frequency: str = "D", settings: TrendSettings = TrendSettings()
) -> DataFrame:
    """Return each non-empty series' length in `steps` and the model terms it supports, limited by `settings`."""

    def describe_terms(steps: int) -> tuple:
        terms = _supported_terms(int(steps), frequency, settings)
        return (
            terms.slope,
            terms.changepoints,
            terms.lags,
            ",".join(season.name for season in terms.seasons),
        )

    spans = filter_by_min_span(series).withColumn(
        "steps", col("last_step") - col("first_step") + 1
    )
    output_schema = "slope boolean, changepoints int, lags int, seasons string"
    return map_rows(
        spans,
        describe_terms,
        reads=["steps"],
        returns=output_schema,
        keep=[*SERIES_KEYS, "steps"],
    )


def _explode_horizons(forecasts: DataFrame) -> DataFrame:
    exploded_df = forecasts.select(*SERIES_KEYS, "last_step", posexplode("estimates"))
    return exploded_df.selectExpr(
        *SERIES_KEYS,
        "last_step + pos + 1 AS step",
        "pos + 1 AS horizon",
        "col AS estimate"
    )


def _supported_terms(n_train: int, frequency: str, settings: TrendSettings) -> _Terms:
    if n_train < max(
        settings.min_steps,
        _STEPS_PER_FOUR_WEEKS["D"] if frequency == "D" else 2 * _STEPS_PER_TERM,
    ):
        return _Terms()
    modes = {season: getattr(settings, season.name) for season in _SEASONS[frequency]}
    seasons = tuple(
        s
        for s, mode in modes.items()
        if mode == "on" or (mode == "auto" and n_train > s.automatic_above)
    )
    lags = min(settings.lags, n_train // _STEPS_PER_LAG)
    max_changepoints = (
        (n_train - lags) // _STEPS_PER_TERM
        - 2
        - sum(2 * season.harmonics for season in seasons)
        - lags
    )
    return _Terms(
        True, max(0, min(settings.changepoints, max_changepoints)), lags, seasons
    )


def _make_design_builder(
    frequency: str, settings: TrendSettings, max_length: int
) -> Callable[[int, int], tuple[np.ndarray, int]]:
    """Return a function that builds a series' design matrix and lag count, caching Fourier terms across series."""
    get_fourier_terms = cache(partial(_fourier_terms, length=max_length))

    def build_design(n_train: int, length: int) -> tuple[np.ndarray, int]:
        terms = _supported_terms(n_train, frequency, settings)
        if not terms.slope:
            return np.ones((1, length)), 0
        trend = _trend_terms(
            n_train, length, terms.changepoints, settings.changepoint_range
        )
        return (
            np.vstack(
                [
                    trend,
                    *(
                        get_fourier_terms(season)[:, :length]
                        for season in terms.seasons
                    ),
                ]
            ),
            terms.lags,
        )

    return build_design


def _make_curve_fitter(
    frequency: str, settings: TrendSettings, max_length: int
) -> Callable[[np.ndarray, int], np.ndarray]:
    """Return a function that fits a series and produces a curve of the requested length."""
    build_design = _make_design_builder(frequency, settings, max_length)

    def fit_curve(values: np.ndarray, length: int) -> np.ndarray:
        terms, lags = build_design(len(values), length)
        if len(terms) == 1:
            return np.full(length, values.mean())
        return (
            _fit_with_lags(terms, values, lags, settings.lag_overshoot)
            if lags
            else _fit(terms, values)
        )

    return fit_curve


def _fourier_terms(season: _Season, length: int) -> np.ndarray:
    phases = (
        np.outer(np.arange(1, season.harmonics + 1), np.arange(length)) % season.period
    )
    angles = 2 * np.pi * phases / season.period
    return np.vstack([np.sin(angles), np.cos(angles)])


def _trend_terms(
    n_train: int, length: int, changepoints: int, changepoint_range: float
) -> np.ndarray:
    time = np.arange(length) / (n_train - 1)
    changepoint_times = (
        changepoint_range * np.arange(changepoints + 1) / (changepoints + 1)
    )
    return np.vstack(
        [np.ones(length), np.maximum(0, time - changepoint_times[:, None])]
    )


def _fit(terms: np.ndarray, values: np.ndarray) -> np.ndarray:
    train_terms = terms[:, : len(values)]
    mean = values.mean()
    gram_inverse = np.linalg.pinv(
        train_terms @ train_terms.T, rcond=1e-13, hermitian=True
    )
    weights = gram_inverse @ (train_terms @ (values - mean))
    # One step of iterative refinement recovers the precision lost by solving the normal equations.
    weights += gram_inverse @ (train_terms @ (values - mean - weights @ train_terms))
    return mean + weights @ terms


def _fit_with_lags(
    terms: np.ndarray, values: np.ndarray, lags: int, overshoot: float
) -> np.ndarray:
    n_train, length = len(values), terms.shape[1]
    mean = values.mean()
    scale = np.abs(values).max() or 1.0
    normalized = np.pad((values - mean) / scale, (0, length - n_train))
    design = np.hstack(
        [terms[:, lags:n_train].T, sliding_window_view(normalized[: n_train - 1], lags)]
    )
    weights = np.linalg.lstsq(design, normalized[lags:n_train], rcond=_RANK_TOLERANCE)[
        0
    ]
    margin = overshoot * (np.ptp(normalized) or 1.0)
    lower = normalized.min() - margin
    upper = normalized.max() + margin
    for step in range(n_train, length):
        normalized[step] = np.clip(
            np.concatenate([terms[:, step], normalized[step - lags : step]]) @ weights,
            lower,
            upper,
        )
    return mean + scale * np.concatenate(
        [np.full(lags, np.nan), design @ weights, normalized[n_train:]]
    )


def _forecast_at_horizon(
    terms: np.ndarray, values: np.ndarray, lags: int, horizon: int
) -> float:
    mean = values.mean()
    scale = np.abs(values).max() or 1.0
    normalized = (values - mean) / scale
    steps = np.r_[
        horizon + lags - 1 if lags else 0 : len(values), len(values) - 1 + horizon
    ]
    design = np.hstack(
        [terms[:, steps].T, normalized[steps[:, None] - horizon - np.arange(lags)]]
    )
    return (
        mean
        + scale
        * design[-1]
        @ np.linalg.lstsq(design[:-1], normalized[steps[:-1]], rcond=_RANK_TOLERANCE)[0]
    )
