"""Univariate models whose estimates serve as covariates and baselines. Gaps are linearly interpolated first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from plumecast.calendars import Folds, step_to_label, step_label_column
from plumecast.operators.interpolation import interpolate
from plumecast.operators.panel import resample
from plumecast.operators.series import (
    SERIES_KEYS,
    align_to_calendar,
    filter_by_min_span,
    unpack_series,
)
from plumecast.operators.smoothing import (
    Coefficients,
    backtest_smoothing,
    score_seasons,
    with_estimates,
    with_smoothing_covariate,
)
from plumecast.operators.trend import (
    forecast_direct_multistep,
    forecast_trend,
    with_trend_curve,
)
from plumecast.plans.inputs import load_daily_series, load_daily_series_and_calendar
from plumecast.settings import SmoothingSettings, TrendSettings
from plumecast.sources.readings import read_observations


def holt_winters_forecast(
    spark: SparkSession,
    data_dir: str,
    season: int = 7,
    coefficients: Coefficients = Coefficients(),
    horizon: int = 15,
) -> DataFrame:
    """Return Holt-Winters fitted values (horizon 0) and forecasts for each series, using fixed coefficients."""
    filled_df = interpolate(
        filter_by_min_span(load_daily_series(spark, data_dir), 2 * season)
    ).withColumn("ahead", lit(horizon))
    estimates = with_estimates(
        filled_df, season, coefficients, keep=[*SERIES_KEYS, "first_step", "last_step"]
    )
    return unpack_series(
        estimates, "estimate", keep=[*SERIES_KEYS, "last_step"]
    ).select(
        *SERIES_KEYS,
        step_label_column(),
        expr("greatest(step - last_step, 0) AS horizon"),
        "estimate"
    )


def season_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    settings: SmoothingSettings = SmoothingSettings(),
    coefficients: Coefficients = Coefficients(),
) -> DataFrame:
    """Score candidate season lengths for each series by holdout error, using fixed smoothing coefficients."""
    scored_df = score_seasons(
        interpolate(load_daily_series(spark, data_dir)), settings, coefficients
    )
    return scored_df.select("*", inline("trials")).select(
        *SERIES_KEYS, "season", "n_train", "rmse"
    )


def best_season_selection(
    spark: SparkSession,
    data_dir: str,
    settings: SmoothingSettings = SmoothingSettings(),
) -> DataFrame:
    """Fit smoothing coefficients per series and season length, and flag each series' best season as `chosen`."""
    scored_df = score_seasons(interpolate(load_daily_series(spark, data_dir)), settings)
    return scored_df.select("*", inline("trials")).selectExpr(
        *SERIES_KEYS,
        "season",
        "n_train",
        "alpha",
        "beta",
        "gamma",
        "rmse",
        "season = best_season AS chosen"
    )


def smoothing_covariate(
    spark: SparkSession,
    data_dir: str,
    settings: SmoothingSettings = SmoothingSettings(),
    horizon: int = 15,
) -> DataFrame:
    """Return next-day smoothing estimates using each series' best season, up to `horizon` days past the calendar."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    extended_calendar = calendar.extended(horizon)
    model_columns = ["season", "alpha", "beta", "gamma"]
    smoothed_df = with_smoothing_covariate(
        interpolate(filter_by_min_span(series)), extended_calendar.last, settings
    )
    long_df = unpack_series(
        align_to_calendar(smoothed_df, extended_calendar, "covariate"),
        "covariate",
        keep=[*SERIES_KEYS, *model_columns],
    )
    return long_df.select(
        *SERIES_KEYS, step_label_column(), *model_columns, "covariate"
    )


def smoothing_backtest(
    spark: SparkSession,
    data_dir: str,
    folds: Folds = Folds(),
    season: int = 7,
    coefficients: Coefficients = Coefficients(),
) -> DataFrame:
    """Backtest seasonal smoothing (weekly by default) on rolling test folds as a baseline for trained forecasters."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    errors = backtest_smoothing(series, calendar.last, folds, season, coefficients)
    return errors.withColumn("origin", step_to_label(col("origin")))


def trend_season_covariate(
    spark: SparkSession,
    data_dir: str,
    settings: TrendSettings = TrendSettings(),
    horizon: int = 15,
) -> DataFrame:
    """Return each series' piecewise-linear trend plus weekly and yearly seasonality, to `horizon` days past the calendar."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    extended_calendar = calendar.extended(horizon)
    curves = with_trend_curve(
        interpolate(filter_by_min_span(series)),
        extended_calendar.last - col("last_step"),
        "D",
        settings,
    )
    long_df = unpack_series(
        align_to_calendar(curves, extended_calendar, "curve"), "curve"
    )
    return long_df.select(
        *SERIES_KEYS, step_label_column(), col("curve").alias("covariate")
    )


def trend_season_with_lags(
    spark: SparkSession, data_dir: str, lags: int = 7, min_days: int = 56
) -> DataFrame:
    """Return one-day-ahead estimates from trend, seasonality and autoregressive lags."""
    filled_df = interpolate(
        filter_by_min_span(load_daily_series(spark, data_dir), min_days)
    )
    curves = with_trend_curve(
        filled_df, lit(0), "D", TrendSettings(lags=lags), keep=[*SERIES_KEYS, "filled"]
    )
    long_df = unpack_series(curves, "filled", "curve").filter("curve IS NOT NULL")
    return long_df.select(
        *SERIES_KEYS, step_label_column(), "filled", col("curve").alias("estimate")
    )


def trend_season_multistep_forecast(
    spark: SparkSession,
    data_dir: str,
    lags: int = 7,
    horizon: int = 15,
    min_days: int = 56,
) -> DataFrame:
    """Forecast each daily series from trend, seasonality and lags, fitting a separate model per horizon."""
    filled_df = interpolate(
        filter_by_min_span(load_daily_series(spark, data_dir), min_days)
    )
    forecasts = forecast_direct_multistep(
        filled_df, horizon, "D", TrendSettings(lags=lags)
    )
    return forecasts.select(*SERIES_KEYS, "horizon", step_label_column(), "estimate")


def hourly_trend_season_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: TrendSettings = TrendSettings(),
    horizon: int = 15,
) -> DataFrame:
    """Forecast each hourly series from a trend with daily, weekly and yearly seasonality."""
    forecasts = forecast_trend(
        resample(read_observations(spark, data_dir), "H").series(),
        horizon,
        "H",
        settings,
    )
    return forecasts.select(*SERIES_KEYS, step_label_column("H"), "horizon", "estimate")
