"""Scaling, rolling windows and anomaly signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lead, lit, transform

from plumecast.calendars import step_label_column
from plumecast.execution import repartition_for_memory, materialize, materialize_by
from plumecast.functions.numbers import denoised
from plumecast.operators.autoencoder import train_autoencoder
from plumecast.operators.interpolation import interpolate, with_values
from plumecast.operators.joint import (
    joint_signals,
    reconstructed_cells,
    residual_signals,
)
from plumecast.operators.panel import unpivot_observations
from plumecast.operators.rolling import rolling_power, rolling_sum
from plumecast.operators.scaling import (
    scaled,
    fit_exact_robust_scaler,
    fit_approx_robust_scaler,
    standardized,
    with_robust_scaler,
)
from plumecast.operators.series import (
    SERIES_KEYS,
    align_to_calendar,
    ordered_series_window,
    filter_by_min_span,
    unpack_series,
)
from plumecast.operators.tails import (
    network_totals,
    sketch_tail_scores,
    with_tail_scores,
    with_tail_signals,
)
from plumecast.operators.trend import with_trend_curve
from plumecast.plans.inputs import (
    load_daily_grid,
    load_daily_panel,
    load_daily_series,
    load_daily_series_and_calendar,
)
from plumecast.settings import AnomalySettings
from plumecast.sources.readings import read_observations
from plumecast.storage import output_folder, publishing


def robust_scaler_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each daily series' median and IQR to `scaler`, for scaling inputs and unscaling forecasts."""
    fitted = with_robust_scaler(load_daily_series(spark, data_dir))
    with publishing(output_folder(spark, output_dir, "scaler", data_dir)) as output:
        scaler = fitted.selectExpr(
            *SERIES_KEYS, "bigint(size(knots)) AS n_values", "center", "scale"
        )
        return output.write_table("scaler", scaler)


def scale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-series robust scaling and standard scaling to every daily value."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    scaled_columns = {
        "robust_scaled": scaled("value"),
        "standard_scaled": transform(standardized("value"), denoised),
    }
    columns = ["value", *scaled_columns]
    aligned = align_to_calendar(
        with_values(with_robust_scaler(series)).withColumns(scaled_columns),
        calendar,
        *columns,
    )
    return unpack_series(aligned, *columns).select(
        *SERIES_KEYS, step_label_column(), *columns
    )


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each series' raw measurements, for series too long to sort."""
    return fit_approx_robust_scaler(read_observations(spark, data_dir))


def exact_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of each series' raw measurements without sorting it or loading it into one task."""
    return fit_exact_robust_scaler(
        unpivot_observations(read_observations(spark, data_dir))
    )


def rolling_series_windows(
    spark: SparkSession, data_dir: str, width: int = 7, power: int = 2
) -> DataFrame:
    """Compute the rolling sum, rolling mean raised to `power`, and next-day value for each daily series."""
    return load_daily_grid(spark, data_dir).select(
        *SERIES_KEYS,
        step_label_column(),
        "value",
        rolling_sum("value", width).alias("rolling_sum"),
        rolling_power("value", width, power).alias("rolling_power"),
        lead("value").over(ordered_series_window()).alias("next_value"),
    )


def tail_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily value by its empirical tail probability within its series."""
    scored = with_tail_scores(
        load_daily_panel(spark, data_dir).cells().filter("value IS NOT NULL")
    )
    return scored.select(
        *SERIES_KEYS, step_label_column(), "left_share", "right_share", "score"
    )


def daily_tail_total(
    spark: SparkSession, data_dir: str, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Sum tail scores across all series per day and flag network-wide outlier days."""
    panel, calendar = load_daily_panel(spark, data_dir).materialized()
    scored = with_tail_scores(panel.cells().filter("value IS NOT NULL"))
    totals = network_totals(scored, calendar, settings.contamination)
    return totals.select(step_label_column(), "n_series", "total", "is_outlier")


def tail_anomaly_signals(
    spark: SparkSession, data_dir: str, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Compute tail anomaly signals from raw readings: resample, interpolate, scale, score, threshold and smooth."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    interpolated = with_robust_scaler(
        interpolate(repartition_for_memory(series, *SERIES_KEYS)), "filled"
    )
    long_df = unpack_series(
        align_to_calendar(interpolated, calendar, "filled").withColumn(
            "scaled", scaled("filled")
        ),
        "filled",
        "scaled",
    )
    return with_tail_signals(long_df, "filled", settings).select(
        *SERIES_KEYS,
        step_label_column(),
        "filled",
        "scaled",
        "score",
        "label",
        "score_smooth",
        "label_smooth",
    )


def approx_tail_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail probabilities and a tail score for every raw measurement, even in series too long to rank."""
    return sketch_tail_scores(read_observations(spark, data_dir))


def joint_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Score each day by its reconstruction error under a multivariate model of all series."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    signals = joint_signals(
        align_to_calendar(with_values(filter_by_min_span(series)), calendar, "value"),
        "value",
        calendar,
        settings,
    )
    return signals.select(
        step_label_column(), "score", "label", "score_smooth", "label_sum"
    )


def autoencoder_anomaly_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AnomalySettings = AnomalySettings(),
    horizon: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Flag days by a deep autoencoder's covariate reconstruction error, with each series' contribution.

    Publishes the smoothed daily signals to `joint_score` and `joint_label`, and the model weights to
    `series_weights` and `hidden_layers.json`.
    """
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    extended_calendar = calendar.extended(horizon)
    curves = with_trend_curve(
        interpolate(filter_by_min_span(series)),
        extended_calendar.last - col("last_step"),
    )
    vector = transform(
        standardized("curve"), lambda value: coalesce(denoised(value), lit(0.0))
    )
    vectors = materialize_by(
        align_to_calendar(curves, extended_calendar, "curve").select(
            *SERIES_KEYS, vector.alias("vector")
        ),
        *SERIES_KEYS,
    )

    model = train_autoencoder(
        vectors, extended_calendar.length, settings.autoencoder, seed
    )
    signals = materialize(
        residual_signals(vectors, model.patterns, extended_calendar, settings)
    )
    with publishing(
        output_folder(spark, output_dir, "autoencoder", data_dir)
    ) as output:
        for name, column in {
            "joint_score": "score_smooth",
            "joint_label": "label_sum",
        }.items():
            output.write_table(
                name, signals.select(step_label_column(), col(column).alias(name))
            )
        output.write_table("series_weights", model.series_weights)
        output.write_json(
            "hidden_layers.json", [layer.tolist() for layer in model.hidden]
        )

    # The signals have only one row per day, so they are small enough to broadcast.
    reconstructed = reconstructed_cells(
        vectors, model.patterns, extended_calendar
    ).join(broadcast(signals), "step")
    renamed = reconstructed.withColumnRenamed("vector", "standardized")
    return renamed.select(
        *SERIES_KEYS,
        step_label_column(),
        "standardized",
        "reconstructed",
        *signals.drop("step").columns,
    )
