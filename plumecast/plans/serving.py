"""Validate and serve user forecast requests, and parse replies from a hosted forecaster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, get, lit, when

from plumecast.calendars import Calendar, Folds, step_label_column
from plumecast.execution import repartition_by_input_size, materialize, shuffle_join
from plumecast.forecasting.history import history_until, request_records
from plumecast.forecasting.model import Forecaster
from plumecast.operators import requests
from plumecast.operators.interpolation import interpolate, with_values
from plumecast.operators.metrics import BOUNDS, interval_levels
from plumecast.operators.scaling import unscale, unscale_bounds
from plumecast.operators.series import SERIES_KEYS
from plumecast.operators.trend import with_trend_curve
from plumecast.plans.inputs import load_daily_series, load_daily_series_and_calendar
from plumecast.settings import MAX_SAMPLES, TARGETS, ForecastSettings, TrainingSettings
from plumecast.sinks.by_series import write_by_series
from plumecast.sources.replies import parse_replies
from plumecast.sources.tables import read_table
from plumecast.storage import Folder, output_folder, publishing

_SAMPLES_REQUESTED_FILTER = "add_samples = 'True'"


def _load_matched_replies(
    spark: SparkSession, data_dir: str, series: DataFrame, with_samples: bool = False
) -> DataFrame:
    replies = parse_replies(
        read_table(spark, data_dir, "forecast_replies"), with_samples
    )
    return requests.match_replies(
        replies,
        requests.resolve_requests(
            read_table(spark, data_dir, "forecast_requests"), series
        ),
    )


def _load_forecasts_with_actuals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Calendar]:
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    forecasts = requests.explode_forecasts(
        _load_matched_replies(spark, data_dir, series)
    )
    return requests.with_actuals(forecasts, requests.extract_actuals(series)), calendar


def _prepare_model_and_records(
    requests_df: DataFrame,
    data_dir: str,
    output: Folder,
    folds: Folds,
    training: TrainingSettings,
    seed: int,
    most_paths: int | None,
) -> tuple[Forecaster, DataFrame]:
    """Return the global model and one input record per valid request, writing rejected requests to `refusals`.

    To avoid leaking data from after a request's forecast day, the model is trained only up to the earliest
    valid forecast origin, and each request is scaled using its own history.
    """
    series, calendar = load_daily_series_and_calendar(
        requests_df.sparkSession, data_dir
    )
    rejection_reason = (
        when(col("status") != "ok", col("status"))
        .when(col("num_samples") < 1, "too_few_paths")
        .when(col("num_samples") > lit(most_paths), "too_many_paths")
    )
    with_defaults = requests_df.fillna({"num_samples": ForecastSettings().samples})
    validated = requests.validate_requests(
        with_defaults, series, calendar, folds, training.context_length
    )
    validated = materialize(
        validated.select(*requests_df.columns, rejection_reason.alias("reason"))
    )
    output.write_table(
        "refusals",
        validated.filter("reason IS NOT NULL").select("request_id", "reason"),
    )

    targets = list(TARGETS)
    cutoff = folds.first_forecast_origin(calendar.last)
    history = history_until(series, targets, calendar, cutoff, folds.horizon)
    records = request_records(
        validated.filter("reason IS NULL"), series, targets, calendar, history
    )
    return history.learn(training, seed), records


def _forecast_day() -> Column:
    return date_add("forecast_day", "horizon").alias("day")


def _generate_sample_paths(
    model: Forecaster, records: DataFrame, seed: int
) -> DataFrame:
    paths = model.sample_paths(
        records.filter(_SAMPLES_REQUESTED_FILTER),
        ["request_id"],
        col("num_samples"),
        seed,
    )
    value = unscale(col("sample")).alias("value")
    return paths.select(
        "request_id", "sample_id", "horizon", *SERIES_KEYS, _forecast_day(), value
    )


def validate_forecast_requests(
    spark: SparkSession, data_dir: str, folds: Folds = Folds(), context_length: int = 90
) -> DataFrame:
    """Validate each request against the known series and allowed dates, and derive its quantile levels."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    requests_df = read_table(spark, data_dir, "forecast_requests")
    validated = requests.validate_requests(
        requests_df, series, calendar, folds, context_length
    )
    return validated.select(
        "request_id", "status", "low_level", "high_level", "n_values"
    )


def answer_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: Folds = Folds(),
    training: TrainingSettings = TrainingSettings(),
    seed: int = 0,
) -> DataFrame:
    """Run batch inference for all valid requests, using each request's confidence level and sample count.

    Publishes quantiles to `answers`, the underlying paths to `sample_paths` when requested, and rejection
    reasons to `refusals`. A request is rejected if it is invalid or its sample count is outside [1, MAX_SAMPLES].
    """
    with publishing(output_folder(spark, output_dir, "answers", data_dir)) as output:
        requests_df = read_table(spark, data_dir, "forecast_requests")
        model, records = _prepare_model_and_records(
            requests_df, data_dir, output, folds, training, seed, MAX_SAMPLES
        )
        records, levels = materialize(records), interval_levels(col("confidence"))
        output.write_table("sample_paths", _generate_sample_paths(model, records, seed))
        quantiles = model.quantiles(
            records, ["request_id"], levels, col("num_samples"), seed
        )
        columns = [
            "request_id",
            "horizon",
            *SERIES_KEYS,
            _forecast_day(),
            *unscale_bounds(),
        ]
        return output.write_table("answers", quantiles.select(*columns))


def requested_sample_paths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: Folds = Folds(),
    training: TrainingSettings = TrainingSettings(),
    seed: int = 0,
) -> DataFrame:
    """Generate sample paths for every valid request that asks for them, with no limit on the sample count.

    Publishes the paths to `sample_paths`, and rejected sample requests with their reasons to `refusals`.
    """
    with publishing(
        output_folder(spark, output_dir, "requested-paths", data_dir)
    ) as output:
        requests_df = read_table(spark, data_dir, "forecast_requests").filter(
            _SAMPLES_REQUESTED_FILTER
        )
        model, records = _prepare_model_and_records(
            requests_df, data_dir, output, folds, training, seed, most_paths=None
        )
        return output.write_table(
            "sample_paths", _generate_sample_paths(model, records, seed)
        )


def mark_context_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full series for each request, with its selected context window flagged."""
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    flagged = requests.mark_context(
        read_table(spark, data_dir, "forecast_requests"), series, calendar
    )
    return flagged.select(
        "request_id", step_label_column(), "value", "selected", "value_selected"
    )


def publish_forecast_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse replies into dated forecasts in each series' original units.

    Publishes the results to `forecasts`, and invalid replies with their rejection reasons to `quarantine`.
    """
    matched = materialize(
        _load_matched_replies(spark, data_dir, load_daily_series(spark, data_dir))
    )
    columns = [
        "reply_id",
        "horizon",
        "request_id",
        *SERIES_KEYS,
        step_label_column(),
        *BOUNDS,
    ]
    with publishing(output_folder(spark, output_dir, "replies", data_dir)) as output:
        output.write_table(
            "quarantine",
            matched.filter("reason IS NOT NULL").select(
                "reply_id", "request_id", "reason"
            ),
        )
        return output.write_table(
            "forecasts", requests.explode_forecasts(matched).select(*columns)
        )


def series_forecast_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 15
) -> DataFrame:
    """Return each series' latest parsed forecast with its actuals and trend-season covariate.

    Publishes the result to `current_forecasts`. Use `sinks.by_series.read_series` to read a single series.
    """
    series, calendar = load_daily_series_and_calendar(spark, data_dir)
    latest = requests.get_latest_replies(_load_matched_replies(spark, data_dir, series))
    interpolated = with_values(
        interpolate(
            shuffle_join(
                repartition_by_input_size(series, *SERIES_KEYS), latest, SERIES_KEYS
            )
        )
    )
    curves = with_trend_curve(
        interpolated,
        calendar.last + horizon - col("last_step"),
        keep=[*latest.columns, "value"],
    )
    forecasts = requests.explode_forecasts(
        curves,
        actual=lambda step: get("value", step - col("first_step")),
        covariate=lambda step: get("curve", step - col("first_step")),
    )
    view = forecasts.select(
        *SERIES_KEYS,
        step_label_column(),
        "reply_id",
        "horizon",
        "confidence",
        *BOUNDS,
        "actual",
        "covariate",
    )
    with publishing(
        output_folder(spark, output_dir, "current-forecasts", data_dir)
    ) as output:
        return write_by_series(view, output, "current_forecasts")


def reply_subrange_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles from the replies' sample paths for every day and date range in the horizon."""
    matched = _load_matched_replies(
        spark, data_dir, load_daily_series(spark, data_dir), with_samples=True
    )
    return requests.compute_subrange_quantiles(matched)


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed forecast and its prediction interval with the actual value for that day."""
    forecasts, calendar = _load_forecasts_with_actuals(spark, data_dir)
    return forecasts.filter(
        f"step BETWEEN {calendar.first} AND {calendar.last}"
    ).select(
        "reply_id",
        "horizon",
        *SERIES_KEYS,
        step_label_column(),
        *BOUNDS,
        "actual",
        "inside",
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE, mean weighted quantile loss and interval coverage of each series' forecasts."""
    return requests.compute_error_metrics(
        _load_forecasts_with_actuals(spark, data_dir)[0]
    )
