"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumecast.calendars import Calendar, Folds, time_to_step
from plumecast.execution import materialize_by
from plumecast.forecasting.model import INPUTS, Channels
from plumecast.operators.panel import Panel, resample
from plumecast.operators.records import (
    LINE_KEYS,
    truncate_tracks,
    reindex_to_daily_calendar,
    explode_validation_errors,
    to_tracks,
    with_validation_errors,
)
from plumecast.operators.series import SERIES_KEYS
from plumecast.settings import FeatureSettings, SourceSettings
from plumecast.sources.channels import parse_records
from plumecast.sources.feature_files import (
    STORED_SERIES_KEYS,
    parse_sheet_lines,
    build_stored_series,
)
from plumecast.sources.readings import read_observations, read_source
from plumecast.sources.tables import read_table
from plumecast.storage import Folder


def load_daily_panel(
    spark: SparkSession, data_dir: str, date_range: Calendar | None = None
) -> Panel:
    """Load readings as daily means, optionally filtered to `date_range`."""
    observations = read_observations(spark, data_dir)
    if date_range:
        observations = observations.filter(
            time_to_step(col("day")).between(date_range.first, date_range.last)
        )
    return resample(observations)


def load_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the knots (observed points) of each daily series."""
    return load_daily_panel(spark, data_dir).series()


def load_daily_series_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Calendar]:
    """Load the knots of each daily series and the network-wide calendar in a single scan of the readings."""
    panel, calendar = load_daily_panel(spark, data_dir).materialized()
    return panel.series(), calendar


def load_source_series(
    spark: SparkSession, source: SourceSettings, settings: FeatureSettings
) -> tuple[DataFrame, Calendar]:
    """Load series knots and the calendar from `source`, using a feature run's targets and frequency."""
    observations, columns = read_source(spark, source, settings.targets)
    panel, calendar = resample(observations, settings.frequency, columns).materialized()
    return panel.series(), calendar


def load_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dense grid with one row per series and day, from the network's first reading to its last."""
    panel, calendar = load_daily_panel(spark, data_dir).materialized()
    return panel.cells(calendar)


def load_stored_tracks(spark: SparkSession, data_dir: str, folds: Folds) -> DataFrame:
    """Load each series' track, center and scale from the files written by previous feature runs."""
    files = read_table(spark, data_dir, "feature_files")
    series = reindex_to_daily_calendar(
        build_stored_series(files, parse_sheet_lines(files))
    )
    return to_tracks(
        series, [*STORED_SERIES_KEYS, *SERIES_KEYS, "center", "scale"], folds.horizon
    )


def load_stored_forecast_inputs(
    spark: SparkSession, data_dir: str, folds: Folds
) -> DataFrame:
    """Load stored series truncated at the first valid forecast origin, with covariates covering the horizon."""
    origin = folds.first_forecast_origin(col("last_observed"))
    return truncate_tracks(
        load_stored_tracks(spark, data_dir, folds), origin, ahead=folds.horizon
    )


def load_channel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_table(spark, data_dir, "channel_lines"))


def load_valid_channels(spark: SparkSession, data_dir: str, output: Folder) -> Channels:
    """Load the channel records in `data_dir` and filter them with `validate_channels`."""
    return validate_channels(load_channel_records(spark, data_dir), output)


def validate_channels(records: DataFrame, output: Folder) -> Channels:
    """Return valid train and test records, and write validation errors to the `inconsistent_lines` table in `output`."""
    validation_results = materialize_by(
        with_validation_errors(records, keep=INPUTS), *LINE_KEYS
    )
    output.write_table(
        "inconsistent_lines", explode_validation_errors(validation_results)
    )
    valid_df = validation_results.filter("size(problems) = 0")
    return Channels(
        valid_df.filter("channel = 'train'"),
        valid_df.filter("channel = 'test'"),
        ("dataset_id", "line_no"),
    )
