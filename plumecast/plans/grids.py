"""Jobs that resample readings into regular time series on a shared calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plumecast.calendars import (
    Calendar,
    Folds,
    date_to_step,
    step_to_label,
    step_label_column,
)
from plumecast.operators.panel import (
    aggregate_period_means,
    resample,
    array_to_target_columns,
)
from plumecast.operators.profiles import build_series_catalog
from plumecast.operators.selection import select_by_name
from plumecast.operators.series import SERIES_KEYS
from plumecast.plans.inputs import load_daily_grid, load_daily_panel
from plumecast.settings import TARGETS
from plumecast.sinks.sheets import read_sheets, write_sheets
from plumecast.sources.readings import read_observations
from plumecast.storage import output_folder, publishing


def daily_series_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean and measurement count for each series on a shared, contiguous calendar."""
    return load_daily_grid(spark, data_dir).select(
        *SERIES_KEYS, step_label_column(), "value", "n"
    )


def hourly_station_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly means for each station on a shared, contiguous time index, with one column per target."""
    panel, calendar = resample(read_observations(spark, data_dir), "H").materialized()
    return panel.rows(calendar).select(
        "station", step_label_column("H"), *array_to_target_columns("values")
    )


def weekly_monthly_series_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly means for each series in a single scan, labelled by period end date."""
    daily_panel, _ = load_daily_panel(spark, data_dir).materialized()

    def build_grid(frequency: str) -> DataFrame:
        long_df = daily_panel.coarsened(frequency).cells(
            daily_panel.calendar(frequency)
        )
        return long_df.select(
            lit(frequency).alias("freq"),
            *SERIES_KEYS,
            step_label_column(frequency),
            "value",
            "n",
        )

    return build_grid("W").unionByName(build_grid("M"))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each daily series' name, category, date range and gaps, to assess what can be imputed and modelled."""
    panel = load_daily_panel(spark, data_dir)
    return build_series_catalog(panel.cells(), panel.targets).select(
        *SERIES_KEYS,
        "series_name",
        "primary_cat",
        "n_values",
        step_to_label(col("first_step")).alias("first_day"),
        step_to_label(col("last_step")).alias("last_day"),
        col("gap_steps").alias("gap_days"),
        "longest_gap",
    )


def dataset_windows(
    spark: SparkSession, data_dir: str, folds: Folds = Folds(), context_length: int = 90
) -> DataFrame:
    """Return the dataset size, date range and training cutoff, with each test fold's end and valid forecast origins."""
    period_means = aggregate_period_means(read_observations(spark, data_dir))
    first, last = col("first"), col("last")
    summary_df = period_means.selectExpr(
        "count(DISTINCT station) AS n_stations",
        "min(step) AS first",
        "max(step) AS last",
    )
    boundary_steps = {
        "first_day": first,
        "last_day": last,
        "extended_end": last + folds.horizon,
        "train_end": folds.train_end(last),
        "fold_end": folds.fold_end(last, col("fold")),
        "first_forecast_day": folds.first_forecast_origin(last),
        "last_context_start": folds.last_context_start(last, context_length),
    }
    folds_df = summary_df.filter("n_stations > 0").select("*", folds.numbers())
    return folds_df.select(
        "fold",
        "n_stations",
        (col("n_stations") * len(TARGETS)).alias("n_series"),
        (last - first + 1).cast("bigint").alias("n_days"),
        *(step_to_label(step).alias(name) for name, step in boundary_steps.items()),
    )


def select_series_by_name(
    spark: SparkSession,
    data_dir: str,
    include_pattern: str = "NO2_|PM10_",
    exclude_pattern: str | None = "_b",
    start: str = "2017-01-01",
    end: str = "2019-11-17",
) -> DataFrame:
    """Return daily values from `start` to `end` for series names matching `include_pattern` but not `exclude_pattern`."""
    long_df = (
        load_daily_panel(
            spark, data_dir, Calendar(date_to_step(start), date_to_step(end))
        )
        .cells()
        .filter("value IS NOT NULL")
    )
    return select_by_name(long_df, include_pattern, exclude_pattern).select(
        *SERIES_KEYS, step_label_column(), "series_name", "value"
    )


def export_wide_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one wide-format CSV of daily means per station to `sheets` and return the exported data."""
    panel, calendar = load_daily_panel(spark, data_dir).materialized()
    with publishing(output_folder(spark, output_dir, "sheets", data_dir)) as output:
        write_sheets(panel.rows(calendar), panel.targets, output / "sheets")
    return read_sheets(output / "sheets").select(
        *SERIES_KEYS, step_label_column(), "series_name", "value"
    )
