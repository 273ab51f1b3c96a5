"""Data profiling jobs for exploratory analysis before modelling."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, posexplode

from plumecast.calendars import step_label_column
from plumecast.execution import repartition_by_input_size, materialize
from plumecast.functions.arrays import sample_indices
from plumecast.operators import profiles
from plumecast.operators.concordance import concordance
from plumecast.operators.features import build_covariates
from plumecast.operators.panel import array_to_target_columns
from plumecast.operators.series import SERIES_KEYS, unpack_series
from plumecast.plans.inputs import load_daily_panel, load_source_series
from plumecast.settings import FeatureSettings, SourceSettings
from plumecast.sources.feature_runs import FeatureRun
from plumecast.sources.tables import read_table, table_path
from plumecast.storage import Folder, output_folder, publishing

_STATISTICS = (
    "mean",
    "sd",
    "minimum",
    "q1",
    "median",
    "q3",
    "maximum",
    "skewness",
    "kurtosis",
)
_MEASURES = ("no2", "o3", "pm10", "pm25", "so2", "co")


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily series: completeness, distinct count, mode, moments and quartiles."""
    panel, calendar = load_daily_panel(spark, data_dir).materialized()
    profile_df = profiles.profile_series(panel.series()).withColumn(
        "n_missing", calendar.length - col("n_values")
    )
    return profile_df.select(
        *SERIES_KEYS,
        "n_values",
        "n_missing",
        "n_distinct",
        "n_zeros",
        "mode",
        *_STATISTICS,
    )


def covariate_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
    bins: int = 50,
) -> DataFrame:
    """Profile each covariate: zero and negative counts, moments, quartiles and within-station correlations.

    Reads covariates from the feature run published in `run_dir` if given. Otherwise, builds them from the
    readings as a feature run with `settings` would. Also publishes a `histograms` table.
    """
    if run_dir:
        run = FeatureRun.published_in(Folder(spark, run_dir))
        settings, covariates = run.settings, run.series("covariate")
    else:
        source = SourceSettings(table_path(data_dir, "readings"))
        covariates = build_covariates(
            *load_source_series(spark, source, settings), settings
        )
    covariates = materialize(covariates)
    with publishing(
        output_folder(spark, output_dir, "covariate-profile", data_dir)
    ) as output:
        long_df = unpack_series(
            repartition_by_input_size(covariates, *SERIES_KEYS), "covariate"
        ).withColumnRenamed("covariate", "value")
        output.write_table("histograms", profiles.histograms(long_df, bins))

    corr_columns = {
        target: "corr_" + re.sub(r"\W", "", column.lower())
        for target, column in settings.targets.items()
    }
    correlations = profiles.with_station_correlations(
        covariates, "covariate", corr_columns
    )
    profile_df = profiles.profile_series(
        correlations, "covariate", keep=[*SERIES_KEYS, *corr_columns.values()]
    )
    return profile_df.select(
        *SERIES_KEYS,
        "n_values",
        "n_zeros",
        "n_negative",
        *_STATISTICS,
        *corr_columns.values(),
    )


def series_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram for each daily series over its own value range."""
    return profiles.histograms(load_daily_panel(spark, data_dir).cells(), bins)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear correlation, rank correlation and redundancy distance per station and target pair."""
    panel = load_daily_panel(spark, data_dir)
    return profiles.compute_correlations(panel.rows(), panel.targets)


def target_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concordant and discordant day pairs and compute Kendall's tau-b per station and target pair."""
    panel = load_daily_panel(spark, data_dir)
    return concordance(panel.rows(), panel.targets)


def station_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's daily table: missing values and complete, empty and duplicate days."""
    panel, calendar = load_daily_panel(spark, data_dir).materialized()
    return profiles.summarize_stations(
        panel.rows(), len(panel.targets), calendar.length
    )


def sample_profile_days(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 0
) -> DataFrame:
    """Take a seeded, chronologically ordered sample of days, shared by all stations, for faster profiling."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
    panel, calendar = load_daily_panel(spark, data_dir).materialized()
    offsets = sample_indices(
        lit(calendar.length), round(fraction * calendar.length), lit(seed)
    )
    # Small enough to broadcast: at most one row per calendar day.
    sampled_days = spark.range(1).select(posexplode(offsets))
    sampled_days = sampled_days.selectExpr(
        "pos + 1 AS position", f"col + {calendar.first} AS step"
    )
    sampled_df = panel.rows(calendar).join(broadcast(sampled_days), "step")
    return sampled_df.select(
        "station", "position", step_label_column(), *array_to_target_columns("values")
    )


def approx_readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement column across all raw readings, with approximate distinct counts and percentiles."""
    return profiles.compute_approx_profile(
        read_table(spark, data_dir, "readings"), _MEASURES
    )
