"""Jobs that read the output files of previous feature runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumecast.calendars import Folds, step_to_label, step_label_column
from plumecast.execution import materialize
from plumecast.operators.records import (
    RECORD_COLUMNS,
    build_fold_records,
    build_training_records,
)
from plumecast.operators.series import SERIES_KEYS
from plumecast.operators.stored_views import recent_features, recent_run_features
from plumecast.plans.inputs import load_stored_forecast_inputs, load_stored_tracks
from plumecast.settings import ForecastSettings
from plumecast.sinks.records import write_records, write_requests
from plumecast.sources import feature_files
from plumecast.sources.feature_files import STORED_SERIES_KEYS
from plumecast.sources.feature_runs import FeatureRun
from plumecast.sources.tables import read_table
from plumecast.storage import Folder, output_folder, publishing


def load_feature_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all stored wide-format sheets, whose schemas vary by run, into one long-format table."""
    cells = feature_files.parse_sheet_cells(
        read_table(spark, data_dir, "feature_files")
    )
    return cells.select(
        "run_id", "kind", "position", *SERIES_KEYS, step_label_column(), "value"
    )


def load_series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's positional category map and scaler lists into a table keyed by series."""
    return feature_files.parse_series_metadata(
        read_table(spark, data_dir, "feature_files")
    )


def feature_view(
    spark: SparkSession, data_dir: str, days: int = 200, run_dir: str | None = None
) -> DataFrame:
    """Return the most recent days of each stored series in original units, with its covariate and anomaly signals.

    If `run_dir` is set, read the feature run published there instead. Its series have no run ID or position.
    """
    if run_dir:
        return recent_run_features(
            FeatureRun.published_in(Folder(spark, run_dir)), days
        )
    files = read_table(spark, data_dir, "feature_files")
    lines = materialize(feature_files.parse_sheet_lines(files))
    view = recent_features(
        feature_files.build_stored_series(files, lines),
        feature_files.aggregate_run_steps(lines),
        days,
    )
    return view.select(
        *STORED_SERIES_KEYS,
        *SERIES_KEYS,
        step_label_column(),
        "value",
        "covariate",
        "od_standardized",
        "joint_label"
    )


def training_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: Folds = Folds(),
) -> DataFrame:
    """Build one record per stored series, excluding the test folds, and publish complete records as JSON Lines."""
    records = build_training_records(load_stored_tracks(spark, data_dir, folds), folds)
    records = materialize(
        records.select(*STORED_SERIES_KEYS, *SERIES_KEYS, *RECORD_COLUMNS, "complete")
    )
    with publishing(
        output_folder(spark, output_dir, "training-records", data_dir)
    ) as output:
        write_records(records, output, [*STORED_SERIES_KEYS, *SERIES_KEYS])
    return records


def rolling_test_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: Folds = Folds(),
) -> DataFrame:
    """Build one expanding-window record per stored series and test fold, and publish complete records as JSON Lines."""
    keys = [*STORED_SERIES_KEYS, "fold", *SERIES_KEYS]
    end_day = step_to_label(col("end_step")).alias("end_day")
    records = build_fold_records(load_stored_tracks(spark, data_dir, folds), folds)
    records = materialize(records.select(*keys, end_day, *RECORD_COLUMNS, "complete"))
    with publishing(
        output_folder(spark, output_dir, "test-records", data_dir)
    ) as output:
        write_records(records, output, keys)
    return records


def forecast_request_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: Folds = Folds(),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Build an inference payload for each stored series, and publish complete payloads to `requests` as JSON."""
    forecast_day = step_to_label(col("end_step")).alias("forecast_day")
    payloads = load_stored_forecast_inputs(spark, data_dir, folds)
    payloads = materialize(
        payloads.select(
            *STORED_SERIES_KEYS, *SERIES_KEYS, forecast_day, *RECORD_COLUMNS, "complete"
        )
    )
    with publishing(output_folder(spark, output_dir, "requests", data_dir)) as output:
        write_requests(payloads, output / "requests", settings)
    return payloads
