"""Schemas and readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from plumecast.execution import spread
from plumecast.settings import SPECIES

SCHEMAS = {
    "readings": (
        "reading_id bigint, date_text string, station string, "
        "no2 double, o3 double, pm10 double, pm25 double, so2 double, co double"
    ),
    "species_readings": ", ".join(
        [
            "reading_id bigint, date_text string, station string",
            *(f"{name} double" for name in SPECIES),
        ]
    ),
    "csv_uploads": "upload_id bigint, uploaded_at timestamp_ntz, file_name string, content string",
    "feature_files": "run_id bigint, kind string, content string",
    "channel_lines": "dataset_id bigint, channel string, line_no bigint, line string",
    "attribution_bundles": "bundle_id bigint, station string, target string, first_day date, body string",
    "forecast_requests": (
        "request_id bigint, station string, target string, context_start date, forecast_day date, "
        "confidence int, num_samples int, add_samples string"
    ),
    "forecast_replies": "reply_id bigint, request_id bigint, body string",
    "training_jobs": (
        "job_name string, deployment_id bigint, created_at timestamp_ntz, status string, tuning_job string, "
        "objective string, output_path string, final_metrics array<struct<metric_name: string, metric_value: double>>"
    ),
    "saved_models": (
        "model_name string, deployment_id bigint, created_at timestamp_ntz, output_path string, model_data_url string"
    ),
    "tensor_dumps": "job_name string, tensor_name string, step bigint, shape array<int>, elements array<double>",
}

# Tables with a whole document per row: small on disk but expensive to process.
_DOCUMENT_TABLES = (
    "csv_uploads",
    "feature_files",
    "channel_lines",
    "attribution_bundles",
    "forecast_replies",
    "tensor_dumps",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or folder using its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in _DOCUMENT_TABLES else df


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in a landing folder or its subfolders."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(landing_dir)
    )
