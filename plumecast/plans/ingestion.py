"""Ingestion jobs for readings and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

from plumecast.execution import cached
from plumecast.operators.selection import first_arrivals
from plumecast.sinks.daily_means import (
    bootstrap_daily_means,
    merge_uploads,
    read_daily_means,
)
from plumecast.sources.readings import read_observations
from plumecast.sources.tables import read_table
from plumecast.sources.uploads import (
    select_invalid_lines,
    select_valid_lines,
    parse_uploads,
)
from plumecast.storage import output_folder, publishing


def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded CSV files into typed readings.

    Publishes valid lines to `readings` and invalid ones, with their rejection reason, to `quarantine`.
    """
    lines = parse_uploads(read_table(spark, data_dir, "csv_uploads"))
    with publishing(
        output_folder(spark, output_dir, "uploads", data_dir)
    ) as output, cached(lines):
        output.write_table("quarantine", select_invalid_lines(lines))
        return output.write_table("readings", select_valid_lines(lines).drop("day"))


def merge_uploads_into_daily_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally merge late-arriving CSV uploads into the daily means table.

    The first run bootstraps the table from the readings. Each run then merges unprocessed uploads in
    `batches` equal intervals of upload time, so an interruption loses at most one batch of work.
    Creates a new table if `output_dir` is not set.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    table = output_folder(spark, output_dir, "daily-means")
    bootstrap_daily_means(read_observations(spark, data_dir), table)

    epoch_seconds = expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', uploaded_at)"
    )
    uploads = read_table(spark, data_dir, "csv_uploads")
    min_seconds, max_seconds = uploads.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is not None:
        batch_id_column = floor(
            (epoch_seconds - min_seconds) * batches / (max_seconds - min_seconds + 1)
        )
        for batch_id in range(batches):
            merge_uploads(uploads.filter(batch_id_column == batch_id), table)
    return read_daily_means(table)


def first_reading_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by station and timestamp, keeping the earliest arrival."""
    return first_arrivals(read_observations(spark, data_dir))
