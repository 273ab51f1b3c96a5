"""Tests for job disk usage and per-task data volume. All readings are synthetic."""

import gzip
import json
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from plumecast import arrow, execution, streaming
from plumecast.operators.panel import aggregate_period_means
from plumecast.plans import covariates, ingestion, profiling, signals
from plumecast.settings import SmoothingSettings
from plumecast.sinks.daily_means import read_daily_means
from plumecast.sources.readings import read_observations
from plumecast.sources.tables import stream_table, table_path
from plumecast.storage import UpsertTable, tables
from tests.building import write_tables


def list_checkpoints(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return (
        set(Path(urlparse(checkpoint_dir).path).glob("rdd-*"))
        if checkpoint_dir
        else set()
    )


@pytest.fixture(scope="module")
def readings_dir(tmp_path_factory):
    """Write 84 daily readings for each of six stations and return the data directory."""
    rng = np.random.default_rng(0)
    timestamps = [
        f"{day}/{month}/2019 {day % 24}:00"
        for month in (1, 2, 3)
        for day in range(1, 29)
    ]
    rows = [
        (ts, f"s{station}", *rng.uniform(1, 9, 4).tolist())
        for ts in timestamps
        for station in range(6)
    ]
    return write_tables(
        tmp_path_factory.mktemp("readings"),
        readings=[(n, *row) for n, row in enumerate(rows)],
    )


def rows_per_file(df):
    return [pq.read_metadata(urlparse(path).path).num_rows for path in df.inputFiles()]


def test_upsert_splits_large_partition_across_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "_ROWS_PER_MERGE_TASK", 100)
    table = UpsertTable(
        folder, "key bigint, n bigint", ["key"], {"n": F.sum("n")}, least("key", lit(4))
    )
    for n_keys in (1000, 5):
        table.add(spark.range(n_keys).selectExpr("id AS key", "1L AS n"), {})
        assert max(rows_per_file(table.read())) < 200
    assert dict(table.read().collect()) == {key: 1 + (key < 5) for key in range(1000)}


@pytest.fixture
def twelve_parts(readings_dir, monkeypatch):
    """Lower the target partition size so the readings' single input split yields 12 partitions."""
    file_size = Path(table_path(readings_dir, "readings")).stat().st_size
    monkeypatch.setattr(execution, "_BYTES_PER_FINE_PART", file_size // 12 + 1)


def test_concordance_partitions_scale_with_input_size(
    spark, readings_dir, twelve_parts
):
    result = profiling.target_concordance(spark, readings_dir)
    assert (
        result.rdd.getNumPartitions() == 12
        and [row.n for row in result.collect()] == [84] * 36
    )


def test_map_rows_splits_large_output_into_batches(spark, monkeypatch):
    df = spark.range(1)
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
    map_fn = arrow.map_rows(
        df,
        lambda n: (np.full(2**17, n),),
        reads=["id"],
        returns="wide array<long>",
        keep=["id"],
    )
    batches = list(map_fn([pa.record_batch({"id": range(20)})]))
    assert [batch.num_rows for batch in batches] == [8, 8, 4]
    table = pa.Table.from_batches(batches)
    assert (
        table["id"].to_pylist()
        == [row[-1] for row in arrow.to_numpy(table["wide"])]
        == list(range(20))
    )


def test_correlation_partitions_scale_with_input_size(
    spark, readings_dir, twelve_parts
):
    result = profiling.target_correlations(spark, readings_dir)
    assert (
        result.rdd.getNumPartitions() == 12
        and [row.n for row in result.collect()] == [84] * 36
    )


def test_hourly_forecast_partitions_scale_with_input_size(
    spark, readings_dir, twelve_parts
):
    result = covariates.hourly_trend_season_forecast(spark, readings_dir)
    assert result.rdd.getNumPartitions() == 12 and len(result.collect()) == 24 * 15


def test_hourly_aggregation_repartitions_single_split(
    spark, readings_dir, twelve_parts
):
    hourly_df = aggregate_period_means(read_observations(spark, readings_dir), "H")
    assert hourly_df.rdd.getNumPartitions() == 12 and len(hourly_df.collect()) == 6 * 84


def test_smoothing_partitions_scale_with_input_size(spark, readings_dir, twelve_parts):
    result = covariates.smoothing_covariate(
        spark, readings_dir, SmoothingSettings(max_season=15, holdout=14)
    )
    assert result.rdd.getNumPartitions() == 12 and len(result.collect()) == 24 * (
        87 + 15
    )


def test_streaming_merge_splits_month_across_tasks(
    spark, readings_dir, folder, monkeypatch
):
    monkeypatch.setattr(tables, "_ROWS_PER_MERGE_TASK", 200)
    streaming.start_daily_means(
        stream_table(spark, readings_dir, "readings"), folder
    ).awaitTermination()
    row_counts = rows_per_file(read_daily_means(folder))
    assert sum(row_counts) == 24 * 84 and max(row_counts) < 400


def test_first_reading_partitions_scale_with_input_size(
    spark, readings_dir, twelve_parts
):
    result = ingestion.first_reading_per_timestamp(spark, readings_dir)
    assert (
        result.rdd.getNumPartitions() == 12
        and [row.copies for row in result.collect()] == [1] * 6 * 84
    )


def test_tail_signal_partitions_scale_with_input_size(
    spark, readings_dir, twelve_parts
):
    result = signals.tail_anomaly_signals(spark, readings_dir)
    assert result.rdd.getNumPartitions() == 12 and len(result.collect()) == 24 * 87


def test_single_split_is_repartitioned_before_daily_aggregation(
    spark, readings_dir, twelve_parts
):
    daily_df = aggregate_period_means(read_observations(spark, readings_dir))
    plan = daily_df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan.partition("Exchange hashpartitioning")[2]
    assert (
        daily_df.rdd.getNumPartitions() == 12
        and [row.n_0 for row in daily_df.collect()] == [1] * 6 * 84
    )


def test_streaming_aggregation_partitions_scale_with_batch_size(
    spark, readings_dir, folder, monkeypatch
):
    original_add = UpsertTable.add
    partition_counts = []

    def spy_add(table, changes, progress):
        partition_counts.append(changes.rdd.getNumPartitions())
        original_add(table, changes, progress)

    monkeypatch.setattr(UpsertTable, "add", spy_add)
    monkeypatch.setattr(streaming.means, "_READINGS_PER_TASK", 42)
    streaming.start_daily_means(
        stream_table(spark, readings_dir, "readings"), folder
    ).awaitTermination()
    assert (
        partition_counts == [12]
        and [row.n for row in read_daily_means(folder).collect()] == [1] * 24 * 84
    )
