"""Test that streaming output matches batch output, even after a failure partway through a micro-batch."""

import functools

import pytest
from pyspark.errors import StreamingQueryException

from plumecast import streaming
from plumecast.plans.inputs import load_daily_series
from plumecast.plans.sql import inline_dependencies
from plumecast.sinks.daily_means import read_daily_means
from plumecast.sources.readings import read_observations
from plumecast.sources.tables import read_table, stream_table
from plumecast.storage import Journal
from tests import odd_rows
from tests.building import write_rows
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that streams a table as two files, crashing and restarting after the first sink commit."""
    original_append = Journal.append

    def commit_and_crash(*args, **kwargs):
        original_append(*args, **kwargs)
        raise ConnectionError

    def run_with_restart(table, start_query):
        rows = getattr(odd_rows, table)()
        landing_dir = tmp_path / "landing"
        write_rows(landing_dir / "first.parquet", table, rows[len(rows) // 3 :])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Journal, "append", commit_and_crash)
            start_query(stream_table(spark, str(landing_dir), table)).awaitTermination()
        write_rows(landing_dir / "second.parquet", table, rows[: len(rows) // 3])
        start_query(stream_table(spark, str(landing_dir), table)).awaitTermination()

    return run_with_restart


def test_daily_means(deliver, folder, odd_dir):
    deliver("readings", functools.partial(streaming.start_daily_means, output=folder))
    reference_sql = (
        "-- uses: daily_series_grid\nSELECT * FROM daily_series_grid WHERE n > 0"
    )
    assert_same_rows(
        read_daily_means(folder).toArrow(),
        run_sql(inline_dependencies(reference_sql), odd_dir),
    )


def test_tail_alerts(spark, deliver, folder, odd_dir):
    history_df = read_observations(spark, odd_dir)
    deliver(
        "csv_uploads",
        functools.partial(
            streaming.start_tail_alerts, history=history_df, output=folder
        ),
    )
    rows = streaming.read_tail_alerts(folder).collect()
    scores = {(row.upload_id, row.line_no, row.target): row[-3:] for row in rows}
    assert len(rows) == len(scores) == 18
    assert scores[1, 2, "NO2"] == (1, 1, False)
    assert scores[1, 4, "NO2"] == (4 / 5, 4 / 5, False)
    assert scores[1, 4, "O3"] == (1, 1, False)
    assert scores[1, 4, "PM2.5"] == (1, 1 / 5, False)
    assert scores[0, 2, "O3"] == (
        1,
        1 / (history_df.filter("station = 'a' AND o3 IS NOT NULL").count() + 1),
        True,
    )


def test_tensor_monitor(deliver, folder):
    deliver(
        "tensor_dumps", functools.partial(streaming.start_tensor_monitor, output=folder)
    )
    expected_stats = (6, 1250, pytest.approx(14 / 9), pytest.approx(1, abs=0.05), 500)
    assert list(
        map(tuple, sorted(streaming.read_tensor_monitor(folder).collect()))
    ) == [
        ("job", "gradient/net_lstm0_bias", "gradient", *expected_stats),
        ("job", "net_lstm0_weight", "weight", *expected_stats),
        ("other job", "net_lstm0_weight", "weight", 1, 0, None, None, 0),
    ]


def test_forecast_errors(spark, deliver, folder, odd_dir):
    static_dfs = {
        "requests": read_table(spark, odd_dir, "forecast_requests"),
        "series": load_daily_series(spark, odd_dir),
    }
    deliver(
        "forecast_replies",
        functools.partial(streaming.start_forecast_errors, output=folder, **static_dfs),
    )
    reference_sql = """-- uses: forecast_vs_actual
        SELECT target, horizon, count(*) AS n, sqrt(avg(pow(median - actual, 2))) AS rmse,
            avg(high - low) AS mean_width, avg(inside::INT) AS coverage
        FROM forecast_vs_actual WHERE actual + low + median + high IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        streaming.read_forecast_errors(folder).toArrow(),
        run_sql(inline_dependencies(reference_sql), odd_dir),
    )
