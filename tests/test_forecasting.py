"""Tests for the global forecasting models, evaluated on held-out data."""

import dataclasses
import datetime
import json

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from plumecast.operators.tensors import compute_step_statistics
from plumecast.plans import serving, sql
from plumecast.settings import MAX_SAMPLES
from plumecast.storage import published
from tests.building import network, to_readings, write_tables
from tests.comparing import assert_same_rows, run_sql

FORECAST_DAY = datetime.date(2019, 11, 17)
BOUNDS = ["low", "median", "high"]


def assert_ordered_and_finite(df):
    assert np.isfinite(df[BOUNDS]).all(axis=None) and (
        df[BOUNDS].diff(axis=1).iloc[:, 1:] >= 0
    ).all(axis=None)


def quantile_loss(df):
    errors = df[["actual"]].to_numpy() - df[BOUNDS].to_numpy()
    quantiles = np.array([0.1, 0.5, 0.9])
    return (
        2
        * np.maximum(quantiles * errors, (quantiles - 1) * errors).mean(axis=1).sum()
        / df.actual.abs().sum()
    )


def test_forecasts_use_per_request_history_and_confidence_level(spark, tmp_path):
    values = network()
    start = datetime.date(2019, 5, 1)
    later_day = FORECAST_DAY + datetime.timedelta(20)
    request_params = [
        (FORECAST_DAY, 60),
        (FORECAST_DAY, 95),
        (later_day, 80),
        (later_day, 100),
        (start, 80),
    ]
    requests = [
        (i, "a", "PM10", start, *params) for i, params in enumerate(request_params)
    ]

    def run_forecasts(name):
        data_dir = write_tables(
            tmp_path / name, readings=to_readings(values), forecast_requests=requests
        )
        return (
            serving.answer_forecast_requests(spark, data_dir)
            .orderBy("request_id", "horizon")
            .toPandas()
        )

    forecasts = run_forecasts("original")
    assert forecasts.request_id.value_counts().to_dict() == {0: 15, 1: 15, 2: 15}
    assert_ordered_and_finite(forecasts)
    interval_widths = (
        (forecasts.high - forecasts.low).groupby(forecasts.request_id).mean()
    )
    assert interval_widths[0] < interval_widths[2] < interval_widths[1]
    actual = values["a", "PM10"][forecasts.day].reset_index(drop=True)
    assert (forecasts["median"] - actual).abs().mean() < (
        values["a", "PM10"].median() - actual
    ).abs().mean()

    values[values.index > FORECAST_DAY] *= 2
    changed_forecasts = run_forecasts("changed")
    assert (
        changed_forecasts[:30].equals(forecasts[:30])
        and changed_forecasts["median"][30] > forecasts["median"][30]
    )


def test_serving_handles_late_starting_series_and_varying_sample_counts(
    spark, folder, tmp_path
):
    values = network()
    start = datetime.date(2019, 5, 1)
    day = datetime.date(2019, 12, 20)
    values.loc[values.index[:-20], "b_2"] = np.nan
    request_params = [
        ("b_2", day, 80, 7, "True"),
        ("b_2", FORECAST_DAY, 80, None, "True"),
        ("a", FORECAST_DAY, 90, 10_001, "True"),
        ("a", day, 80, 1, "true"),
        ("a", day, 80, 0, "True"),
        ("a", day, 50, 5, "True"),
        ("a", day, 80, MAX_SAMPLES + 1, "False"),
    ]
    requests = [
        (i, station, "PM10", start, *rest)
        for i, (station, *rest) in enumerate(request_params)
    ]
    data_dir = write_tables(
        tmp_path / "original", readings=to_readings(values), forecast_requests=requests
    )

    forecasts = serving.answer_forecast_requests(
        spark, data_dir, folder.path
    ).toPandas()
    assert_ordered_and_finite(forecasts)
    assert forecasts.request_id.value_counts().to_dict() == dict.fromkeys(range(4), 15)
    rejection_reasons = dict(published(folder).read_table("refusals").collect())
    assert rejection_reasons == {
        4: "too_few_paths",
        5: "bad_confidence",
        6: "too_many_paths",
    }
    assert forecasts.query("request_id < 2")["median"].between(25, 75).all()
    assert forecasts.query("request_id == 3").eval("low == high").all()

    saved_paths = published(folder).read_table("sample_paths").toArrow()
    paths = saved_paths.to_pandas()
    assert paths.groupby("request_id").sample_id.agg(set).tolist() == [
        set(range(n)) for n in (7, 100, 10_001)
    ]
    assert len(paths) == 15 * 10_108 and np.isfinite(paths.value).all()
    samples_by_horizon = paths.query("request_id == 2").groupby("horizon").value
    assert samples_by_horizon.nunique().min() > 9_900
    assert_allclose(
        samples_by_horizon.quantile(0.95),
        forecasts.query("request_id == 2").sort_values("horizon").high,
    )

    values[values.index > day] *= 3
    changed_dir = write_tables(
        tmp_path / "changed", readings=to_readings(values), forecast_requests=requests
    )
    assert_same_rows(
        serving.requested_sample_paths(spark, changed_dir, folder.path).toArrow(),
        saved_paths,
        tolerance=0,
    )
    assert dict(published(folder).read_table("refusals").collect()) == {
        4: "too_few_paths",
        5: "bad_confidence",
    }
