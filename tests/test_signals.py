"""Test joint anomaly scores, sketches and exact ranks against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from plumecast.operators.ranking import HistoryRanks
from plumecast.plans import profiling, signals
from plumecast.settings import TARGETS
from plumecast.sources.tables import table_path
from tests.brute_force import reconstruction_errors
from tests.building import network, write_tables

CELL_COLUMNS = ["station", "target", "value"]


def test_joint_scores_match_three_component_pca_reconstruction_error(
    spark, network_dir
):
    result = (
        signals.joint_anomaly_scores(spark, network_dir).toPandas().sort_values("day")
    )
    scores = pd.Series(reconstruction_errors(network()))
    labels = scores > scores.quantile(0.95) + 1e-9
    smoothed = scores.rolling(3).mean()
    assert_allclose(result.score, scores, atol=1e-9)
    assert_allclose(result.label, labels)
    assert_allclose(result.score_smooth, smoothed.fillna(smoothed.mean()), atol=1e-9)
    assert_allclose(result.label_sum, labels.rolling(3).sum().fillna(0))


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    """Write readings for one large and two small stations, with continuous, tied, constant and missing values."""
    rng = np.random.default_rng(0)
    stations = ["busy"] * 12_000 + ["small"] * 7 + ["single"]
    constant_values = 5.0, np.nan, np.inf, 1.0
    rows = [
        (
            i,
            f"{i % 28 + 1}/1/2019",
            station,
            rng.lognormal(),
            -float(rng.poisson(3)),
            *constant_values,
        )
        for i, station in enumerate(stations)
    ]
    return write_tables(tmp_path_factory.mktemp("feed"), readings=rows)


def assert_rank_within_bound(values, estimate, level):
    assert (values < estimate).sum() <= (level + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (level - 0.001) * len(values) - 1


def test_approx_quartiles_are_within_rank_error_bound(spark, feed_dir):
    readings = pd.read_parquet(table_path(feed_dir, "readings"))
    rows = signals.approx_robust_scaler(spark, feed_dir).collect()
    assert len(rows) == 9
    for row in rows:
        values = readings.loc[readings.station == row.station, TARGETS[row.target]]
        assert row.n == len(values) and row.scale == (row.q3 - row.q1 or 1)
        for estimate, level in ((row.q1, 0.25), (row.center, 0.5), (row.q3, 0.75)):
            assert_rank_within_bound(values, estimate, level)


def test_approx_tail_probabilities_are_accurate_and_monotonic(spark, feed_dir):
    result = signals.approx_tail_scores(spark, feed_dir).toPandas().sort_values("value")
    assert (
        len(result) == 3 * 12_008
        and not result.duplicated(["reading_id", "target"]).any()
    )
    for _, series in result.groupby(["station", "target"]):
        assert_allclose(
            series.left_share,
            series.value.rank(method="max", pct=True),
            atol=0.001,
            rtol=0,
        )
        assert_allclose(
            series.right_share,
            (-series.value).rank(method="max", pct=True),
            atol=0.001,
            rtol=0,
        )
        assert (
            series.left_share.is_monotonic_increasing
            and series.right_share.is_monotonic_decreasing
        )
        assert (
            series[["left_share", "right_share"]]
            .stack()
            .between(1 / len(series), 1)
            .all()
        )
        left = -np.log(series.left_share)
        right = -np.log(series.right_share)
        skew_score = {1: right, -1: left, 0: left + right}[
            np.sign(((series.value - series.value.mean()) ** 3).sum())
        ]
        assert_allclose(
            series.score, np.maximum(skew_score, (left + right) / 2), atol=1e-9
        )


def test_readings_profile_has_exact_moments_and_estimates_within_tolerance(
    spark, feed_dir
):
    readings = pd.read_parquet(table_path(feed_dir, "readings"))
    profiles = {
        row.measure: row
        for row in profiling.approx_readings_profile(spark, feed_dir).collect()
    }
    for measure in ("pm25", "so2"):
        assert profiles.pop(measure)[1:] == (
            0,
            len(readings),
            None,
            None,
            None,
            0,
            0,
            None,
            None,
            None,
        )
    assert set(profiles) == {"no2", "o3", "pm10", "co"}
    for measure, row in profiles.items():
        values = readings[measure]
        assert row[1:6] == pytest.approx(
            (len(values), 0, values.mean(), values.min(), values.max())
        )
        assert (
            row.n_distinct == pytest.approx(values.nunique(), rel=0.1)
            and row.n_stations == 3
        )
        for estimate, level in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_rank_within_bound(values, estimate, level)


def test_history_ranks_are_exact_across_pages(spark):
    history = np.random.default_rng(0).integers(0, 60, 500).astype(float)
    history_rows = [("long", "x", value) for value in history.tolist()] + [
        ("short", "x", 1.0)
    ]
    ranks = HistoryRanks.of(
        spark.createDataFrame(history_rows, CELL_COLUMNS), page_size=4
    )
    probes = [
        (station, "x", value / 2)
        for station in ("long", "short", "new")
        for value in range(-2, 124)
    ]
    rank_counts = ranks.count(
        spark.createDataFrame(probes, CELL_COLUMNS), ["value"]
    ).collect()
    assert ranks.most_pages > 10 and len(rank_counts) == len(probes)
    for row in rank_counts:
        values = {"long": history, "short": np.ones(1), "new": np.ones(0)}[row.station]
        assert (row.n, row.at_most, row.at_least) == (
            len(values),
            sum(values <= row.value),
            sum(values >= row.value),
        )
