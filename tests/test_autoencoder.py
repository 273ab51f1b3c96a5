"""Tests for the deep autoencoder trained across all stations."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from plumecast.plans import covariates, signals
from plumecast.settings import AnomalySettings, AutoencoderSettings
from plumecast.storage import published
from tests.building import wide


def test_job_output_matches_saved_model_reconstruction(spark, sample_dir, folder):
    result = signals.autoencoder_anomaly_job(spark, sample_dir, folder.path).toPandas()
    standardized = wide(result, "standardized")
    reconstructed = wide(result, "reconstructed")
    raw = wide(covariates.trend_season_covariate(spark, sample_dir), "covariate")
    std = raw.std(ddof=0)
    assert_allclose(
        standardized,
        ((raw - raw.mean()) / std.mask(std < 1e-9, 1)).fillna(0),
        atol=1e-8,
    )

    output = published(folder)
    weights = (
        output.read_table("series_weights")
        .toPandas()
        .set_index(["station", "target"])
        .loc[raw.columns]
    )
    bias, *layers = map(np.array, output.read_json("hidden_layers.json"))
    assert [layer.shape[1] for layer in (bias, *layers)] == [64, 32, 32, 64]
    layer_output = standardized.to_numpy() @ np.stack(weights.encoder) + bias
    for layer in (*layers, np.stack(weights.decoder).T):
        layer_output = np.tanh(layer_output) @ layer[:-1] + layer[-1]
    assert_allclose(layer_output, reconstructed, atol=1e-7)

    daily = (
        result[["day", "score", "label", "score_smooth", "label_sum"]]
        .drop_duplicates()
        .sort_values("day")
    )
    assert_allclose(daily.score, np.linalg.norm(standardized - reconstructed, axis=1))
    assert (daily.label == (daily.score > daily.score.quantile(0.95) + 1e-9)).all()
    assert (
        output.read_table("joint_label").toPandas().joint_label.sum()
        == daily.label_sum.sum()
    )

    one_epoch_settings = AnomalySettings(autoencoder=AutoencoderSettings(epochs=1))
    one_epoch_result = signals.autoencoder_anomaly_job(
        spark, sample_dir, settings=one_epoch_settings
    ).toPandas()
    assert 0 < (result.score**2).sum() < 0.7 * (one_epoch_result.score**2).sum()
    assert (daily.score**2).sum() < 0.18 * (standardized**2).sum().sum()
