import dataclasses
import json

import pytest

from plumecast import cli
from plumecast.settings import ForecastSettings, RunSettings, SmoothingSettings

MINIMAL_CONFIG = {"source": {"path": "in"}, "output_dir": "out"}


def test_settings_round_trip_through_json():
    settings = RunSettings.from_dict(
        MINIMAL_CONFIG
        | {"features": {"frequency": "W"}, "tuning": {"context_length": [5, 9]}}
    )
    assert settings.features.frequency == "W" and settings.tuning.context_length == (
        5,
        9,
    )
    assert (
        RunSettings.from_dict(json.loads(json.dumps(dataclasses.asdict(settings))))
        == settings
    )


@pytest.mark.parametrize(
    "change",
    [
        {"output_dir": ""},
        {"trian": True},
        {"train": "False"},
        {"features": []},
        {"features": {"targets": {}}},
        {"features": {"frequency": "Y"}},
        {"features": {"horizon": 0}},
        {"features": {"horizon": True}},
        {"features": {"fill_method": "magic"}},
        {"features": {"smoothing": {"min_season": 30, "max_season": 30}}},
        {"features": {"anomalies": {"contamination": float("nan")}}},
        {"tuning": {"trials": 51}},
        {"tuning": {"objective": "speed"}},
        {"tuning": {"context_length": [90, 30]}},
        {"tuning": {"context_length": [30.5, 90]}},
        {"forecast": {"confidence": 50}},
        {"forecast": {"confidence": 100}},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        RunSettings.from_dict(MINIMAL_CONFIG | change)


def test_derived_settings():
    assert ForecastSettings(confidence=80).levels == (0.1, 0.5, 0.9)
    assert list(SmoothingSettings(max_season=30).seasons) == [7, 14, 21, 28]


def test_cli_lists_and_runs_jobs(spark, network_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    cli.main(["list"])
    assert "feature_job: The whole feature run" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "job",
            "dataset_windows",
            network_dir,
            "--options",
            '{"folds": {"count": 2}}',
            "--save",
            output_path,
        ]
    )
    assert sorted(row.fold for row in spark.read.parquet(output_path).collect()) == [
        1,
        2,
    ]
