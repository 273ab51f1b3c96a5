"""Every setting of a run, with its default and its bounds. Invalid settings cannot be constructed."""

import dataclasses
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Any, Self

from plumecast.calendars import FREQUENCIES, Folds

# The pollutants that are modelled by default, in order, each with the column that holds it.
TARGETS = {"NO2": "no2", "O3": "o3", "PM10": "pm10", "PM2.5": "pm25"}

# The hydrocarbons of the second feed, in order; each is held by the column of its name.
SPECIES = (
    "ethane propane butane isobutane pentane isopentane hexane heptane octane ethene "
    "propene butadiene ethyne isoprene pinene benzene toluene ethylbenzene xylene styrene"
).split()

# Names of gap-filling methods, as pandas spells them, and the curve each stands for on a regular grid.
FILL_METHODS = {
    "linear": "linear",
    "time": "linear",
    "index": "linear",
    "slinear": "linear",
    "from_derivatives": "linear",
    "piecewise_polynomial": "linear",
    "pad": "previous",
    "zero": "previous",
    "nearest": "nearest",
    "quadratic": "quadratic",
    "polynomial": "local_polynomial",
    "cubic": "natural_spline",
    "cubicspline": "natural_spline",
    "spline": "smoothing_spline",
    "pchip": "monotone_cubic",
    "akima": "akima",
    "krogh": "global_polynomial",
    "barycentric": "global_polynomial",
}

# The metrics of a training job, and their names in job listings.
METRIC_NAMES = {
    "mean_wql": "test:mean_wQuantileLoss",
    "train_loss": "train:final_loss",
    "rmse": "test:RMSE",
}

MODEL_FAMILIES = ("linear", "boosted", "recurrent")

# Quantiles are read from all of a forecast's sample paths at once; more than these are refused.
MAX_SAMPLES = 1_000_000


def _bounded_field(default: Any, low: float, high: float = math.inf) -> Any:
    return field(default=default, metadata={"bounds": (low, high)})


def _choice_field(default: str, choices: Collection[str]) -> Any:
    return field(default=default, metadata={"choices": tuple(choices)})


def _matches_type(value: Any, kind: type) -> bool:
    if isinstance(value, bool):
        return kind is bool
    return isinstance(value, (int, float) if kind is float else kind)


@dataclass(frozen=True)
class Settings:
    """Checks the type, bounds and choices of each field. A tuple field is a range: (lowest, highest)."""

    def __post_init__(self) -> None:
        for spec in dataclasses.fields(self):
            value = getattr(self, spec.name)
            if not _matches_type(value, spec.type):
                raise ValueError(
                    f"{spec.name} must be of type {spec.type.__name__}, not {value!r}"
                )
            if spec.type is tuple:
                kind = type(spec.default[0])
                if (
                    len(value) != 2
                    or not all(_matches_type(end, kind) for end in value)
                    or value[0] > value[1]
                ):
                    raise ValueError(
                        f"{spec.name} must be a rising pair of {kind.__name__}s, not {value!r}"
                    )
            if "choices" in spec.metadata and value not in spec.metadata["choices"]:
                raise ValueError(
                    f"{spec.name} must be one of {spec.metadata['choices']}, not {value!r}"
                )
            if "bounds" in spec.metadata:
                low, high = spec.metadata["bounds"]
                if not all(
                    low <= end <= high
                    for end in (value if spec.type is tuple else [value])
                ):
                    raise ValueError(
                        f"{spec.name} must lie from {low} to {high}, not {value!r}"
                    )

    @classmethod
    def from_dict(
        cls, document: Mapping[str, Any], defaults: Self | None = None
    ) -> Self:
        """Settings from parsed JSON. Absent keys take their usual or the given defaults; unknown keys are refused."""
        if not isinstance(document, Mapping):
            raise ValueError(
                f"{cls.__name__} must be given as an object, not {document!r}"
            )
        kinds = {spec.name: spec.type for spec in dataclasses.fields(cls)}
        if unknown := sorted(set(document) - set(kinds)):
            raise ValueError(f"unknown keys in {cls.__name__}: {', '.join(unknown)}")

        def convert(name: str, value: Any) -> Any:
            if issubclass(kinds[name], Settings):
                return kinds[name].from_dict(
                    value, getattr(defaults or cls, name, None)
                )
            return tuple(value) if isinstance(value, list) else value

        return cls(
            **(vars(defaults) if defaults else {})
            | {name: convert(name, document[name]) for name in document}
        )


@dataclass(frozen=True)
class TrendSettings(Settings):
    """The trend-season covariate. A season on `auto` is used once a series covers it twice.

    Lags may feed back explosively; `lag_overshoot` is how many spans of its range a series' future may then
    lie outside that range. A series of fewer than `min_steps` steps is described by its mean alone.
    """

    changepoints: int = _bounded_field(5, 0, 100)
    changepoint_range: float = _bounded_field(0.8, 0, 1)
    yearly: str = _choice_field("auto", ("auto", "on", "off"))
    weekly: str = _choice_field("auto", ("auto", "on", "off"))
    daily: str = _choice_field("auto", ("auto", "on", "off"))
    lags: int = _bounded_field(0, 0, 366)
    lag_overshoot: float = _bounded_field(1.0, 0)
    min_steps: int = _bounded_field(0, 0)


@dataclass(frozen=True)
class SmoothingSettings(Settings):
    """The search for each series' season length; `max_season` itself is not tried."""

    min_season: int = _bounded_field(7, 2)
    max_season: int = _bounded_field(180, 3)
    season_step: int = _bounded_field(7, 1, 30)
    holdout: int = _bounded_field(180, 1)
    min_gamma: float = _bounded_field(0.05, 0.01, 1)

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.max_season <= self.min_season:
            raise ValueError("max_season must be above min_season")

    @property
    def seasons(self) -> range:
        return range(self.min_season, self.max_season, self.season_step)


@dataclass(frozen=True)
class AutoencoderSettings(Settings):
    """Four hidden layers: of `outer_units`, twice `inner_units`, and `outer_units` again. `penalty` is per step."""

    outer_units: int = _bounded_field(64, 1, 512)
    inner_units: int = _bounded_field(32, 1, 512)
    epochs: int = _bounded_field(30, 1, 1000)
    learning_rate: float = _bounded_field(0.01, 1e-5, 1)
    penalty: float = _bounded_field(0.003, 1e-9, 1)


@dataclass(frozen=True)
class AnomalySettings(Settings):
    """The expected share of outliers, and the rolling mean and power that smooth the signals.

    The whole network is judged by its leading principal `components`, or by a deep autoencoder.
    """

    contamination: float = _bounded_field(0.05, 0.01, 0.5)
    window: int = _bounded_field(3, 1)
    power: int = _bounded_field(1, 1, 5)
    components: int = _bounded_field(3, 1, 32)
    joint_model: str = _choice_field("components", ("components", "autoencoder"))
    autoencoder: AutoencoderSettings = AutoencoderSettings()


@dataclass(frozen=True)
class ClusterSettings(Settings):
    """Clustering by shape. Series and centroids are always compared whole.

    With a `band`, warping shifts time by at most that many steps, and takes linear instead of quadratic time.
    """

    clusters: int = _bounded_field(5, 1, 100)
    iterations: int = _bounded_field(10, 1, 100)
    band: int = _bounded_field(0, 0)


@dataclass(frozen=True)
class SurrogateSettings(Settings):
    """The boosted trees that explain one target by the others, and how they are explained.

    A tree may split a feature at `bins` evenly spaced quantiles; with as many bins as steps, at every value.
    """

    trees: int = _bounded_field(50, 1, 1000)
    depth: int = _bounded_field(4, 1, 6)
    bins: int = _bounded_field(128, 2, 4096)
    learning_rate: float = _bounded_field(0.3, 0, 1)
    min_gain: float = _bounded_field(0.0, 0)
    background: int = _bounded_field(100, 1, 1000)
    interactions: bool = True
    sampled_orders: int = _bounded_field(32, 4, 10_000)


@dataclass(frozen=True)
class FeatureSettings(Settings):
    """The feature run.

    `targets` maps each target's name to the column that holds it. With `sheets`, the features are also
    written as wide CSV.
    """

    targets: dict = field(default_factory=TARGETS.copy)
    frequency: str = _choice_field("D", FREQUENCIES)
    horizon: int = _bounded_field(15, 1, 400)
    test_folds: int = _bounded_field(3, 1, 7)
    fill_method: str = _choice_field("cubicspline", FILL_METHODS)
    fill_order: int = _bounded_field(3, 1, 5)
    covariate: str = _choice_field("trend_season", ("trend_season", "smoothing"))
    neighbours: int = _bounded_field(2, 1)
    sheets: bool = False
    trend: TrendSettings = TrendSettings()
    smoothing: SmoothingSettings = SmoothingSettings()
    anomalies: AnomalySettings = AnomalySettings()
    clustering: ClusterSettings = ClusterSettings()
    surrogate: SurrogateSettings = SurrogateSettings()

    def __post_init__(self) -> None:
        super().__post_init__()
        names = [*self.targets, *self.targets.values()]
        if not names or not all(isinstance(name, str) and name for name in names):
            raise ValueError("targets must map at least one name to a column")

    @property
    def folds(self) -> Folds:
        return Folds(self.horizon, self.test_folds)


@dataclass(frozen=True)
class BoostingSettings(Settings):
    """The trees of the boosted forecaster."""

    trees: int = _bounded_field(40, 1, 1000)
    depth: int = _bounded_field(4, 1, 8)
    learning_rate: float = _bounded_field(0.2, 0.001, 1)


@dataclass(frozen=True)
class NetworkSettings(Settings):
    """The recurrent network. `batch_size` is per task. A category enters as `embedding` numbers, or at 0 as a flag."""

    context_length: int = _bounded_field(90, 1, 500)
    layers: int = _bounded_field(3, 1, 8)
    cells: int = _bounded_field(60, 1, 200)
    embedding: int = _bounded_field(0, 0, 50)
    dropout: float = _bounded_field(0.1, 0, 0.2)
    learning_rate: float = _bounded_field(0.001, 1e-5, 0.1)
    epochs: int = _bounded_field(20, 1, 1000)
    batch_size: int = _bounded_field(16, 1, 1024)
    sync_interval: int = _bounded_field(50, 1, 1000)
    save_interval: int = _bounded_field(250, 1, 1000)


@dataclass(frozen=True)
class TrainingSettings(Settings):
    """The shared forecaster, and the test RMSE in scaled units that it must stay under to go live.

    `penalty` shrinks linear weights and the leaves of trees. `context_length` also holds for the `network`.
    """

    context_length: int = _bounded_field(90, 1, 500)
    penalty: float = _bounded_field(30.0, 1e-6, 1e6)
    max_rmse: float = _bounded_field(1.0, 0, 100)
    family: str = _choice_field("linear", MODEL_FAMILIES)
    boosting: BoostingSettings = BoostingSettings()
    network: NetworkSettings = NetworkSettings(embedding=30)


@dataclass(frozen=True)
class TuningSettings(Settings):
    """The search over the forecaster's settings."""

    trials: int = _bounded_field(2, 1, 50)
    parallel_trials: int = _bounded_field(2, 1, 5)
    objective: str = _choice_field("rmse", METRIC_NAMES)
    context_length: tuple = _bounded_field((30, 360), 1, 500)
    penalty: tuple = _bounded_field((1.0, 300.0), 1e-6, 1e6)


@dataclass(frozen=True)
class NetworkTuningSettings(Settings):
    """The Bayesian search over the recurrent network's settings. Ranges include their bounds."""

    trials: int = _bounded_field(6, 1, 50)
    parallel_trials: int = _bounded_field(2, 1, 5)
    objective: str = _choice_field("rmse", METRIC_NAMES)
    learning_rate: tuple = _bounded_field((0.0001, 0.01), 1e-5, 0.1)
    epochs: tuple = _bounded_field((10, 20), 1, 1000)
    cells: tuple = _bounded_field((50, 80), 1, 200)
    layers: tuple = _bounded_field((1, 4), 1, 8)
    context_length: tuple = _bounded_field((30, 360), 1, 500)

    def __post_init__(self) -> None:
        super().__post_init__()
        (lowest, highest), *counted = self.ranges.values()
        if (
            lowest == highest
            and math.prod(high - low + 1 for low, high in counted) < self.trials
        ):
            raise ValueError(
                f"the ranges hold fewer than {self.trials} different settings"
            )

    @property
    def ranges(self) -> dict[str, tuple]:
        counted = {
            name: getattr(self, name)
            for name in ("epochs", "cells", "layers", "context_length")
        }
        return {"learning_rate": tuple(map(float, self.learning_rate))} | counted


@dataclass(frozen=True)
class ForecastSettings(Settings):
    """A forecast's interval width in percent, and the number of sample paths it is read from."""

    confidence: float = 80
    samples: int = _bounded_field(100, 1, MAX_SAMPLES)

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 50 < self.confidence < 100:
            raise ValueError(
                f"confidence must lie strictly between 50 and 100, not {self.confidence!r}"
            )

    @property
    def levels(self) -> tuple[float, float, float]:
        """The quantile levels of low, median and high."""
        return (100 - self.confidence) / 200, 0.5, (100 + self.confidence) / 200


@dataclass(frozen=True)
class SourceSettings(Settings):
    """Where the raw readings lie and what their time and station columns are called."""

    path: str = ""
    format: str = _choice_field("parquet", ("parquet", "csv"))
    time_column: str = "date_text"
    station_column: str = "station"


@dataclass(frozen=True)
class RunSettings(Settings):
    """A whole run, from raw readings to published forecasts.

    A recurrent forecaster is tuned by `network_tuning`, any other by `tuning`. Tensors are captured from `network`.
    """

    source: SourceSettings = SourceSettings()
    output_dir: str = ""
    seed: int = _bounded_field(0, 0, 2**31 - 1)
    train: bool = True
    tune: bool = False
    capture_tensors: bool = False
    training_retries: int = _bounded_field(2, 0, 2)
    retry_wait_seconds: float = _bounded_field(15.0, 0)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    training: TrainingSettings = TrainingSettings()
    tuning: TuningSettings = TuningSettings()
    network_tuning: NetworkTuningSettings = NetworkTuningSettings()
    network: NetworkSettings = NetworkSettings()
    forecast: ForecastSettings = ForecastSettings()

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.source.path or not self.output_dir:
            raise ValueError("source.path and output_dir are required")
